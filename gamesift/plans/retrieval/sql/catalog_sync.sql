WITH entries AS {{current_catalog}}
SELECT related_table, column_name,
       CASE WHEN old.origin IS NULL THEN 'added'
            WHEN live.origin IS NULL THEN 'removed'
            WHEN old.column_type <> live.column_type OR old.is_partition IS DISTINCT FROM live.is_partition
                 OR old.is_cluster IS DISTINCT FROM live.is_cluster THEN 'updated'
            ELSE 'unchanged' END AS change,
       if(change = 'removed', old.column_type, live.column_type) AS column_type,
       if(change = 'removed', old.is_partition, live.is_partition) AS is_partition,
       if(change = 'removed', old.is_cluster, live.is_cluster) AS is_cluster,
       if(change = 'added', false, old.is_primary_key) AS is_primary_key,
       if(change = 'added', '', old.column_description) AS column_description,
       if(change IN ('added', 'updated'), TIMESTAMP '2026-01-20 12:00:00',
           timezone('UTC', old.updated_at)) AS updated_at
FROM (FROM entries WHERE origin = 'stored') AS old
FULL JOIN (FROM entries WHERE origin = 'live') AS live USING (related_table, column_name)
