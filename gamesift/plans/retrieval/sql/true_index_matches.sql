WITH stored AS (
    FROM {{current_catalog}} WHERE origin = 'stored'
), synced AS (
    SELECT catalog_id, sync.column_type
    FROM stored JOIN {{catalog_sync}} AS sync USING (related_table, column_name)
    WHERE change <> 'removed'
), searched (search_name, catalog_id) AS (
    SELECT 'built', catalog_id FROM stored WHERE updated_at < TIMESTAMP '2025-11-01'
    UNION ALL SELECT 'synced', catalog_id FROM synced
    UNION ALL SELECT 'filtered', catalog_id FROM synced WHERE column_type IN ('INT64', 'FLOAT64')
)
SELECT search_name, question_id, catalog_id,
       row_number() OVER (PARTITION BY search_name, question_id ORDER BY score DESC, catalog_id)::INT AS match_rank,
       score
FROM searched JOIN {{cosine_pairs}} USING (catalog_id)
WHERE in_namespace AND score >= 0.7
