WITH flagged AS (
    SELECT *, concat_ws(', ', if(is_partition, 'PARTITION', NULL), if(is_cluster, 'CLUSTER', NULL),
                        if(is_primary_key, 'PRIMARY KEY', NULL)) AS flags
    FROM {{current_catalog}}
    WHERE origin = 'stored'
)
SELECT related_table, column_name, index_space,
       regexp_replace('column_' || related_table || '_' || column_name, '[.-]', '_', 'g') AS vector_id,
       format('{} ({})', column_name, related_table) AS title,
       format(e'# Column: {}\n**Table:** {}\n**Type:** {}\n**Flags:** {}\n**Description:** {}',
              column_name, related_table, column_type, if(flags = '', 'None', flags),
              if(column_description <> '', column_description, 'No description provided yet.')) AS content
FROM flagged
