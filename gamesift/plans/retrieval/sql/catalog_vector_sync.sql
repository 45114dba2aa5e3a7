SELECT related_table, column_name, change,
       CASE WHEN change = 'removed' THEN 'deleted'
            WHEN change = 'unchanged' THEN 'kept'
            WHEN trim(column_description, e' \t\r\n') <> '' THEN 'embedded'
            ELSE 'skipped' END AS outcome,
       embedding IS NOT NULL AS had_vector, outcome = 'embedded' OR (had_vector AND outcome <> 'deleted') AS has_vector
FROM {{catalog_sync}}
LEFT JOIN (SELECT related_table, column_name, embedding FROM {{current_catalog}} WHERE origin = 'stored')
    USING (related_table, column_name)
