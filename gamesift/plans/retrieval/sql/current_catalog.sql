SELECT * FROM column_catalog QUALIFY catalog_id = max(catalog_id) OVER (PARTITION BY origin, related_table, column_name)
