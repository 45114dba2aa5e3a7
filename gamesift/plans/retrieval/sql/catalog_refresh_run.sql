SELECT related_table, bool_and(change = 'unchanged') AS up_to_date,
       count(*) FILTER (change = 'added') AS columns_inserted, count(*) FILTER (change = 'updated') AS columns_updated,
       count(*) FILTER (change = 'removed') AS columns_deleted, count(*) FILTER (change <> 'removed') AS columns_after,
       count(*) FILTER (outcome = 'embedded') AS vectors_embedded,
       count(*) FILTER (outcome = 'skipped') AS vectors_skipped,
       count(*) FILTER (had_vector) AS vectors_before, count(*) FILTER (has_vector) AS vectors_after
FROM {{catalog_vector_sync}}
GROUP BY related_table
