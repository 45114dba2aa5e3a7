WITH entries AS (
    SELECT *, count(index_space) OVER (PARTITION BY related_table, index_space) AS in_space
    FROM {{current_catalog}}
    WHERE origin = 'stored'
)
SELECT related_table, first(index_space ORDER BY in_space DESC, index_space) AS index_space,
       regexp_replace('table_' || related_table, '[.-]', '_', 'g') AS vector_id, related_table AS title,
       format(e'# Table: {}\n**Columns:** {}\n**Partitioned by:** {}\n**Clustered by:** {}\n**Primary key:** {}',
              related_table, count(*),
              coalesce(string_agg(column_name, ', ' ORDER BY column_name) FILTER (is_partition), 'None'),
              coalesce(string_agg(column_name, ', ' ORDER BY column_name) FILTER (is_cluster), 'None'),
              coalesce(string_agg(column_name, ', ' ORDER BY column_name) FILTER (is_primary_key), 'None')) AS content
FROM entries
GROUP BY related_table
