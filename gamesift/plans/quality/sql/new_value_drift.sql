WITH sides AS (
    SELECT column_name, value, bool_or(version = 0.377) AS in_old, bool_or(version = 0.378) AS in_new
    FROM {{event_cells}}
    WHERE is_clean AND version IN (0.377, 0.378) AND value IS NOT NULL
      AND column_name NOT IN ('res_timestamp', 'timestamp_client')
    GROUP BY ALL
)
SELECT column_name, count(*) FILTER (NOT in_old) AS unseen_count, count(*) FILTER (in_old) AS old_distinct,
       count(*) FILTER (in_new) AS new_distinct, (list(value ORDER BY value) FILTER (NOT in_old))[1:20] AS unseen_values
FROM sides
GROUP BY ALL
HAVING unseen_count > 0
