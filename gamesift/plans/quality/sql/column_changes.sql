WITH cells AS (
    SELECT *, coalesce(number <> 0, trim(text, e' \t\r\n') NOT IN ('', '0', '0.0', '0.00')) AS is_real
    FROM {{event_cells}}
    WHERE is_clean AND version IN (0.377, 0.378) AND value IS NOT NULL
)
SELECT column_name, if(max(version) FILTER (is_real) = 0.378, 'appeared', 'vanished') AS change,
       count(*) FILTER (is_real) AS real_rows, (list(DISTINCT value ORDER BY value) FILTER (is_real))[1:3] AS examples,
       count(DISTINCT version) = 1 AS confirmed
FROM cells
GROUP BY ALL
HAVING count(DISTINCT version) FILTER (is_real) = 1
