SELECT * EXCLUDE (line_id)
FROM {{watched_lines}}
WHERE event_timestamp BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2026-01-20 12:00:00'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY inserted_at, line_id) = 1
