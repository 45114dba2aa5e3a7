SELECT * EXCLUDE (line_id)
FROM {{watched_lines}}
WHERE event_timestamp BETWEEN inserted_at - INTERVAL 15 MINUTE AND inserted_at
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY inserted_at, line_id) = 1
