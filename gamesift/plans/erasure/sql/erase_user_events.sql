WITH due AS (
    SELECT DISTINCT distinct_id AS due_id
    FROM {{latest_tickets}}
    WHERE analytics_status IN ('pending', 'completed') AND warehouse_status IS DISTINCT FROM 'completed'
)
SELECT event_date, count(*) AS rows_before, count(due_id) AS rows_deleted, count(*) - count(due_id) AS rows_after,
       count(DISTINCT due_id) AS users_erased
FROM game_events LEFT JOIN due ON distinct_id = due_id
GROUP BY ALL
