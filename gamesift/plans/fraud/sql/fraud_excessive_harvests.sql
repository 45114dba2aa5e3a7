WITH days AS (
    SELECT distinct_id, event_time::DATE AS day,
           count(*) FILTER (mp_event_name = 'rewards_harvest_collect' AND is_turbo_tip_jar IS DISTINCT FROM 1)
               - count(*) FILTER (mp_event_name = 'scapes_tasks_new_chapter') AS excess
    FROM {{scored_events}}
    WHERE event_date >= DATE '2025-03-01'
    GROUP BY ALL
)
SELECT distinct_id, count(*) AS suspicious_days, max(day) AS max_harvest_date, max(excess) AS max_excess
FROM days
WHERE excess >= 22
GROUP BY ALL
HAVING count(*) > 2
