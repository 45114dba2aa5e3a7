WITH days AS (
    SELECT distinct_id, event_date, count(*) FILTER (mp_event_name = 'scapes_tasks_new_chapter') AS chapters,
           -sum(delta_credits) FILTER (mp_event_name = 'generation') AS spend
    FROM {{scored_events}}
    WHERE event_date >= DATE '2025-03-01'
    GROUP BY ALL
)
SELECT distinct_id, count(*) AS suspicious_days, max(chapters) AS max_chapters_per_day,
       min(spend / chapters) AS min_credits_per_chapter
FROM days
WHERE chapters > 5 AND spend / chapters <= 500
GROUP BY ALL
