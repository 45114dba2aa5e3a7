WITH cohorts AS (
    SELECT distinct_id, date_trunc('month', install_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM players
    WHERE install_date IS NOT NULL
)
SELECT cohort_month, (event_date - cohort_month)::INT AS day_offset, count(DISTINCT distinct_id) AS active_users,
       cohort_size
FROM cohorts JOIN game_events USING (distinct_id)
WHERE mp_event_name = 'session_start'
GROUP BY ALL
