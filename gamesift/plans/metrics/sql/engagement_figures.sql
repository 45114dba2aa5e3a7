-- Engagement per day, both overall and by install platform.
SELECT grouping(first_platform) = 1 AS is_overall, event_date, first_platform, count(DISTINCT distinct_id) AS users,
       count(DISTINCT distinct_id) FILTER (mp_event_name = 'session_start') AS dau,
       count(*) AS event_count, event_count / users AS events_per_user,
       count(DISTINCT distinct_id) FILTER (events_that_day > 100) AS power_users,
       count(DISTINCT distinct_id) FILTER (mp_event_name = 'scapes_tasks_new_chapter' AND end_of_content = 1)
           AS end_of_content_users
FROM {{engaged_events}} LEFT JOIN players USING (distinct_id)
GROUP BY event_date, ROLLUP (first_platform)
