WITH pauses AS (
    SELECT *, res_timestamp - lag(res_timestamp) OVER (PARTITION BY distinct_id ORDER BY place) AS pause
    FROM {{valued_events}}
    WHERE distinct_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY distinct_id ORDER BY place) AS session FROM pauses
), visits AS (
    SELECT distinct_id, min(event_time)::DATE AS session_date, max(res_timestamp) - min(res_timestamp) AS millis
    FROM numbered
    GROUP BY distinct_id, session
)
SELECT session_date, count(*) AS sessions, count(DISTINCT distinct_id) AS users,
       count(*) FILTER (millis > 0) AS timed_sessions, avg(millis) FILTER (millis > 0) / 60000 AS avg_session_minutes
FROM visits
GROUP BY ALL
