WITH pauses AS (
    SELECT *, res_timestamp - lag(res_timestamp) OVER (PARTITION BY distinct_id, event_date ORDER BY place) AS pause,
           count(*) OVER (PARTITION BY distinct_id, event_date, mp_event_name, mp_os) AS os_rows
    FROM {{valued_events}}
    WHERE distinct_id IS NOT NULL AND timezone('UTC', loaded_at)::DATE <= event_date + 3
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY distinct_id, event_date ORDER BY place) AS session
    FROM pauses
)
SELECT event_date, distinct_id, mp_event_name, count(*) AS event_count, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time, count(DISTINCT session) AS sessions,
       first(mp_os ORDER BY os_rows DESC, mp_os) FILTER (mp_os IS NOT NULL) AS platform
FROM numbered
GROUP BY ALL
