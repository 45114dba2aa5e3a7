WITH candidates AS (
    SELECT rule_id, event_name, event_timestamp, coalesce(alert_threshold, 5) AS threshold,
           to_minutes(coalesce(time_window_minutes, 1) + 1) AS reach,
           unnest(generate_series(date_trunc('hour', event_timestamp), event_timestamp + reach, INTERVAL 2 MINUTE))
               AS poll_time
    FROM {{collect_event_export}} JOIN alert_rules USING (event_name)
    WHERE rule_kind = 'count' AND enabled IS NOT FALSE
)
SELECT rule_id, poll_time, poll_time - reach AS window_start, event_name, count(*) AS event_count, threshold
FROM candidates
WHERE event_timestamp <= poll_time AND poll_time <= TIMESTAMP '2026-01-20 12:00:00'
GROUP BY ALL
HAVING count(*) > threshold
