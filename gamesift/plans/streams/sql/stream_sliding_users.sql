WITH candidates AS (
    SELECT *, unnest(generate_series(
               date_trunc('hour', event_time), event_time + INTERVAL 15 MINUTE, INTERVAL 10 MINUTE)) AS window_end
    FROM {{rule_matches}}
    WHERE rule_kind = 'users' AND distinct_id IS NOT NULL
        AND loaded BETWEEN event_time AND event_time + INTERVAL 5 MINUTE
)
SELECT rule_id, window_end - INTERVAL 15 MINUTE AS window_start, window_end, count(DISTINCT distinct_id) AS user_count
FROM candidates
WHERE event_time < window_end
GROUP BY rule_id, window_end, alert_threshold
HAVING user_count > coalesce(alert_threshold, 10)
