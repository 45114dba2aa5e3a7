WITH RECURSIVE candidates AS (
    SELECT *, unnest(generate_series(
               date_trunc('hour', event_time), event_time + INTERVAL 15 MINUTE, INTERVAL 10 MINUTE)) AS poll_time
    FROM {{rule_matches}}
    WHERE rule_kind = 'users' AND distinct_id IS NOT NULL
), breaches AS MATERIALIZED (
    SELECT rule_id, poll_time, count(DISTINCT distinct_id) AS user_count
    FROM candidates
    WHERE event_time < poll_time AND loaded <= poll_time AND poll_time <= TIMESTAMP '2026-01-20 12:00:00'
    GROUP BY rule_id, poll_time, alert_threshold
    HAVING user_count > coalesce(alert_threshold, 10)
), sends AS (
    SELECT rule_id, min(poll_time) AS sent_at FROM breaches GROUP BY rule_id
    UNION ALL
    SELECT rule_id, min(poll_time) FROM sends JOIN breaches USING (rule_id)
    WHERE poll_time >= sent_at + INTERVAL 2 HOUR
    GROUP BY rule_id
)
SELECT breaches.*, sent_at IS NOT NULL AS sent
FROM breaches LEFT JOIN sends ON sends.rule_id = breaches.rule_id AND sent_at = poll_time
