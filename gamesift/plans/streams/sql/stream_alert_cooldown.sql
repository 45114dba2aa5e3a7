WITH RECURSIVE breaches AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY minute_start) AS position FROM {{stream_minute_alerts}}
), sends AS (
    SELECT rule_id, unnest([120, 300, 7200]) AS cooldown_seconds, minute_start FROM breaches WHERE position = 1
    UNION ALL
    SELECT rule_id, cooldown_seconds, min(breaches.minute_start) FROM sends JOIN breaches USING (rule_id)
    WHERE breaches.minute_start >= sends.minute_start + to_seconds(cooldown_seconds)
    GROUP BY rule_id, cooldown_seconds
)
SELECT rule_id, cooldown_seconds, minute_start, event_count,
       position - 1 - lag(position, 1, 0) OVER (PARTITION BY rule_id, cooldown_seconds ORDER BY position)
           AS suppressed_before
FROM sends JOIN breaches USING (rule_id, minute_start)
