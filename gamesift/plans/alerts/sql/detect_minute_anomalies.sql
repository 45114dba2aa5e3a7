WITH breaches AS (
    SELECT rule_id, date_trunc('minute', event_timestamp) AS minute_start, event_name, count(*) AS event_count,
           coalesce(alert_threshold, 5) AS threshold,
           list(event_id ORDER BY event_timestamp, event_id)[1:3] AS sample_event_ids
    FROM {{collect_event_export}} JOIN alert_rules USING (event_name)
    WHERE rule_kind = 'count' AND enabled IS NOT FALSE
    GROUP BY ALL
)
SELECT *, sum(event_count) OVER of_rule::BIGINT AS rule_total, max(event_count) OVER of_rule AS rule_peak
FROM breaches
WHERE event_count > threshold
WINDOW of_rule AS (PARTITION BY rule_id)
