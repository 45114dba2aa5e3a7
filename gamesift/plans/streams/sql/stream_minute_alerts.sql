SELECT rule_id, date_trunc('minute', event_timestamp) AS minute_start, event_name, count(*) AS event_count
FROM {{stream_event_ingest}} JOIN alert_rules USING (event_name)
WHERE rule_kind = 'count' AND enabled IS NOT FALSE AND inserted_at <= minute_start + INTERVAL 6 MINUTE
GROUP BY rule_id, minute_start, event_name, alert_threshold
HAVING count(*) > coalesce(alert_threshold, 5)
