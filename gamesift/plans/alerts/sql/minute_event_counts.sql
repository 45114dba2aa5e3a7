SELECT event_name, date_trunc('minute', event_timestamp) AS minute_start, count(*) AS event_count,
       list(event_id ORDER BY event_timestamp, event_id)[1:3] AS sample_event_ids
FROM {{collect_event_export}}
GROUP BY ALL
