SELECT event_timestamp::DATE AS event_date, event_name, count(*) AS event_count,
       count(*) FILTER (inserted_at > TIMESTAMP '2026-01-13 12:00:00') AS added_count
FROM {{collect_event_export}}
GROUP BY ALL
