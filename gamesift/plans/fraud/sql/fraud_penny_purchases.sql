SELECT distinct_id, count(*) AS penny_purchases, max(event_time) AS last_penny_time, count(*) >= 2 AS is_repeated
FROM {{scored_events}}
WHERE event_date >= DATE '2025-03-01' AND mp_event_name = 'purchase_successful' AND price_original = 0.01
GROUP BY ALL
