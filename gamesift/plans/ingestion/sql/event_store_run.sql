SELECT event_date, mp_event_name, count(*) AS event_count,
       count(*) FILTER (loaded_at >= TIMESTAMP '2026-01-19') AS added_count,
       count(DISTINCT event_id) AS distinct_events, count(DISTINCT distinct_id) AS users,
       epoch_ms(min(res_timestamp)::BIGINT) AS first_event_time, epoch_ms(max(res_timestamp)::BIGINT) AS last_event_time
FROM game_events
WHERE event_date >= DATE '2026-03-01' - 400
GROUP BY ALL
