-- Every game event with each enabled rule whose name matches it.
SELECT *, epoch_ms(res_timestamp::BIGINT) AS event_time, timezone('UTC', loaded_at) AS loaded
FROM game_events
JOIN alert_rules ON CASE WHEN coalesce(match_type, 'exact') = 'exact' THEN mp_event_name = event_name
                         ELSE starts_with(mp_event_name, event_name) END
WHERE enabled IS NOT FALSE
