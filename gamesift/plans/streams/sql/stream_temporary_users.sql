WITH on_time AS (
    SELECT *, epoch_ms(res_timestamp::BIGINT) AS event_time
    FROM game_events
    WHERE mp_os = 'Android' AND timezone('UTC', loaded_at) BETWEEN event_time AND event_time + INTERVAL 48 HOUR
)
SELECT DISTINCT shown.event_id, shown.distinct_id, device_id, shown.event_time AS privacy_time
FROM on_time AS shown JOIN on_time AS restored USING (device_id)
WHERE shown.mp_event_name = 'impression_privacy' AND shown.distinct_id IS NOT NULL
  AND restored.mp_event_name = 'impression_restore_user_state_by_device_id'
  AND restored.res_timestamp - shown.res_timestamp BETWEEN 0 AND 120000
