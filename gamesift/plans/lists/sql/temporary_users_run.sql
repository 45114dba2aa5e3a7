WITH recent AS (
    SELECT * FROM game_events WHERE mp_os = 'Android' AND event_date >= DATE '2026-01-18'
), entries AS (
    SELECT shown.distinct_id, true AS is_new
    FROM recent AS shown JOIN recent AS restored USING (device_id)
    WHERE shown.mp_event_name = 'impression_privacy'
      AND restored.mp_event_name = 'impression_restore_user_state_by_device_id'
      AND restored.res_timestamp - shown.res_timestamp BETWEEN 0 AND 120000
    UNION ALL
    SELECT distinct_id, false FROM user_lists WHERE list_name = 'temp_users'
)
SELECT distinct_id, bool_and(is_new) AS is_new FROM entries WHERE distinct_id IS NOT NULL GROUP BY ALL
