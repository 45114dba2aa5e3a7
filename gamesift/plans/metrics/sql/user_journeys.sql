SELECT event_id, distinct_id, event_date, row_number() OVER in_order AS step_no,
       epoch_ms(res_timestamp::BIGINT) AS event_time, screen_name, lag(screen_name) OVER in_order AS previous_screen
FROM (SELECT DISTINCT * FROM game_events WHERE mp_event_name = 'screen_viewed' AND distinct_id IS NOT NULL)
WINDOW in_order AS (
    PARTITION BY distinct_id, event_date ORDER BY res_timestamp, counter_per_session_game_side NULLS FIRST, event_id)
