-- The event log with each event's time, its place in event order and what it earned and spent.
SELECT *, epoch_ms(res_timestamp::BIGINT) AS event_time,
       row_number() OVER (ORDER BY res_timestamp, counter_per_session_game_side NULLS FIRST, event_id) AS place,
       coalesce(mp_event_name = 'purchase_successful' AND price_original <> 0.01 AND currency <> 'UAH', false)
           AS is_paid,
       coalesce(CASE WHEN is_paid THEN price_usd END, 0)::DECIMAL(32, 6) AS purchase_usd,
       mp_event_name = 'rewarded_video_revenue_from_impression_data' AS is_ad,
       coalesce(CASE WHEN is_ad THEN revenue END, 0)::DECIMAL(32, 6) AS ad_usd,
       coalesce(CASE mp_event_name WHEN 'generation' THEN abs(delta_credits)
                                   WHEN 'bubble_purchase' THEN bubble_cost END, 0) AS credits_spent
FROM game_events
