WITH errors AS (
    SELECT event_id AS error_id, distinct_id, event_timestamp AS error_time
    FROM {{collect_event_export}}
    WHERE starts_with(event_name, 'impression_error_')
), nearest AS (
    SELECT error_id, event_id AS matched_event_id, mp_event_name AS matched_event_name,
           res_timestamp::BIGINT - epoch_ms(error_time) AS offset_ms
    FROM errors JOIN game_events USING (distinct_id)
    WHERE NOT starts_with(mp_event_name, 'impression_error_') AND abs(offset_ms) <= 300000
    QUALIFY row_number() OVER (PARTITION BY error_id ORDER BY abs(offset_ms), offset_ms, event_id) = 1
)
SELECT * FROM errors LEFT JOIN nearest USING (error_id)
