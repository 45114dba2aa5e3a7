WITH placed AS (
    SELECT DISTINCT event_id, event_date, device_id, distinct_id, mp_event_name, chapter, dense_rank() OVER (
        PARTITION BY device_id ORDER BY res_timestamp, counter_per_session_game_side NULLS FIRST, event_id
    ) AS place
    FROM game_events
    WHERE device_id IS NOT NULL
), trail AS (
    SELECT event_id, event_date, device_id, lag(distinct_id) OVER in_order AS distinct_id_before,
           distinct_id AS distinct_id_after, lag(round(chapter)::BIGINT) OVER in_order AS prev_chapter,
           round(chapter)::BIGINT AS chapter_after_drop,
           arg_max(round(chapter)::BIGINT, place) OVER (PARTITION BY device_id) AS latest_chapter, place
    FROM placed
    WHERE distinct_id IS NOT NULL AND chapter BETWEEN 1 AND 118
    WINDOW in_order AS (PARTITION BY device_id ORDER BY place)
), losses AS (
    SELECT *, lead(place) OVER (PARTITION BY device_id ORDER BY place) AS next_place
    FROM trail
    WHERE chapter_after_drop < prev_chapter
)
SELECT * EXCLUDE (place, next_place), EXISTS (
           FROM placed
           WHERE placed.device_id = losses.device_id AND mp_event_name = 'impression_restore_user_state_by_device_id'
             AND placed.place >= losses.place AND (placed.place >= next_place) IS NOT TRUE
       ) AS is_restore_user_state,
       prev_chapter > latest_chapter AS is_permanent
FROM losses
