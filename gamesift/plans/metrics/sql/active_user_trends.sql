WITH calendar AS (
    SELECT day::DATE AS as_of FROM generate_series(DATE '2025-01-02', DATE '2026-01-20', INTERVAL 1 DAY) AS days(day)
), active AS (
    SELECT DISTINCT distinct_id, event_date FROM game_events
    WHERE mp_event_name = 'session_start' AND distinct_id IS NOT NULL
), seen AS (
    SELECT as_of, distinct_id, bool_or(event_date = as_of - 1) AS yesterday,
           bool_or(event_date >= as_of - 7) AS this_week, bool_or(as_of - event_date BETWEEN 8 AND 14) AS last_week
    FROM calendar LEFT JOIN active ON event_date BETWEEN as_of - 30 AND as_of
    GROUP BY ALL
)
SELECT as_of, count(*) FILTER (yesterday) AS dau, count(*) FILTER (this_week) AS wau, count(distinct_id) AS mau,
       dau / nullif(mau, 0) AS stickiness, count(*) FILTER (last_week) AS previous_users,
       count(*) FILTER (last_week AND this_week) AS retained_users,
       retained_users / nullif(previous_users, 0) AS rolling_retention
FROM seen
GROUP BY as_of
