WITH hours AS (
    SELECT date_trunc('hour', epoch_ms(res_timestamp::BIGINT)) AS hour_start, mp_event_name, distinct_id
    FROM game_events
    WHERE distinct_id IS NOT NULL
), active AS (SELECT hour_start, count(DISTINCT distinct_id) AS active_users FROM hours GROUP BY ALL)
SELECT hour_start, mp_event_name, count(DISTINCT distinct_id) AS affected_users, active_users,
       100 * affected_users / active_users AS affected_pct
FROM hours JOIN active USING (hour_start)
WHERE starts_with(mp_event_name, 'impression_error_')
GROUP BY hour_start, mp_event_name, active_users
