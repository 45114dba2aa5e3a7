WITH steps AS (
    SELECT date_trunc('month', event_date)::DATE AS funnel_month, distinct_id, res_timestamp AS ms,
           list_position(['impression_store', 'purchase_click', 'purchase_successful'], mp_event_name) AS step
    FROM game_events
    WHERE distinct_id IS NOT NULL AND step > 0
), clicked AS (
    SELECT later.* FROM steps AS earlier JOIN steps AS later USING (funnel_month, distinct_id)
    WHERE earlier.step = 1 AND later.step = 2 AND later.ms - earlier.ms BETWEEN 0 AND 600000
), bought AS (
    SELECT later.* FROM clicked JOIN steps AS later USING (funnel_month, distinct_id)
    WHERE later.step = 3 AND later.ms - clicked.ms BETWEEN 0 AND 600000
), reached AS (
    SELECT 'timed' AS funnel_mode, * FROM (FROM steps WHERE step = 1 UNION FROM clicked UNION FROM bought)
    UNION ALL
    SELECT 'any_order', * FROM steps
    QUALIFY step = dense_rank() OVER (PARTITION BY funnel_month, distinct_id ORDER BY step)
), lines AS (
    SELECT *, unnest([1, 2, 3]) AS step
    FROM (SELECT DISTINCT funnel_month, unnest(['any_order', 'timed']) AS funnel_mode FROM steps WHERE step = 1)
)
SELECT funnel_month, funnel_mode, step::INT AS step_no, count(DISTINCT distinct_id) AS users,
       users / nullif(lag(users) OVER (PARTITION BY funnel_month, funnel_mode ORDER BY step), 0) AS conversion
FROM lines LEFT JOIN reached USING (funnel_month, funnel_mode, step)
GROUP BY funnel_month, funnel_mode, step
