-- The acquisition cube in long form: one row per cell and horizon, where a null `day` is the lifetime.
WITH horizons AS (
    SELECT unnest([0, 1, 3, 7, 14, 21, 30, 45, 60, 75, 90, 120, 150, 180, 210, 240, 270, 300, 330, 360, NULL]) AS day
), ages AS (
    SELECT distinct_id, event_date - install_date AS age, bool_or(is_paid) AS paid, sum(purchase_usd) AS bought,
           sum(ad_usd) AS ads
    FROM {{valued_events}} JOIN players USING (distinct_id)
    WHERE event_date >= install_date
    GROUP BY ALL
), parts AS (
    SELECT distinct_id, day, install_date, first_platform AS platform, first_country AS country,
           first_mediasource AS mediasource, campaign_name, media_type,
           sum(bought) FILTER (age <= day OR day IS NULL) AS bought, sum(ads) FILTER (age <= day OR day IS NULL) AS ads,
           bool_or(paid) FILTER (age <= day OR day IS NULL) AS has_paid, bool_or(paid) AS ever_paid,
           bool_or(age = day) AS returned
    FROM horizons, players LEFT JOIN ages USING (distinct_id)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT day, cost_date AS install_date, marketing_costs.* EXCLUDE (cost_id, cost_date) FROM horizons, marketing_costs
), labelled AS (
    SELECT coalesce(COLUMNS(['platform', 'country', 'mediasource', 'campaign_name', 'media_type']), 'Unknown') AS '\0',
           * EXCLUDE (platform, country, mediasource, campaign_name, media_type)
    FROM parts
)
SELECT install_date, platform, country, mediasource, campaign_name, media_type, day,
       coalesce('d' || day, 'ltv') AS horizon,
       count(*) FILTER (net_share = 'fixed_15') > 0 AS is_fixed, count(distinct_id) AS installs,
       coalesce(sum(cost::DECIMAL(32, 6)), 0) AS cost, coalesce(sum(rt_cost::DECIMAL(32, 6)), 0) AS rt_cost,
       coalesce(sum(bought), 0)::DOUBLE AS bought, coalesce(sum(ads), 0)::DOUBLE AS ads,
       count(*) FILTER (has_paid) AS ftds, count(*) FILTER (ever_paid) AS ltv_ftds,
       CASE WHEN day IS NOT NULL THEN count(*) FILTER (returned) END AS retained,
       CASE WHEN day IS NOT NULL THEN count(*) FILTER (returned AND ever_paid) END AS retained_payers
FROM labelled
WHERE install_date IS NOT NULL
GROUP BY install_date, platform, country, mediasource, campaign_name, media_type, day
