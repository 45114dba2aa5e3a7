WITH lives AS (
    SELECT distinct_id, install_date, count(DISTINCT event_date) AS active_days,
           count(*) FILTER (is_paid) AS ltv_purchases, coalesce(sum(purchase_usd), 0)::DOUBLE AS ltv_iap_revenue,
           coalesce(sum(ad_usd), 0)::DOUBLE AS ltv_ad_revenue,
           coalesce(sum(purchase_usd + ad_usd), 0)::DOUBLE AS ltv_revenue,
           min(event_time) FILTER (is_paid) AS first_purchase_time,
           first(price_usd ORDER BY place) FILTER (is_paid) AS first_purchase_value, max(event_time) AS last_event_time,
           round(arg_max(chapter, place))::BIGINT AS last_chapter,
           arg_max(credit_balance, place) AS last_credit_balance,
           list(DISTINCT coalesce(event_date - install_date, -1)) AS ages
    FROM players LEFT JOIN {{valued_events}} USING (distinct_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (ages),
       (0 IN ages)::INT AS d0_retention, (1 IN ages)::INT AS d1_retention, (3 IN ages)::INT AS d3_retention,
       (7 IN ages)::INT AS d7_retention, (14 IN ages)::INT AS d14_retention, (21 IN ages)::INT AS d21_retention,
       (30 IN ages)::INT AS d30_retention, (45 IN ages)::INT AS d45_retention, (60 IN ages)::INT AS d60_retention,
       (75 IN ages)::INT AS d75_retention, (90 IN ages)::INT AS d90_retention, (120 IN ages)::INT AS d120_retention,
       (150 IN ages)::INT AS d150_retention, (180 IN ages)::INT AS d180_retention
FROM lives
