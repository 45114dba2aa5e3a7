WITH client AS (
    SELECT distinct_id, event_date AS revenue_date, count(*) AS shown, sum(ad_usd) AS usd
    FROM {{valued_events}} WHERE is_ad AND distinct_id <> '' GROUP BY ALL
), network AS (
    SELECT user_id AS distinct_id, impression_date AS revenue_date, count(*) AS shown,
           sum(revenue::DECIMAL(32, 6)) AS usd
    FROM {{collect_ad_revenue}} WHERE user_id <> '' GROUP BY ALL
)
SELECT distinct_id, revenue_date,
       CASE WHEN network.shown IS NULL THEN 'client_only' WHEN client.shown IS NULL THEN 'network_only' ELSE 'both' END
           AS status,
       coalesce(client.shown, 0) AS client_impressions, coalesce(network.shown, 0) AS network_impressions,
       coalesce(client.usd, 0)::DOUBLE AS client_revenue, coalesce(network.usd, 0)::DOUBLE AS network_revenue,
       (coalesce(network.usd, 0) - coalesce(client.usd, 0))::DOUBLE AS difference
FROM client FULL JOIN network USING (distinct_id, revenue_date)
