WITH suspects AS MATERIALIZED {{fraud_scorecard}}, buckets AS (
    SELECT *, CASE
        WHEN players.first_country IS NULL THEN 'unknown'
        WHEN players.first_country IN ('UA', 'IL', 'AM') THEN 'test_country'
        WHEN distinct_id IN (SELECT distinct_id FROM {{temporary_users_run}}) THEN 'temporary'
        WHEN metric_kind = 'revenue' AND distinct_id IN (SELECT distinct_id FROM {{confirmed_fraudsters}}) THEN 'fraud'
        WHEN metric_kind = 'activity' AND distinct_id IN (SELECT distinct_id FROM suspects) THEN 'fraud'
        ELSE 'clean' END AS bucket
    FROM (SELECT *, unnest(['revenue', 'activity']) AS metric_kind FROM {{player_daily}})
    LEFT JOIN players USING (distinct_id)
)
SELECT metric_kind, event_date, bucket, count(*) AS users,
       sum(purchase_revenue::DECIMAL(32, 6))::DOUBLE AS purchase_revenue,
       sum(ad_revenue::DECIMAL(32, 6))::DOUBLE AS ad_revenue
FROM buckets
GROUP BY ALL
