WITH impressions AS {{collect_ad_revenue}}
SELECT 'day' AS breakdown, impression_date, 'All' AS ad_format, 'All' AS country, count(*) AS impressions,
       sum(revenue::DECIMAL(32, 6))::DOUBLE AS revenue
FROM impressions GROUP BY impression_date
UNION ALL
SELECT 'detail', impression_date, ad_format, country, count(*), sum(revenue::DECIMAL(32, 6))::DOUBLE
FROM impressions WHERE impression_date >= DATE '2026-01-13' GROUP BY ALL
