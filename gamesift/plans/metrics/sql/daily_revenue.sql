SELECT event_date, count(DISTINCT distinct_id) AS dau, sum(purchase_usd)::DOUBLE AS purchase_revenue,
       sum(ad_usd)::DOUBLE AS ad_revenue, sum(purchase_usd + ad_usd)::DOUBLE AS total_revenue,
       round((sum(purchase_usd + ad_usd) * 1000000)::BIGINT / (100 * dau)) / 10000 AS arpdau
FROM {{valued_events}}
JOIN players USING (distinct_id)
ANTI JOIN (SELECT * FROM user_lists WHERE list_name IN ('fraudsters', 'temp_users')) USING (distinct_id)
WHERE first_country NOT IN ('UA', 'IL', 'AM')
GROUP BY event_date
