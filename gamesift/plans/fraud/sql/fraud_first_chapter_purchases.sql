SELECT distinct_id, count(*) AS chapter1_purchases, sum(purchase_usd)::DOUBLE AS chapter1_revenue
FROM {{scored_events}}
WHERE install_date >= DATE '2025-03-01' AND is_paid AND round(chapter) = 1
GROUP BY ALL
HAVING count(*) > 1
