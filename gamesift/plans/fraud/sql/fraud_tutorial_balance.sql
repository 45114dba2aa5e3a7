SELECT distinct_id, max(first_credit_balance) AS max_first_balance, max(last_credit_balance) AS max_last_balance,
       greatest(max_first_balance, max_last_balance) AS highest_balance
FROM {{player_chapter_daily}}
WHERE event_date >= DATE '2025-03-01' AND chapter BETWEEN 1 AND 3
  AND (first_credit_balance > 4990 OR last_credit_balance > 4950)
  AND distinct_id IN (SELECT distinct_id FROM {{scored_events}})
GROUP BY distinct_id
HAVING sum(purchase_revenue::DECIMAL(32, 6)) = 0
