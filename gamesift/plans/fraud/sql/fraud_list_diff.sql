WITH suspects AS MATERIALIZED {{fraud_scorecard}}, fresh AS (
    SELECT 'potential_fraudsters' AS list_name, distinct_id, total_fraud_flags AS total_flags FROM suspects
    UNION ALL
    SELECT 'fraudsters', distinct_id, total_flags FROM {{confirmed_fraudsters}}
), stored AS (
    SELECT DISTINCT list_name, distinct_id, true AS was_listed
    FROM user_lists
    WHERE list_name IN ('potential_fraudsters', 'fraudsters') AND distinct_id IS NOT NULL
)
SELECT list_name, distinct_id,
       CASE WHEN total_flags IS NULL THEN 'removed' WHEN was_listed THEN 'kept' ELSE 'added' END AS change, total_flags
FROM fresh FULL JOIN stored USING (list_name, distinct_id)
