-- The confirmed fraudsters, given the scorecard as `suspects`.
WITH dated AS (
    SELECT *, CASE first_platform WHEN 'Apple' THEN DATE '2025-08-13' ELSE DATE '2025-04-17' END AS cutoff
    FROM suspects
    WHERE first_country NOT IN ('UA', 'IL') AND first_platform IN ('Apple', 'Android')
), convicted AS (
    SELECT distinct_id, COLUMNS('.*_flag$'), total_fraud_flags
    FROM dated
    WHERE CASE
        WHEN install_date >= cutoff OR EXISTS (
            SELECT 1 FROM game_events AS bought
            WHERE bought.distinct_id = dated.distinct_id AND mp_event_name = 'purchase_successful'
              AND price_original <> 0.01 AND event_date >= cutoff)
            THEN duplicate_transaction_flag + penny_purchase_flag > 0
        WHEN first_platform = 'Apple' THEN total_fraud_flags > rapid_chapter_progression_flag
        ELSE total_fraud_flags > rapid_chapter_progression_flag + suspicious_purchase_flag + rapid_purchases_flag
                                 + purchase_flow_anomaly_flag
    END
), listed AS (
    SELECT distinct_id, count(*) FILTER (manual_flag = 1) > 0 AS is_manual, min(timezone('UTC', inserted_at)) AS since
    FROM user_lists
    WHERE list_name = 'fraudsters' AND distinct_id IS NOT NULL
    GROUP BY ALL
)
SELECT distinct_id, coalesce(is_manual, false)::INT AS manual_flag, coalesce(COLUMNS('.*_flag$'), 0) AS '\0',
       coalesce(since, TIMESTAMP '2026-01-20 12:00:00') AS inserted_at, coalesce(total_fraud_flags, 0) AS total_flags
FROM convicted FULL JOIN listed USING (distinct_id)
WHERE is_manual OR total_fraud_flags > 0
