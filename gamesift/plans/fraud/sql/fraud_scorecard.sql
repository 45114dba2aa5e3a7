WITH limits AS {{fraud_balance_limits}}, pennies AS {{fraud_penny_purchases}}, findings AS (
    SELECT distinct_id, 1 AS fast_progression_flag FROM {{fraud_fast_progression}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS excessive_harvests_flag FROM {{fraud_excessive_harvests}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS suspicious_purchase_flag FROM pennies
    UNION ALL BY NAME SELECT distinct_id, 1 AS rapid_purchases_flag FROM {{fraud_rapid_purchases}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS purchase_flow_anomaly_flag FROM {{fraud_purchase_flow}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS high_balance_flag FROM limits WHERE violation = 'high'
    UNION ALL BY NAME SELECT distinct_id, 1 AS negative_balance_flag FROM limits WHERE violation = 'negative'
    UNION ALL BY NAME SELECT distinct_id, 1 AS large_jump_flag FROM {{fraud_balance_jumps}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS privacy_abandonment_flag FROM {{fraud_privacy_abandonment}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS rapid_chapter_progression_flag FROM {{fraud_rapid_chapters}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS refund_abuse_flag FROM {{fraud_refund_abuse}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS high_tutorial_balance_flag FROM {{fraud_tutorial_balance}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS multiple_chapter1_purchases_flag FROM {{fraud_first_chapter_purchases}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS duplicate_transaction_flag FROM {{fraud_duplicate_transactions}}
    UNION ALL BY NAME SELECT distinct_id, 1 AS penny_purchase_flag FROM pennies WHERE is_repeated
), flags AS (
    SELECT distinct_id, count(COLUMNS('.*_flag'))::INT AS '\0', count(*)::INT AS total_fraud_flags
    FROM findings
    GROUP BY distinct_id
)
SELECT distinct_id, coalesce(last_device_id, first_device_id) AS device_id, coalesce(last_idfa, first_idfa) AS idfa,
       coalesce(last_gaid, first_gaid) AS gaid, coalesce(first_mediasource, last_mediasource) AS mediasource,
       CASE mediasource WHEN 'coinquay' THEN 'CoinQuay' WHEN 'taskfern' THEN 'TaskFern' WHEN 'perk reef' THEN 'PerkReef'
                        ELSE coalesce(mediasource, 'Unknown') END AS source_network,
       first_country, first_platform, install_date, flags.* EXCLUDE (distinct_id),
       NOT (total_fraud_flags = 1 AND privacy_abandonment_flag = 1) AS is_offerwall_cheater
FROM flags JOIN players USING (distinct_id)
WHERE total_fraud_flags > rapid_chapter_progression_flag
