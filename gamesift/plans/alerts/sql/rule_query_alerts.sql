WITH results AS (
    SELECT 'negative_credits' AS rule_name, count(*) AS row_count, false AS all_zero
    FROM game_events WHERE credit_balance < 0
    UNION ALL
    SELECT 'failed_payers', count(DISTINCT distinct_id), false FROM game_events WHERE mp_event_name = 'purchase_failed'
    UNION ALL
    SELECT 'missing_users', 1, count(*) = 0 FROM game_events WHERE distinct_id IS NULL
    UNION ALL
    SELECT 'future_events', 1, count(*) = 0 FROM game_events WHERE event_date > DATE '2026-01-20'
)
SELECT rule_name, tier, threshold::BIGINT AS threshold, row_count, all_zero,
       row_count >= threshold AND NOT all_zero AS fired, row_count > 100 AS high_volume
FROM (SELECT *, unnest(['sandbox', 'non_critical', 'critical']) AS tier, unnest([1, 10, 100]) AS threshold FROM results)
