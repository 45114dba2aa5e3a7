WITH balances AS (
    SELECT distinct_id, event_time, round(credit_balance) AS credits, round(metapoint_balance) AS metapoints
    FROM {{scored_events}}
    WHERE event_date >= DATE '2025-03-01'
)
SELECT distinct_id, 'high' AS violation, count(*) AS violations, min(event_time) AS first_time,
       max(greatest(credits, metapoints))::BIGINT AS extreme_balance
FROM balances WHERE credits > 245000 OR metapoints > 850000 GROUP BY distinct_id
UNION ALL
SELECT distinct_id, 'negative', count(*), min(event_time), min(least(credits, metapoints))::BIGINT
FROM balances WHERE credits < 0 OR metapoints < 0 GROUP BY distinct_id
