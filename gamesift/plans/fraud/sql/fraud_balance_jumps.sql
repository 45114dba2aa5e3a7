WITH rises AS (
    SELECT distinct_id, event_time, row_number() OVER in_order AS position,
           round(credit_balance) - coalesce(lag(round(credit_balance)) OVER in_order, 0) AS credits,
           round(metapoint_balance) - coalesce(lag(round(metapoint_balance)) OVER in_order, 0) AS metapoints,
           bool_or(contains(mp_event_name, 'reward')) OVER (in_order ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING)
               AS is_rewarded
    FROM {{scored_events}}
    WHERE event_date >= DATE '2025-03-01' AND coalesce(credit_balance, metapoint_balance) IS NOT NULL
    WINDOW in_order AS (PARTITION BY distinct_id ORDER BY place)
)
SELECT distinct_id, count(*) AS jumps, min(event_time) AS first_jump_time,
       max(greatest(credits, metapoints))::BIGINT AS largest_jump
FROM rises
WHERE position > 1 AND (credits > 40000 OR metapoints > 100000) AND NOT is_rewarded
GROUP BY ALL
