WITH user_days AS (
    SELECT event_date, platform, distinct_id, count(*) AS events
    FROM (SELECT *, unnest(['All', if(mp_os IN ('Android', 'Apple'), mp_os, 'Other')]) AS platform FROM game_events)
    WHERE distinct_id IS NOT NULL
    GROUP BY ALL
), covered AS (
    SELECT DATE '2025-01-01' + days::INT AS as_of, lookback_days, platform,
           as_of - unnest(range(lookback_days + 1))::INT AS event_date
    FROM range(385) AS d(days), unnest([0, 7, 30, 90]) AS l(lookback_days),
         unnest(['Android', 'Apple', 'Other', 'All']) AS p(platform)
)
SELECT as_of, lookback_days, platform, coalesce(sum(events), 0)::BIGINT AS event_count,
       count(DISTINCT distinct_id) AS users
FROM covered LEFT JOIN user_days USING (event_date, platform)
GROUP BY ALL
