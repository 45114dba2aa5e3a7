WITH days AS (
    SELECT cost_date AS day, coalesce(platform, 'Unknown') AS platform, coalesce(cost, 0)::DECIMAL(32, 6) AS usd
    FROM marketing_costs
    UNION ALL
    SELECT install_date, coalesce(first_platform, 'Unknown'), 0 FROM players
), months AS (
    SELECT date_trunc('month', day)::DATE AS spend_month, platform, grouping(platform) = 1 AS is_total,
           sum(usd) AS usd, count(DISTINCT day) AS days_with_data
    FROM days
    WHERE day < DATE '2026-01-20'
    GROUP BY GROUPING SETS ((spend_month, platform), (spend_month))
)
SELECT spend_month, if(is_total, 'All', platform) AS platform, is_total,
       date_diff('month', spend_month, DATE '2026-01-01')::INT AS months_ago, usd::DOUBLE AS cost, days_with_data,
       round((usd * 1000000)::BIGINT * day(last_day(spend_month)) / (10000 * days_with_data)) / 100 AS projected_cost
FROM months
