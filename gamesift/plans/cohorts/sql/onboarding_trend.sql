WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain,
           unnest([install_date, install_date - dayofweek(install_date)::INT, date_trunc('month', install_date)::DATE])
               AS period_start
    FROM {{build_onboarding_cube}}
    WHERE lower(platform) <> 'none'
)
SELECT grain, period_start, metric, sum(total_users)::BIGINT AS users, sum(share * total_users) / users AS rate
FROM periods
UNPIVOT INCLUDE NULLS (share FOR metric IN (pct_1, pct_2, pct_3, pct_4, pct_5, ratio_2, ratio_3, ratio_4, ratio_5))
GROUP BY grain, period_start, metric
