WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS grain,
           unnest([install_date, install_date - dayofweek(install_date)::INT, date_trunc('month', install_date)::DATE])
               AS period_start
    FROM {{cohort_outcomes}}
    WHERE horizon IN ('d1', 'd7', 'd30', 'd90', 'ltv')
)
SELECT * FROM {{cohort_period_rates}}
