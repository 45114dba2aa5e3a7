WITH periods AS (
    SELECT *, 'week' AS grain, install_date - dayofweek(install_date)::INT AS period_start
    FROM {{cohort_outcomes}}
    WHERE horizon IN ('d7', 'ltv') AND media_type = 'Offerwalls' AND install_date >= DATE '2025-11-09'
)
SELECT * EXCLUDE (grain) FROM {{cohort_period_rates}}
