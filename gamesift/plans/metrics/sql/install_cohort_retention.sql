WITH clean AS (
    SELECT *, event_date - install_date AS age, DATE '2026-01-20' - install_date AS cohort_age
    FROM players
    ANTI JOIN (SELECT * FROM user_lists WHERE list_name IN ('potential_fraudsters', 'temp_users')) USING (distinct_id)
    LEFT JOIN game_events USING (distinct_id)
    WHERE first_country NOT IN ('UA', 'IL', 'AM') AND install_date IS NOT NULL
)
SELECT install_date, count(DISTINCT distinct_id) AS installs,
       count(DISTINCT distinct_id) FILTER (age = 0 AND mp_event_name = 'onboarding_completed') AS activated,
       activated / installs AS activation_rate,
       CASE WHEN cohort_age > 1 THEN count(DISTINCT distinct_id) FILTER (age = 1) END AS d1_retained,
       CASE WHEN cohort_age > 7 THEN count(DISTINCT distinct_id) FILTER (age = 7) END AS d7_retained,
       CASE WHEN cohort_age > 30 THEN count(DISTINCT distinct_id) FILTER (age = 30) END AS d30_retained,
       round(10000 * d1_retained / installs) / 100 AS d1_retention_pct,
       round(10000 * d7_retained / installs) / 100 AS d7_retention_pct,
       round(10000 * d30_retained / installs) / 100 AS d30_retention_pct
FROM clean
GROUP BY install_date, cohort_age
