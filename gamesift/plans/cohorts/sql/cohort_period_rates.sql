-- The charted rates for a table `periods` of `cohort_outcomes` with a grain and period_start.
WITH sums AS (
    SELECT grain, period_start, horizon, (DATE '2026-01-20' - max(install_date))::INT AS diff_from_today,
           CASE WHEN day IS NULL OR diff_from_today >= day THEN 1 END AS shown,
           sum(COLUMNS('^(cost|installs|bought|ads|ftds|ltv_ftds|retained|retained_payers)$'))::DOUBLE AS '\0'
    FROM periods
    WHERE install_date < DATE '2026-01-20'
    GROUP BY grain, period_start, horizon, day
)
SELECT grain, period_start, horizon, cost, installs::BIGINT AS installs, diff_from_today,
       shown * (0.7 * bought + ads) / nullif(cost, 0) AS roas, shown * 100 * ftds / nullif(installs, 0) AS ftd_pct,
       shown * 100 * retained / nullif(installs, 0) AS retention_pct,
       shown * 100 * retained_payers / nullif(ltv_ftds, 0) AS payer_retention_pct
FROM sums
