WITH sums AS (
    SELECT date_trunc('month', install_date)::DATE AS install_month, mediasource, horizon,
           sum(cost + rt_cost)::DOUBLE AS cost, sum(installs)::BIGINT AS installs, count(DISTINCT install_date) AS days,
           (DATE '2026-01-20' - max(install_date))::INT AS diff_from_today,
           sum(bought * CASE WHEN is_fixed AND horizon <> 'ltv' THEN 0.85 ELSE 0.7 END + ads) AS net_revenue,
           sum(ftds)::BIGINT AS ftds, sum(ltv_ftds) AS ltv_ftds, sum(retained)::BIGINT AS retained,
           sum(retained_payers)::BIGINT AS retained_payers
    FROM {{cohort_outcomes}}
    WHERE install_date < DATE '2026-01-20' AND platform IN ('Apple', 'Android')
    GROUP BY ALL
)
SELECT install_month, mediasource, horizon, cost, installs, cost / nullif(installs, 0) AS cpi,
       cost / days AS avg_daily_cost, installs / days AS avg_daily_installs, diff_from_today,
       net_revenue, net_revenue / nullif(cost, 0) AS roas,
       ftds, 100 * ftds / nullif(installs, 0) AS ftd_pct, cost / nullif(ftds, 0) AS cost_per_payer,
       retained, 100 * retained / nullif(installs, 0) AS retention_pct,
       retained_payers, 100 * retained_payers / nullif(ltv_ftds, 0) AS payer_retention_pct
FROM sums
