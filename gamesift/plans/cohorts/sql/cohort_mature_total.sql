WITH report AS (
    SELECT *, horizon = 'ltv' OR diff_from_today >= TRY_CAST(horizon[2:] AS INT) AS is_mature,
           max(ftds) FILTER (horizon = 'ltv') OVER (PARTITION BY install_month, mediasource) AS ltv_ftds
    FROM {{cohort_report}}
), sums AS (
    SELECT horizon, count(*) FILTER (is_mature) AS mature_groups,
           coalesce(sum(COLUMNS('^(cost|installs|net_revenue|ftds|ltv_ftds|retained|retained_payers)$'))
                        FILTER (is_mature), 0) AS '\0'
    FROM report
    GROUP BY horizon
)
SELECT horizon, mature_groups, cost, installs::BIGINT AS installs, net_revenue, ftds::BIGINT AS ftds,
       if(cost > 0, net_revenue / cost, 0) AS roas, if(installs > 0, 100 * ftds / installs, 0) AS ftd_pct,
       if(ftds > 0, cost / ftds, 0) AS cost_per_payer,
       CASE WHEN horizon <> 'ltv' THEN if(installs > 0, 100 * retained / installs, 0) END AS retention_pct,
       CASE WHEN horizon <> 'ltv' THEN if(ltv_ftds > 0, 100 * retained_payers / ltv_ftds, 0) END AS payer_retention_pct
FROM sums
