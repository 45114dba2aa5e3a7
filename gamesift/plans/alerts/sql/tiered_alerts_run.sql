WITH periods AS (
    SELECT rule_id, date_trunc(if(resolution = 'H', 'hour', 'day'), event_time) AS period_start, count(*) AS row_count
    FROM {{rule_matches}}
    WHERE rule_kind = 'tiered'
    GROUP BY ALL
), tiers AS (
    SELECT rule_id, resolution, unnest(['sandbox', 'non_critical', 'critical']) AS tier,
           unnest([threshold_sandbox, threshold_non_critical, threshold_critical]) AS threshold,
           unnest([cap_sandbox, cap_non_critical, cap_critical]) AS cap
    FROM alert_rules
)
SELECT rule_id, period_start, tier, row_count, threshold,
       CASE WHEN row_count < threshold THEN 'below'
            WHEN resolution = 'H' AND cap > 0 AND count(*) FILTER (row_count >= threshold) OVER earlier >= cap
                THEN 'capped'
            ELSE 'sent' END AS outcome,
       row_count > 100 AS high_volume
FROM periods JOIN tiers USING (rule_id)
WHERE threshold IS NOT NULL
WINDOW earlier AS (
    PARTITION BY rule_id, tier, period_start::DATE ORDER BY period_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
