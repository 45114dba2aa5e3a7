WITH cells AS (
    SELECT * FROM {{cohort_outcomes}}
    WHERE horizon = 'ltv' AND install_date < DATE '2026-01-20' AND platform IN ('Apple', 'Android')
)
SELECT dimension, label, sum(installs)::BIGINT AS installs
FROM cells UNPIVOT (label FOR dimension IN (platform, country, mediasource, campaign_name, media_type))
GROUP BY ALL
