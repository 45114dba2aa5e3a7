SELECT CASE grouping(install_version, media_type)
           WHEN 0 THEN 'detail' WHEN 1 THEN 'version' WHEN 2 THEN 'media_type' ELSE 'total' END AS breakdown,
       install_date, install_version, platform, mediasource, media_type, sum(total_users)::BIGINT AS users,
       sum(COLUMNS('^(pct|ratio)_.*') * total_users) / sum(total_users) AS '\0'
FROM {{build_onboarding_cube}}
WHERE lower(platform) <> 'none' AND install_date BETWEEN DATE '2025-10-20' AND DATE '2026-01-20'
GROUP BY GROUPING SETS (
    (install_date, install_version, platform, mediasource, media_type), (install_version), (media_type), ())
HAVING count(*) > 0
