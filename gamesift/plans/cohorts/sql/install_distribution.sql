WITH installs AS (
    SELECT (install_date - dayofweek(install_date)::INT)::VARCHAR AS week, strftime(install_date, '%Y-%m-01') AS month,
           regexp_replace(first_app_version::VARCHAR, '\.0$', '') AS version, first_platform AS platform,
           first_mediasource AS mediasource, first_country AS country, media_type, count(*) OVER () AS everyone
    FROM players
    WHERE install_date IS NOT NULL AND lower(first_platform) <> 'none'
), counted AS (
    SELECT dimension, label, count(*) AS users, count(*) / everyone AS share
    FROM installs UNPIVOT (label FOR dimension IN (week, month, version, platform, mediasource, country, media_type))
    GROUP BY dimension, label, everyone
)
SELECT *, dimension = 'version' AND label IS NOT DISTINCT FROM (
           SELECT arg_max(label, TRY_CAST(label AS DOUBLE)) FROM counted WHERE dimension = 'version' AND users > 10000
       ) AS is_default
FROM counted
