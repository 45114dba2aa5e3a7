WITH per_player AS (
    SELECT distinct_id, coalesce(first_platform, 'Unknown') AS platform, coalesce(first_country, 'Unknown') AS country,
           count(*) FILTER (event_date >= DATE '2025-12-21') AS recent, coalesce(sum(purchase_usd + ad_usd), 0) AS ltv
    FROM players LEFT JOIN {{valued_events}} USING (distinct_id)
    GROUP BY ALL
)
SELECT dimension, label, count(*) AS users, count(*) FILTER (recent > 0) AS active_users,
       sum(recent)::BIGINT AS recent_events, sum(ltv)::DOUBLE / count(*) AS avg_ltv
FROM per_player UNPIVOT (label FOR dimension IN (platform, country))
GROUP BY dimension, label
QUALIFY dimension = 'platform' OR row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label) <= 20
