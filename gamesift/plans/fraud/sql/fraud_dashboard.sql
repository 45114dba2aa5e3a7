WITH suspects AS MATERIALIZED {{fraud_scorecard}}, fraudsters AS MATERIALIZED {{confirmed_fraudsters}}, labels AS (
    SELECT 'list' AS panel, 'fraudsters' AS label FROM fraudsters
    UNION ALL SELECT 'list', 'potential_fraudsters' FROM suspects
    UNION ALL SELECT 'list', 'offerwall_cheaters' FROM suspects WHERE is_offerwall_cheater
    UNION ALL SELECT 'day', strftime(inserted_at, '%Y-%m-%d') FROM fraudsters WHERE inserted_at >= DATE '2025-10-22'
    UNION ALL SELECT 'primary_flag', regexp_extract(to_json(fraudsters)::VARCHAR, '"(\w+_flag)":1', 1) FROM fraudsters
    UNION ALL SELECT 'detection', CASE manual_flag WHEN 1 THEN 'manual' ELSE 'automated' END FROM fraudsters
    UNION ALL SELECT 'platform', coalesce(first_platform, 'Unknown')
    FROM fraudsters LEFT JOIN players USING (distinct_id)
    UNION ALL SELECT 'country', coalesce(first_country, 'Unknown')
    FROM fraudsters LEFT JOIN suspects USING (distinct_id)
)
SELECT panel, label, count(*) AS users
FROM labels
GROUP BY panel, label
QUALIFY panel <> 'country' OR row_number() OVER (PARTITION BY panel ORDER BY count(*) DESC, label) <= 20
