WITH suspects AS MATERIALIZED {{fraud_scorecard}}
SELECT distinct_id, row_number() OVER (ORDER BY inserted_at DESC, distinct_id)::INT AS list_position, inserted_at,
       coalesce(players.first_platform, 'Unknown') AS platform, coalesce(suspects.first_country, 'Unknown') AS country,
       players.install_date, manual_flag, total_flags
FROM {{confirmed_fraudsters}} LEFT JOIN players USING (distinct_id) LEFT JOIN suspects USING (distinct_id)
QUALIFY list_position <= 1000
