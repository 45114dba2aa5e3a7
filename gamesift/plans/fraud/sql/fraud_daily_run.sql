WITH suspects AS MATERIALIZED {{fraud_scorecard}}
SELECT * EXCLUDE (total_flags) FROM {{confirmed_fraudsters}}
