WITH events AS (
    SELECT DISTINCT event_id, version_float::VARCHAR AS source_version, mp_event_name,
           ('0x' || md5(res_timestamp::BIGINT::VARCHAR)[1:15])::BIGINT AS hash
    FROM game_events ANTI JOIN (SELECT * FROM user_lists WHERE list_name = 'potential_fraudsters') USING (distinct_id)
    WHERE mp_country_code NOT IN ('UA', 'IL', 'AM') AND version_float IN (0.377, 0.378)
), drawn AS (
    SELECT *, hash % ceil(count(*) OVER (PARTITION BY source_version) / 10000)::BIGINT = 0 AS is_candidate FROM events
), typed AS (
    SELECT *, if(sample_mode = 'keep_purchases' AND mp_event_name = 'purchase_successful', 'purchase', 'sampled')
                  AS sample_type
    FROM (SELECT *, unnest(['plain', 'keep_purchases']) AS sample_mode FROM drawn)
)
SELECT sample_mode, event_id, source_version, sample_type, mp_event_name
FROM typed
WHERE is_candidate OR sample_type = 'purchase'
QUALIFY sample_type = 'purchase'
     OR row_number() OVER (PARTITION BY sample_mode, source_version, sample_type ORDER BY hash, event_id) <= 10000
