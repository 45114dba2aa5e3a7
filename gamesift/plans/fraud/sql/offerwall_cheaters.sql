SELECT source_network, distinct_id, device_id, idfa, gaid, install_date,
       array_to_string(regexp_extract_all(to_json(suspect)::VARCHAR, '"(\w+)_flag":1', 1), ', ') AS reasons
FROM {{fraud_scorecard}} AS suspect
WHERE is_offerwall_cheater
