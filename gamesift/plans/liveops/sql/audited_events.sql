SELECT *
FROM {{valued_events}}
ANTI JOIN (SELECT * FROM user_lists WHERE list_name IN ('potential_fraudsters', 'temp_users')) USING (distinct_id)
WHERE distinct_id IS NOT NULL AND mp_country_code NOT IN ('UA', 'IL', 'AM')
