-- The events of the clean population, with the number of their player's events on that day.
SELECT *, count(*) OVER (PARTITION BY distinct_id, event_date) AS events_that_day
FROM game_events
ANTI JOIN (SELECT * FROM user_lists WHERE list_name IN ('potential_fraudsters', 'temp_users')) USING (distinct_id)
WHERE distinct_id IS NOT NULL AND mp_country_code NOT IN ('UA', 'IL', 'AM')
