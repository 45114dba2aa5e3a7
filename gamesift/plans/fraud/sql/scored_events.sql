-- The events of the players who are checked for fraud.
SELECT events.*, install_date
FROM {{valued_events}} AS events
JOIN players USING (distinct_id)
ANTI JOIN (SELECT distinct_id FROM user_lists WHERE list_name = 'exclusion') USING (distinct_id)
