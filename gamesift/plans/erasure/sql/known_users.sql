-- What the player table and the event log know of each user.
SELECT distinct_id, install_date AS installed_on, last_seen,
       concat(first_idfa, last_idfa, first_gaid, last_gaid) <> '' AS has_advertising_id
FROM players
FULL JOIN (SELECT distinct_id, max(event_date) AS last_seen FROM game_events GROUP BY ALL) USING (distinct_id)
