-- One row per event and parameter, nulls included. `is_clean` marks the events that release checks use.
WITH events AS (
    SELECT * EXCLUDE (event_id, event_date, loaded_at), version_float AS version,
           mp_country_code NOT IN ('UA', 'IL', 'AM') AND NOT EXISTS (
               SELECT 1 FROM user_lists
               WHERE list_name = 'potential_fraudsters'
                   AND user_lists.distinct_id = game_events.distinct_id) AS is_clean
    FROM game_events
), written AS (
    SELECT version, is_clean, COLUMNS(* EXCLUDE (version, is_clean))::VARCHAR FROM events
)
SELECT version, is_clean, column_name, CASE WHEN column_type <> 'VARCHAR' THEN cell::DOUBLE END AS number,
       CASE WHEN column_type = 'VARCHAR' THEN cell END AS text,
       coalesce(text, regexp_replace(TRY_CAST(cell AS DECIMAL(38, 18))::VARCHAR, '\.?0*$', '')) AS value
FROM written UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (version, is_clean))))
JOIN (DESCRIBE game_events) USING (column_name)
