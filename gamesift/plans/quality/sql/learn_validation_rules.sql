WITH trusted AS (
    SELECT *
    FROM (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (event_id, event_date, loaded_at) FROM game_events))
    LEFT JOIN (SELECT * FROM {{counted_values}} WHERE is_clean AND version = 0.377) USING (column_name)
)
SELECT column_name,
       CASE WHEN count(value) < 20 OR 100 * count(value) <= sum(occurrences) THEN 'value_set'
            WHEN bool_or(is_epoch) THEN 'timestamp'
            WHEN count(text_class) = count(value) AND count(DISTINCT text_class) = 1 THEN 'pattern'
            WHEN count(number) > 0 THEN 'range'
            ELSE 'length' END AS rule_kind,
       count(value) AS distinct_count,
       CASE rule_kind WHEN 'timestamp' THEN if(max(number) > 2e10, 1577836800000, 1577836800)
                      WHEN 'range' THEN min(number) WHEN 'length' THEN min(length(text)) END AS lower_bound,
       CASE rule_kind WHEN 'timestamp' THEN if(max(number) > 2e10, 1893456000000, 1893456000)
                      WHEN 'range' THEN max(number) WHEN 'length' THEN max(length(text)) END AS upper_bound,
       CASE rule_kind WHEN 'pattern' THEN max(text_class) END AS text_pattern
FROM trusted
GROUP BY column_name
