WITH clean AS MATERIALIZED (SELECT * FROM {{checked_values}} WHERE is_clean), checked AS (
    SELECT column_name, value, occurrences, if(audit IS NULL, rules.rule_kind, 'explicit') AS kind,
           value IS NULL OR CASE kind
               WHEN 'explicit' THEN is_valid
               WHEN 'value_set' THEN was_seen IS NOT NULL
               WHEN 'pattern' THEN coalesce(
                   text_class = text_pattern OR (text_pattern = 'alphanumeric' AND text_class IN ('digits', 'letters')),
                   false)
               WHEN 'length' THEN length(text) BETWEEN lower_bound AND upper_bound
               ELSE number BETWEEN lower_bound AND upper_bound END AS passes
    FROM clean
    JOIN {{learn_validation_rules}} AS rules USING (column_name)
    LEFT JOIN (SELECT column_name, value, true AS was_seen FROM clean WHERE version = 0.377) USING (column_name, value)
    WHERE version = 0.378
)
SELECT column_name, kind AS rule_kind, sum(occurrences)::BIGINT AS tested,
       sum(if(value IS NULL, occurrences, 0))::BIGINT AS null_count,
       sum(if(passes, occurrences, 0))::BIGINT AS valid_count, tested - valid_count AS invalid_count,
       valid_count / tested AS valid_ratio,
       coalesce((list(value ORDER BY value) FILTER (NOT passes))[1:5], []) AS invalid_examples,
       CASE column_name WHEN 'mp_os' THEN 'QA-101' WHEN 'chapter' THEN 'QA-102' END AS known_ticket
FROM checked
GROUP BY column_name, kind
