SELECT audit, column_name, coalesce(regexp_replace(version::VARCHAR, '\.0$', ''), 'Unknown') AS app_version,
       sum(occurrences)::BIGINT AS tested, sum(if(value IS NULL, occurrences, 0))::BIGINT AS null_count,
       sum(if(is_valid, occurrences, 0))::BIGINT AS valid_count,
       sum(if(is_valid, 0, occurrences))::BIGINT AS invalid_count
FROM {{checked_values}}
GROUP BY ALL
