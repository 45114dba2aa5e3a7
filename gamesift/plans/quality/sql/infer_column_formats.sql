WITH shaped AS (
    SELECT *, CASE WHEN text SIMILAR TO '[0-9]+' THEN 'numeric'
                   WHEN text SIMILAR TO '[[:alnum:]]+' THEN 'alphanumeric'
                   WHEN text SIMILAR TO '[[:xdigit:]-]+' THEN 'uuid_like'
                   WHEN text SIMILAR TO '[[:alnum:]+/=]+' THEN 'base64_like' END AS shape,
           10 * sum(occurrences) OVER (PARTITION BY column_name, shape)
               > 9 * sum(occurrences) FILTER (value IS NOT NULL) OVER (PARTITION BY column_name) AS dominates
    FROM {{counted_values}}
)
SELECT column_name,
       CASE WHEN bool_or(is_epoch) THEN if(max(number) > 2e10, 'unix_ms', 'unix_s')
            WHEN bool_or(regexp_matches(text, '^\d{4}-\d\d-\d\d')) THEN 'iso' END AS time_format,
       max(shape) FILTER (dominates) AS id_shape,
       CASE WHEN count(DISTINCT text_class) = 1 THEN max(text_class) END AS text_pattern
FROM shaped
GROUP BY column_name
