WITH cells AS (
    SELECT timezone('UTC', loaded_at) AS loaded, unnest(['timestamp_client', 'res_timestamp']) AS column_name,
           unnest([trim(timestamp_client, e' \t\r\n'), res_timestamp::VARCHAR]) AS text
    FROM game_events
), parsed AS (
    SELECT *, TIMESTAMP '2027-05-17 15:59:59' AS latest,
           CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?'
                THEN timezone('UTC', TRY_CAST(text || if(text[20:] SIMILAR TO '[.\d]*', 'Z', '') AS TIMESTAMPTZ))
           END AS iso,
           CASE WHEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                THEN TRY_CAST(text AS DECIMAL(28, 12)) END AS number,
           coalesce(epoch_us(iso), number * if(number > 1000000000000, 1000, 1000000)) AS micros
    FROM cells
), checked AS (
    SELECT column_name, text, unnest(['iso', 'epoch_seconds', 'epoch_millis', 'fresh']) AS rule_name,
           unnest([iso <= latest,
                   number BETWEEN 1577836800 AND epoch(latest)::BIGINT,
                   number BETWEEN 1577836800000 AND epoch_ms(latest) AND number = round(number, 2),
                   micros BETWEEN epoch_us(loaded - INTERVAL 5 DAY) AND epoch_us(loaded + INTERVAL 1 DAY)]) AS passes
    FROM parsed
)
SELECT column_name, rule_name, count(*) AS tested, count(*) - count(text) AS null_count,
       count(*) FILTER (text IS NULL OR passes) AS valid_count, tested - valid_count AS invalid_count
FROM checked
WHERE column_name = 'timestamp_client' OR rule_name = 'fresh'
GROUP BY column_name, rule_name
