-- The valid lines of the event export whose event an enabled count rule watches.
WITH parsed AS (
    SELECT line_id, fetched_at, CASE WHEN json_valid(raw_line) THEN raw_line END::JSON AS line
    FROM vendor_lines
    WHERE feed = 'events'
), fields AS (
    SELECT line_id, timezone('UTC', fetched_at) AS inserted_at,
           line ->> '$.event' AS event_name,
           TRY_CAST(line ->> '$.properties.time' AS BIGINT) AS seconds,
           CASE WHEN json_type(line, '$.properties.distinct_id') = 'VARCHAR'
                THEN line ->> '$.properties.distinct_id' END AS distinct_id,
           CASE WHEN json_type(line, '/properties/$insert_id') = 'VARCHAR'
                THEN line ->> '/properties/$insert_id' END AS insert_id,
           (line -> '$.properties')::VARCHAR AS properties
    FROM parsed
    WHERE json_type(line, '$.event') = 'VARCHAR' AND json_type(line, '$.properties.time') IN ('BIGINT', 'UBIGINT')
)
SELECT coalesce(nullif(insert_id, ''), concat(coalesce(distinct_id, 'unknown'), '_', seconds, '_', event_name))
           AS event_id,
       try(epoch_ms(seconds * 1000)) AS event_timestamp, inserted_at, event_name, distinct_id, properties, line_id
FROM fields
WHERE event_name IN (SELECT event_name FROM alert_rules WHERE rule_kind = 'count' AND enabled IS NOT FALSE)
