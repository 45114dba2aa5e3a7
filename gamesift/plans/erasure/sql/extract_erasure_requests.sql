WITH captured AS (
    SELECT *,
           list_transform(['(?:user|distinct)[_\s]?id[:\s=]+([\w-]+)', 'id[:\s=]+([\w-]+)', '\b([a-z0-9]{8,})\b'],
                          lambda p: regexp_extract(message_text, p, 1, 'i')) AS users,
           list_transform(['ticket\s+number\s+(\d+)', 'ticket\s+(\d+)', 'ticket(?:[_\s]?id)?[:\s=]+(\d+)', '#(\d+)',
                           'ticket[:\s=]+([\w-]+)'],
                          lambda p: regexp_extract(message_text, p, 1, 'i')) AS tickets,
           list_position(list_transform(users, lambda x: x <> ''), true) AS id_pattern
    FROM erasure_messages
    WHERE message_text ILIKE '%delete%' AND message_text ILIKE '%user%' AND message_text ILIKE '%ticket%'
)
SELECT message_ts,
       CASE WHEN list_has_any(list_transform(reactions, lambda r: r.name), ['computer', 'white_check_mark'])
              OR regexp_matches(message_text, ':computer:|:white_check_mark:|💻|✅') THEN 'in_progress' ELSE 'new' END
           AS stage,
       users[id_pattern] AS distinct_id, id_pattern, list_filter(tickets, lambda x: x <> '')[1] AS ticket_id,
       coalesce(try_strptime(nullif(regexp_extract(message_text, '\d{4}-\d\d-\d\d'), ''), '%Y-%m-%d'),
                try_strptime(nullif(regexp_extract(message_text, '\d\d/\d\d/\d{4}'), ''), '%m/%d/%Y'),
                try_strptime(nullif(regexp_extract(message_text, '\d\d-\d\d-\d{4}'), ''), '%m-%d-%Y'),
                epoch_ms(floor(TRY_CAST(message_ts AS DECIMAL(18, 6)))::BIGINT * 1000))::DATE AS request_date
FROM captured
WHERE id_pattern > 0
