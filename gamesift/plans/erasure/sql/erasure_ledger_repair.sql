WITH corrections AS (
    SELECT distinct_id, arg_max(ticket_id, message_ts) AS correct_ticket
    FROM {{extract_erasure_requests}}
    WHERE ticket_id <> 'number'
    GROUP BY ALL
)
SELECT ledger_id, distinct_id, ticket_id, false AS was_repaired
FROM erasure_ledger WHERE ticket_id IS DISTINCT FROM 'number'
UNION ALL
SELECT ledger_id, distinct_id, correct_ticket, true FROM erasure_ledger JOIN corrections USING (distinct_id)
WHERE ticket_id = 'number'
