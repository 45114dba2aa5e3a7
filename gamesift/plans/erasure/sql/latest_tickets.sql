SELECT * FROM erasure_ledger
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY inserted_at DESC, ledger_id DESC) = 1
