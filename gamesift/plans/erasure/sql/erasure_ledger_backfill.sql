WITH joined AS (
    SELECT *, (install_date IS NULL OR last_activity_date IS NULL) AND coalesce(installed_on, last_seen) IS NOT NULL
                  AS was_backfilled
    FROM erasure_ledger LEFT JOIN {{known_users}} USING (distinct_id)
)
SELECT ledger_id, distinct_id, if(was_backfilled, installed_on, install_date) AS install_date,
       if(was_backfilled, last_seen, last_activity_date) AS last_activity_date, was_backfilled
FROM joined
