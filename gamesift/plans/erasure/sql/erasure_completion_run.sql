WITH latest AS (
    FROM (
        SELECT *, false AS is_new FROM erasure_ledger
        UNION ALL BY NAME
        SELECT *, true AS is_new, 'not started' AS warehouse_status, 'not started' AS game_state_status
        FROM {{erasure_intake_run}}
    )
    WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY is_new DESC, inserted_at DESC, ledger_id DESC, message_ts DESC
    ) = 1
), tickets AS (
    SELECT latest.*, has_advertising_id, (analytics_status IN ('pending', 'completed')) IS TRUE AS started,
           started AND warehouse_status IS DISTINCT FROM 'completed' AND distinct_id IS NOT NULL AS is_due,
           is_request_completed IS NOT TRUE AND (started OR is_named IS TRUE) AS checked
    FROM latest LEFT JOIN {{known_users}} USING (distinct_id) LEFT JOIN (
        SELECT DISTINCT ticket_id, true AS is_named FROM {{extract_erasure_requests}} WHERE stage = 'in_progress'
    ) USING (ticket_id)
), updated AS (
    SELECT * REPLACE (
        CASE WHEN checked AND analytics_request_id <> '' AND analytics_reply IS NOT NULL
             THEN if(analytics_status = 'completed' OR lower(analytics_reply) IN ('completed', 'success', 'done'),
                     'completed', 'pending')
             ELSE analytics_status END AS analytics_status,
        CASE WHEN checked AND attribution_request_id <> '' AND attribution_reply IS NOT NULL
             THEN if(attribution_status = 'completed'
                 OR attribution_reply IN ('completed', 'success', 'done', 'fulfilled'), 'completed', 'pending')
             ELSE attribution_status END AS attribution_status,
        CASE WHEN checked AND ad_network_status IS NULL THEN if(has_advertising_id, 'pending', 'completed')
             ELSE ad_network_status END AS ad_network_status,
        if(is_due, 'completed', warehouse_status) AS warehouse_status),
        is_new OR tickets.ad_network_status IS NULL AS is_decided_now
    FROM tickets
), waiting AS (
    SELECT *, list_filter(['analytics', 'attribution', 'ad_network', 'warehouse', 'game_state'], lambda name, i:
               [analytics_status, attribution_status, ad_network_status, warehouse_status, game_state_status][i]
               IS DISTINCT FROM 'completed') AS pending
    FROM updated
), deleted AS (
    SELECT distinct_id, count(*) AS deleted_rows
    FROM game_events WHERE distinct_id IN (SELECT distinct_id FROM tickets WHERE is_due) GROUP BY ALL
), devices AS (
    SELECT distinct_id, count(DISTINCT id) AS ids
    FROM (
        SELECT distinct_id, trim(unnest([first_idfa, last_idfa, first_gaid, last_gaid]), e' \t\r\n') AS id FROM players
    )
    WHERE length(id) = 36 AND length(replace(id, '-', '')) = 32
    GROUP BY ALL
)
SELECT ticket_id, distinct_id, analytics_status, attribution_status, ad_network_status, warehouse_status,
       game_state_status, coalesce(deleted_rows, 0) AS events_deleted,
       if(is_decided_now AND ad_network_status = 'pending', coalesce(ids, 0), 0) AS ad_ids_requested,
       coalesce(array_to_string(pending, ','), '') AS pending_systems,
       is_request_completed IS TRUE OR (checked AND len(pending) = 0) AS is_request_completed
FROM waiting LEFT JOIN deleted USING (distinct_id) LEFT JOIN devices USING (distinct_id)
