WITH tickets AS (
    SELECT *, is_request_completed IS NOT TRUE AND ticket_id IN (
               SELECT ticket_id FROM {{extract_erasure_requests}} WHERE stage = 'in_progress' AND ticket_id IS NOT NULL
           ) AS checked
    FROM {{latest_tickets}} LEFT JOIN {{known_users}} USING (distinct_id)
), updated AS (
    SELECT * REPLACE (
        CASE WHEN checked AND analytics_request_id <> '' AND analytics_reply IS NOT NULL
             THEN if(analytics_status = 'completed' OR lower(analytics_reply) IN ('completed', 'success', 'done'),
                     'completed', 'pending')
             ELSE analytics_status END AS analytics_status,
        CASE WHEN checked AND attribution_request_id <> '' AND attribution_reply IS NOT NULL
             THEN if(attribution_status = 'completed'
                 OR attribution_reply IN ('completed', 'success', 'done', 'fulfilled'),
                     'completed', 'pending')
             ELSE attribution_status END AS attribution_status,
        CASE WHEN checked AND ad_network_status IS NULL THEN if(has_advertising_id, 'pending', 'completed')
             ELSE ad_network_status END AS ad_network_status)
    FROM tickets
), waiting AS (
    SELECT *, list_filter(['analytics', 'attribution', 'ad_network', 'warehouse', 'game_state'], lambda name, i:
               [analytics_status, attribution_status, ad_network_status, warehouse_status, game_state_status][i]
               IS DISTINCT FROM 'completed') AS pending
    FROM updated
)
SELECT ticket_id, ledger_id, distinct_id, checked, analytics_status, attribution_status, ad_network_status,
       NOT list_has_any(pending, ['analytics', 'attribution', 'ad_network']) AS automatic_done,
       is_request_completed IS TRUE OR (checked AND len(pending) = 0) AS is_request_completed,
       coalesce(array_to_string(pending, ','), '') AS pending_systems
FROM waiting
