SELECT message_ts, distinct_id, ticket_id, request_date, installed_on AS install_date, last_seen AS last_activity_date,
       coalesce(last_seen <= DATE '2026-01-06', true) AS eligible,
       if(eligible, 'pending', 'not started') AS analytics_status, analytics_status AS attribution_status,
       CASE WHEN NOT eligible THEN 'not started'
            WHEN ticket_id IN (
                SELECT ticket_id FROM {{latest_tickets}} AS old WHERE old.ad_network_status = 'completed')
                THEN 'completed'
            WHEN has_advertising_id THEN 'pending'
            ELSE 'completed' END AS ad_network_status
FROM {{extract_erasure_requests}} LEFT JOIN {{known_users}} USING (distinct_id)
WHERE stage = 'new'
