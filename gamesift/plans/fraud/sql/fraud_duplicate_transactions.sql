WITH purchases AS (
    SELECT distinct_id, event_time,
           coalesce(payment_platform, CASE mp_os WHEN 'Android' THEN 'googleplay' WHEN 'Apple' THEN 'apple' END)
               AS store,
           CASE store WHEN 'stash' THEN checkout_id WHEN 'googleplay' THEN google_order_number
                      WHEN 'apple' THEN purchase_id END AS id
    FROM {{scored_events}}
    WHERE mp_event_name = 'purchase_successful' AND event_date >= DATE '2025-05-15'
      AND mp_country_code NOT IN ('UA', 'IL') AND currency <> 'UAH'
), reuses AS (
    SELECT distinct_id, store, id, count(DISTINCT event_time) AS uses, min(event_time) AS first, max(event_time) AS last
    FROM purchases
    WHERE id IS NOT NULL
    GROUP BY ALL
    HAVING uses > 1
)
SELECT distinct_id, count(DISTINCT id) AS reused_ids, max(uses) AS max_uses, min(first) AS first_use_time,
       max(last) AS last_use_time
FROM reuses
GROUP BY ALL
