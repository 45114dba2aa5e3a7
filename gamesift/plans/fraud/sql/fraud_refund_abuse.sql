WITH orders AS (
    SELECT DISTINCT distinct_id, google_order_number,
           google_order_number IN (
               SELECT order_number FROM store_orders
               WHERE financial_status = 'Refund' AND order_charged_date >= DATE '2025-06-01') AS is_refunded
    FROM {{scored_events}}
    WHERE mp_event_name = 'purchase_successful' AND mp_os = 'Android' AND event_date >= DATE '2025-05-15'
      AND google_order_number IS NOT NULL
)
SELECT distinct_id, count(*) AS total_orders, count(*) FILTER (is_refunded) AS total_refunds,
       round(10000 * total_refunds / total_orders) / 100 AS refund_pct, min(google_order_number) AS example_order_number
FROM orders
GROUP BY distinct_id
HAVING total_orders > 5 AND 4 * total_refunds > total_orders
