WITH client AS (
    SELECT google_order_number AS order_number, first(distinct_id ORDER BY place) AS distinct_id,
           count(DISTINCT event_id) AS events, first(price_usd ORDER BY place) AS client_usd
    FROM {{valued_events}}
    WHERE mp_event_name = 'purchase_successful' AND google_order_number IS NOT NULL
    GROUP BY 1
), rates AS (
    SELECT row_key, cells FROM config_sheets WHERE sheet = 'currency_rates'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY row_key)
), charges AS (
    SELECT order_number, list_filter(cells, lambda c: c.header = currency_of_sale)[1].cell AS rate,
           charged_amount * TRY_CAST(regexp_extract(rate, '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS usd
    FROM (SELECT DISTINCT * FROM store_orders WHERE financial_status = 'Charged')
    LEFT JOIN rates ON row_key = order_charged_date::VARCHAR
), store AS (
    SELECT order_number, true AS is_charged, CASE WHEN bool_and(usd IS NOT NULL) THEN sum(usd) END AS store_usd
    FROM charges
    GROUP BY order_number
)
SELECT order_number,
       CASE WHEN events IS NULL THEN 'store_only' WHEN is_charged THEN 'matched' ELSE 'client_only' END AS status,
       distinct_id, coalesce(events, 0) AS client_events, client_usd, store_usd,
       store_usd - client_usd AS difference_usd
FROM client FULL JOIN store USING (order_number)
