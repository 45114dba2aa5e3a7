WITH rates AS (
    SELECT row_key, cells FROM config_sheets WHERE sheet = 'currency_rates'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY row_key)
), sales AS (
    SELECT *, financial_status = 'Charged' AS is_charge,
           list_filter(cells, lambda c: c.header = currency_of_sale)[1].cell AS cell,
           TRY_CAST(regexp_extract(cell, '^\s*([-+.\deE]+)\s*$', 1) AS DECIMAL(20, 14)) AS rate,
           round(charged_amount::VARCHAR::DECIMAL(18, 9) * rate, 6) AS usd
    FROM (SELECT DISTINCT * FROM store_orders WHERE financial_status IN ('Charged', 'Refund', 'Partial refund'))
    LEFT JOIN rates ON row_key = order_charged_date::VARCHAR
)
SELECT order_charged_date, coalesce(sku_id, 'Unknown') AS sku_id,
       coalesce(country_of_buyer, 'Unknown') AS country_of_buyer,
       count(*) FILTER (is_charge) AS charges, count(*) FILTER (NOT is_charge) AS refunds,
       count(*) - count(usd) AS unconverted_rows,
       coalesce(sum(usd) FILTER (is_charge), 0)::DOUBLE AS gross_usd,
       coalesce(sum(usd) FILTER (NOT is_charge), 0)::DOUBLE AS refund_usd,
       coalesce(sum(usd), 0)::DOUBLE AS net_usd
FROM sales
GROUP BY 1, 2, 3
