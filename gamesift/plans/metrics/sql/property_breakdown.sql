WITH valued AS (
    SELECT distinct_id,
           CASE WHEN event_name = 'screen_viewed' THEN 'screen_name'
                WHEN event_name = 'onboarding_completed' THEN 'signup_method'
                WHEN event_name = 'purchase_successful' THEN 'sku'
                WHEN starts_with(event_name, 'impression_error_') THEN 'error_code' END AS property_name,
           CASE WHEN json_type(properties, '$.' || property_name) = 'VARCHAR'
                THEN json_extract_string(properties, '$.' || property_name) ELSE 'Unknown' END AS property_value,
           TRY_CAST(regexp_extract(properties ->> '$.price_usd', '^\s*([-+.\deE]+)\s*$', 1) AS DOUBLE) AS usd
    FROM {{collect_event_export}}
)
SELECT property_name, property_value,
       row_number() OVER (PARTITION BY property_name ORDER BY count(*) DESC, property_value)::INT AS value_rank,
       count(*) AS event_count, count(DISTINCT distinct_id) AS users,
       coalesce(sum(usd::DECIMAL(32, 6)), 0)::DOUBLE AS revenue_usd
FROM valued
WHERE property_name IS NOT NULL
GROUP BY property_name, property_value
QUALIFY value_rank <= 20
