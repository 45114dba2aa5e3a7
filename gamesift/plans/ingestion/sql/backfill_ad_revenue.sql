WITH records AS (
    SELECT platform, impression_date, revenue, true AS is_old FROM {{collect_ad_revenue}}
    UNION ALL
    SELECT platform, impression_date, revenue, false FROM {{ad_records}}
    WHERE feed = 'ads_backfill' AND impression_date BETWEEN DATE '2025-12-10' AND DATE '2025-12-24'
), loads AS (
    SELECT *, is_old AND load_mode = 'replace' AND impression_date BETWEEN DATE '2025-12-10' AND DATE '2025-12-24'
                  AS is_deleted
    FROM (SELECT *, unnest(['replace', 'append']) AS load_mode FROM records)
)
SELECT load_mode, platform, impression_date,
       count(*) FILTER (is_old) AS rows_before, count(*) FILTER (is_deleted) AS rows_deleted,
       count(*) FILTER (NOT is_old) AS rows_inserted, count(*) FILTER (NOT is_deleted) AS rows_after,
       coalesce(sum(revenue::DECIMAL(32, 6)) FILTER (NOT is_deleted), 0)::DOUBLE AS revenue_after
FROM loads
GROUP BY ALL
