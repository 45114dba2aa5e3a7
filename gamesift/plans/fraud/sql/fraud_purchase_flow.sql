WITH anomalies AS (
    SELECT distinct_id, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS written
    FROM {{scored_events}}
    WHERE event_date >= DATE '2025-03-01' AND mp_event_name IN ('purchase_click', 'purchase_successful')
    WINDOW in_order AS (PARTITION BY distinct_id ORDER BY place)
    QUALIFY mp_event_name = 'purchase_successful' AND lead(mp_event_name) OVER in_order = 'purchase_successful'
        AND lead(res_timestamp) OVER in_order <> res_timestamp
)
SELECT distinct_id, count(*) AS anomalies, string_agg(DISTINCT written, ', ' ORDER BY written) AS anomaly_times
FROM anomalies
GROUP BY ALL
