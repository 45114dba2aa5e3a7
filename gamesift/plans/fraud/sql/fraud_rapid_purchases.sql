WITH pairs AS (
    SELECT distinct_id, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS written,
           floor((lead(res_timestamp) OVER (PARTITION BY distinct_id ORDER BY place) - res_timestamp) / 1000) AS gap
    FROM {{scored_events}}
    WHERE event_date >= DATE '2025-03-01' AND mp_event_name = 'purchase_successful' AND mp_os = 'Apple'
)
SELECT distinct_id, count(*) AS rapid_pairs, min(gap)::BIGINT AS min_gap_seconds, max(gap)::BIGINT AS max_gap_seconds,
       string_agg(DISTINCT written, ', ' ORDER BY written) AS purchase_times
FROM pairs
WHERE gap BETWEEN 1 AND 7
GROUP BY ALL
