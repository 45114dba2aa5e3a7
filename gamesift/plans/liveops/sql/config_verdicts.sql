-- The verdicts for a table `compared` that has one row per user, live-ops id and compared field.
SELECT distinct_id, live_ops_id,
       CASE WHEN NOT coalesce(lower(trim(actual_segment, e' \t\r\n')) = lower(expected_segment), false)
                THEN 'segment_mismatch'
            WHEN row_id IS NULL THEN 'missing_config'
            WHEN bool_and(coalesce(agrees, false)) THEN 'match'
            ELSE 'config_mismatch' END AS verdict,
       CASE WHEN verdict IN ('match', 'config_mismatch')
           THEN count(*) FILTER (agrees IS NOT TRUE)::INT END AS differences
FROM compared
GROUP BY distinct_id, live_ops_id, actual_segment, expected_segment, row_id
