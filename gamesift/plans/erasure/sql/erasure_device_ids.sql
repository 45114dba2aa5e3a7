WITH requesters AS (SELECT DISTINCT distinct_id FROM {{extract_erasure_requests}}), ids AS (
    SELECT DISTINCT distinct_id, trim(unnest([first_idfa, last_idfa, first_gaid, last_gaid]), e' \t\r\n') AS id
    FROM players
)
SELECT distinct_id, coalesce(id, '') AS advertising_id, id IS NOT NULL AS needs_request
FROM requesters LEFT JOIN (FROM ids WHERE length(id) = 36 AND length(replace(id, '-', '')) = 32) USING (distinct_id)
