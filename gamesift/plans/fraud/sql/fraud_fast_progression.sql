WITH timed AS (
    SELECT *, res_timestamp - epoch_ms(install_date::TIMESTAMP) AS elapsed
    FROM {{scored_events}}
    WHERE event_date >= DATE '2025-03-01'
)
SELECT distinct_id, round(max(chapter))::BIGINT AS max_chapter,
       trunc(min(elapsed) / 3600000)::BIGINT AS hours_to_chapter_20
FROM timed
WHERE mp_event_name = 'scapes_tasks_new_chapter' AND chapter >= 20 AND elapsed <= 86400000
  AND distinct_id NOT IN (
      SELECT distinct_id FROM timed WHERE mp_event_name = 'purchase_successful' AND elapsed BETWEEN 0 AND 86400000)
GROUP BY ALL
