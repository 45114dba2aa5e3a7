WITH split AS (
    SELECT document_id,
           list_transform(
               regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^,\r\n]*)', 1),
               lambda x: trim(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, e' \t\r\n')) AS f
    FROM workspace_docs
    WHERE kind = 'calendar_csv'
      AND regexp_full_match(',' || body, '(,("([^"]|"")*"|([^",\r\n][^,\r\n]*)?)){15}(\r?\n)?')
), dated AS (
    SELECT *, list_transform(
                  [split_part(f[3], '→', 1), regexp_extract(f[3], '(?s)→(.*)', 1),
                   split_part(f[4], '→', 1), regexp_extract(f[4], '(?s)→(.*)', 1)],
                  lambda x: try_strptime(regexp_extract(x, '^\s*(\w+ \d\d?, \d{4}|\d{4}-\d\d-\d\d)\s*$', 1),
                                         ['%B %d, %Y', '%Y-%m-%d'])::DATE) AS d
    FROM split
)
SELECT document_id, f[1] AS url, f[2] AS name,
       d[1] AS date_start, CASE WHEN d[1] IS NOT NULL THEN d[2] END AS date_end,
       d[3] AS due_date_start, CASE WHEN d[3] IS NOT NULL THEN d[4] END AS due_date_end,
       f[5] AS badge, f[6] AS eligible_chapter, f[7] AS event_title, f[8] AS item_id, f[9] AS design_link,
       nullif(f[10], '') AS liveop_type, f[11] AS popup, f[12] AS push_notification_text,
       lower(f[13]) IN ('yes', 'true', 'checked', '✓', '☑', '✅') AS ready_for_production,
       f[14] AS store_promo_images,
       CASE WHEN f[15] LIKE 'http%' THEN trim(split_part(f[15], ',', 1), e' \t\r\n') END AS config_file
FROM dated
WHERE d[1] BETWEEN DATE '2026-01-01' AND DATE '2026-02-28' OR (d[1] < DATE '2026-01-01' AND d[2] >= DATE '2026-01-01')
