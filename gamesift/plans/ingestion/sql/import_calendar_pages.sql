WITH pages AS (
    SELECT document_id, CASE WHEN json_valid(body) THEN body END::JSON AS page
    FROM workspace_docs
    WHERE kind = 'calendar_page'
), strings AS (
    SELECT document_id, page,
           list_transform(
               json_extract(page, [
                   '/properties/Date/date/start', '/properties/Date/date/end',
                   '/properties/Due Date/date/start', '/properties/Due Date/date/end',
                   '/url', '/properties/Name/title/0/plain_text', '/properties/Badge/url',
                   '/properties/Eligible chapter/rich_text/0/plain_text',
                   '/properties/Event Title/rich_text/0/plain_text', '/properties/Item ID/rich_text/0/plain_text',
                   '/properties/Design Link/url', '/properties/Liveop Type/select/name', '/properties/Popup/url',
                   '/properties/Push Notification Text/rich_text/0/plain_text', '/properties/Store Promo Images/url',
                   '/properties/Config File/files/0/file/url', '/properties/Config File/files/0/external/url']),
               lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' END) AS s,
           list_transform(s[1:4], lambda x: TRY_CAST(regexp_extract(x, '^(\d{4}-\d\d-\d\d)(T|$)', 1) AS DATE)) AS d
    FROM pages
    WHERE json_type(page) = 'OBJECT'
)
SELECT document_id, coalesce(s[5], '') AS url, coalesce(s[6], '') AS name,
       d[1] AS date_start, d[2] AS date_end, d[3] AS due_date_start, d[4] AS due_date_end,
       coalesce(s[7], '') AS badge, coalesce(s[8], '') AS eligible_chapter, coalesce(s[9], '') AS event_title,
       coalesce(s[10], '') AS item_id, coalesce(s[11], '') AS design_link, s[12] AS liveop_type,
       coalesce(s[13], '') AS popup, coalesce(s[14], '') AS push_notification_text,
       coalesce((page -> '/properties/Ready for production/checkbox')::VARCHAR = 'true', false) AS ready_for_production,
       coalesce(s[15], '') AS store_promo_images, coalesce(s[16], s[17]) AS config_file
FROM strings
WHERE d[1] BETWEEN DATE '2026-01-01' AND DATE '2026-02-28' OR (d[1] < DATE '2026-01-01' AND d[2] >= DATE '2026-01-01')
