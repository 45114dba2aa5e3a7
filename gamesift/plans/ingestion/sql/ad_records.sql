-- Every line of the ad feeds; impression_date is null for a rejected one.
WITH split AS (
    SELECT line_id, feed, timezone('UTC', fetched_at)::DATE AS run_date,
           CASE WHEN lower(platform) = 'ios' THEN 'Apple' ELSE 'Android' END AS platform,
           CASE WHEN regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|([^",\r\n][^,\r\n]*)?)){13}(\r?\n)?') THEN
               list_transform(regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,\r\n]*)', 1),
                              lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END)
           END AS f
    FROM vendor_lines
    WHERE feed IN ('ads', 'ads_backfill')
)
SELECT line_id,
       coalesce(
           TRY_CAST(regexp_extract(f[1], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$') AS TIMESTAMP),
           TRY_CAST(regexp_extract(f[1], '^\d{4}-\d\d-\d\d') AS TIMESTAMP)) AS impression_time,
       impression_time::DATE AS impression_date,
       f[2] AS ad_unit_id, f[3] AS ad_unit_name, f[4] AS waterfall, f[5] AS ad_format, f[6] AS placement,
       upper(f[7]) AS country, f[8] AS device_type, f[9] AS idfa, f[10] AS idfv, f[11] AS user_id,
       coalesce(TRY_CAST(regexp_extract(f[12], '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE), 0)
           AS revenue,
       f[13] AS ad_placement, platform, feed, run_date
FROM split
