SELECT distinct_id, count(*) AS impressions, min(event_time) AS first_impression_time
FROM {{scored_events}}
WHERE event_date >= DATE '2025-03-01' AND mp_country_code NOT IN ('UA', 'IL')
  AND mp_event_name IN ('impression_privacy', 'click_privacy_popup_agree')
GROUP BY ALL
HAVING bool_and(mp_event_name = 'impression_privacy')
