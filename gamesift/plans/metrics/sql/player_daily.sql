SELECT distinct_id, event_date, count(*) FILTER (is_paid) AS count_purchases,
       count(*) FILTER (is_ad) AS count_video_watched,
       count(*) FILTER (mp_event_name = 'generation') AS generations_count,
       count(*) FILTER (mp_event_name = 'merge') AS merges_count,
       sum(purchase_usd)::DOUBLE AS purchase_revenue, sum(ad_usd)::DOUBLE AS ad_revenue,
       sum(purchase_usd + ad_usd)::DOUBLE AS total_revenue, sum(credits_spent) AS total_credits_spent,
       round(arg_min(chapter, place))::BIGINT AS first_chapter, round(arg_max(chapter, place))::BIGINT AS last_chapter,
       arg_min(credit_balance, place) AS first_credit_balance, arg_max(credit_balance, place) AS last_credit_balance,
       arg_min(mp_os, place) AS first_platform, arg_max(mp_os, place) AS last_platform,
       arg_min(mp_country_code, place) AS first_country, arg_max(mp_country_code, place) AS last_country
FROM {{valued_events}}
WHERE distinct_id IS NOT NULL
GROUP BY ALL
