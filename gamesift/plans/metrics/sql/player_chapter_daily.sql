SELECT distinct_id, event_date, round(chapter)::BIGINT AS chapter, count(*) FILTER (is_paid) AS count_purchases,
       count(*) FILTER (is_ad) AS count_video_watched,
       count(*) FILTER (mp_event_name = 'generation') AS generations_count,
       count(*) FILTER (mp_event_name = 'merge') AS merges_count,
       sum(purchase_usd)::DOUBLE AS purchase_revenue, sum(ad_usd)::DOUBLE AS ad_revenue,
       sum(purchase_usd + ad_usd)::DOUBLE AS total_revenue, sum(credits_spent) AS total_credits_spent,
       arg_min(credit_balance, place) AS first_credit_balance, arg_max(credit_balance, place) AS last_credit_balance
FROM {{valued_events}}
WHERE distinct_id IS NOT NULL AND chapter IS NOT NULL
GROUP BY 1, 2, 3
