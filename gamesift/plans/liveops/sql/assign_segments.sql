WITH spenders AS (
    SELECT distinct_id,
           list_median((list(total_credits_spent ORDER BY event_date DESC) FILTER (total_credits_spent > 0))[1:14])
               AS median_spend,
           count(*) FILTER (total_credits_spent > 0) AS spend_days, arg_max(last_chapter, event_date) AS last_chapter,
           (DATE '2026-01-20' - max(event_date))::INT AS idle_days
    FROM {{player_daily}}
    GROUP BY ALL
)
SELECT distinct_id,
       CASE WHEN last_chapter IS NULL THEN 'default'
            WHEN spend_days > 4 AND median_spend >= 3500
                THEN if(median_spend <= 5500, 'mission_1', 'mission_2') || if(last_chapter >= 12, '_chapter_12', '')
            WHEN median_spend < 3500 AND last_chapter >= 12 THEN 'above_chapter_12'
            ELSE 'default' END AS segment,
       median_spend, spend_days, last_chapter, idle_days
FROM spenders
WHERE spend_days > 0 AND idle_days <= 45
