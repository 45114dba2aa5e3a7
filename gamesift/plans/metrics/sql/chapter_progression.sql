WITH stays AS (
    SELECT distinct_id, chapter, count(*) AS days, sum(total_credits_spent) AS credits, sum(count_purchases) AS bought,
           sum(purchase_revenue::DECIMAL(32, 6)) AS paid, sum(ad_revenue::DECIMAL(32, 6)) AS ads,
           chapter = max(chapter) OVER (PARTITION BY distinct_id) AS is_furthest
    FROM {{player_chapter_daily}} JOIN players USING (distinct_id)
    WHERE chapter BETWEEN 1 AND 118 AND first_country NOT IN ('UA', 'IL', 'AM')
    GROUP BY distinct_id, chapter
), listed AS (
    SELECT *, list_contains(lists, 'potential_fraudsters') IS NOT TRUE AS plays,
           list_contains(lists, 'fraudsters') IS NOT TRUE AS pays
    FROM stays LEFT JOIN (SELECT distinct_id, list(list_name) AS lists FROM user_lists GROUP BY ALL) USING (distinct_id)
    WHERE list_contains(lists, 'temp_users') IS NOT TRUE
)
SELECT chapter, count(*) FILTER (plays) AS users, sum(if(plays, days, 0))::BIGINT AS player_days,
       count(*) FILTER (plays AND is_furthest) AS furthest_users, sum(if(plays, credits, 0)) AS credits_spent,
       median(credits) FILTER (plays) AS median_credits_spent, count(*) FILTER (pays AND bought > 0) AS payers,
       sum(if(pays, paid, 0))::DOUBLE AS purchase_revenue, sum(if(pays, ads, 0))::DOUBLE AS ad_revenue
FROM listed
GROUP BY chapter
