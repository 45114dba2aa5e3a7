WITH per_player AS (
    SELECT distinct_id, date_trunc('month', install_date)::DATE AS install_month,
           coalesce(media_type, 'Unknown') AS media_type, coalesce(sum(purchase_usd), 0) AS spent
    FROM players LEFT JOIN {{valued_events}} USING (distinct_id)
    WHERE install_date IS NOT NULL
    GROUP BY ALL
)
SELECT install_month, media_type, count(*) AS users, count(*) FILTER (spent > 0) AS paying_users,
       sum(spent)::DOUBLE AS total_revenue, total_revenue / users AS arpu,
       total_revenue / nullif(paying_users, 0) AS arppu
FROM per_player
GROUP BY install_month, media_type
