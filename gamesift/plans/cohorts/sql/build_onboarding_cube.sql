WITH reached AS (
    SELECT install_date, first_app_version AS install_version, first_platform AS platform,
           first_mediasource AS mediasource, media_type, first_country AS country, is_low_payers_country,
           count(DISTINCT distinct_id) AS total_users,
           count(DISTINCT distinct_id) FILTER (mp_event_name = 'impression_privacy') AS n1,
           count(DISTINCT distinct_id) FILTER (mp_event_name = 'click_privacy_popup_agree') AS n2,
           count(DISTINCT distinct_id) FILTER (mp_event_name = 'tutorial_started') AS n3,
           count(DISTINCT distinct_id) FILTER (mp_event_name = 'tutorial_completed') AS n4,
           count(DISTINCT distinct_id) FILTER (mp_event_name = 'onboarding_completed') AS n5
    FROM players LEFT JOIN game_events USING (distinct_id)
    WHERE install_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (n1, n2, n3, n4, n5),
       n1 / nullif(n1, 0) AS pct_1, n2 / nullif(n1, 0) AS pct_2, n3 / nullif(n1, 0) AS pct_3,
       n4 / nullif(n1, 0) AS pct_4, n5 / nullif(n1, 0) AS pct_5, n2 / nullif(n1, 0) AS ratio_2,
       n3 / nullif(n2, 0) AS ratio_3, n4 / nullif(n3, 0) AS ratio_4, n5 / nullif(n4, 0) AS ratio_5
FROM reached
