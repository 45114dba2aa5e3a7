WITH loads AS (
    SELECT distinct_id, event_date, min(loaded_at) < TIMESTAMPTZ '2026-01-19 00:00:00+00' AS in_first,
           max(loaded_at) >= TIMESTAMPTZ '2026-01-19 00:00:00+00' AS in_second
    FROM game_events
    GROUP BY ALL
), lives AS (
    SELECT distinct_id, count(event_date) AS active_days, count(*) FILTER (NOT in_first) AS added_days,
           count(*) FILTER (in_first AND in_second) AS restated_days,
           coalesce(sum(count_purchases), 0)::BIGINT AS ltv_purchases,
           coalesce(sum(count_video_watched), 0)::BIGINT AS ltv_ads_impressions,
           coalesce(sum(generations_count), 0)::BIGINT AS ltv_generations_count,
           coalesce(sum(merges_count), 0)::BIGINT AS ltv_merges_count,
           coalesce(sum(total_revenue::DECIMAL(32, 6)), 0)::DOUBLE AS ltv_revenue,
           coalesce(sum(total_credits_spent), 0) AS ltv_total_credits_spent,
           arg_max(last_chapter, event_date) AS last_chapter, arg_max(last_platform, event_date) AS last_platform
    FROM (SELECT distinct_id FROM players)
    LEFT JOIN (FROM {{player_daily}} JOIN loads USING (distinct_id, event_date)) USING (distinct_id)
    GROUP BY distinct_id
)
FROM lives LEFT JOIN (SELECT distinct_id, segment FROM {{assign_segments}}) USING (distinct_id)
