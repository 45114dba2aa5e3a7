WITH due AS (
    SELECT DISTINCT distinct_id AS due_id
    FROM {{latest_tickets}}
    WHERE analytics_status IN ('pending', 'completed') AND warehouse_status IS DISTINCT FROM 'completed'
), stored (table_name, one_id, other_id) AS (
    SELECT 'game_events', distinct_id, NULL FROM game_events
    UNION ALL SELECT 'players', distinct_id, NULL FROM players
    UNION ALL SELECT 'user_lists', distinct_id, NULL FROM user_lists
    UNION ALL SELECT 'collect_event_export', distinct_id, NULL FROM {{collect_event_export}}
    UNION ALL SELECT 'collect_ad_revenue', user_id, NULL FROM {{collect_ad_revenue}}
    UNION ALL SELECT 'player_daily', distinct_id, NULL FROM {{player_daily}}
    UNION ALL SELECT 'player_lifetime', distinct_id, NULL FROM {{player_lifetime}}
    UNION ALL SELECT 'event_daily_summary', distinct_id, NULL FROM {{event_daily_summary}}
    UNION ALL SELECT 'fraud_scorecard', distinct_id, NULL FROM {{fraud_scorecard}}
    UNION ALL SELECT 'state_loss_run', distinct_id_before, distinct_id_after FROM {{state_loss_run}}
), counts AS (
    SELECT table_name, count(*) AS rows_before, count(coalesce(one.due_id, other.due_id)) AS rows_deleted,
           len(list_distinct(flatten(list([one.due_id, other.due_id])))) AS users_erased
    FROM stored LEFT JOIN due one ON one_id = one.due_id LEFT JOIN due other ON other_id = other.due_id
    GROUP BY table_name
)
SELECT table_name, coalesce(rows_before, 0) AS rows_before, coalesce(rows_deleted, 0) AS rows_deleted,
       coalesce(rows_before - rows_deleted, 0) AS rows_after, coalesce(users_erased, 0) AS users_erased
FROM unnest(['game_events', 'players', 'user_lists', 'collect_event_export', 'collect_ad_revenue', 'player_daily',
             'player_lifetime', 'event_daily_summary', 'fraud_scorecard', 'state_loss_run']) AS swept(table_name)
LEFT JOIN counts USING (table_name)
