WITH recipes AS (
    SELECT * FROM game_events WHERE recipes_milestone_id IS NOT NULL AND mp_country_code NOT IN ('UA', 'IL')
)
SELECT DISTINCT distinct_id, version_float, mp_os, live_ops_id, recipes_milestone_id,
       epoch_ms(res_timestamp::BIGINT) AS go_board_time
FROM recipes
ANTI JOIN (FROM recipes WHERE mp_event_name = 'rewards_recipes') USING (distinct_id, recipes_milestone_id, event_date)
WHERE mp_event_name = 'click_recipes_go_board'
