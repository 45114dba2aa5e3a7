WITH shown AS (
    SELECT tasks.distinct_id, tasks.live_ops_id, segment AS actual_segment, goal_item_id_1 AS goal, tbt_snapshot
    FROM {{resolve_active_segments}} AS tasks JOIN {{audited_events}} USING (event_id)
    WHERE tasks.live_ops_id IS NOT NULL AND task_cycle = 1
    QUALIFY place = max(place) OVER (PARTITION BY tasks.distinct_id, tasks.live_ops_id)
), fields AS (
    SELECT *, unnest(['task_id', 'item_id_1', 'item_id_2', 'item_id_3', 'item_quantity_1']) AS member FROM shown
), compared AS (
    SELECT fields.*, expected_segment, row_id, TRY_CAST((tbt_snapshot -> member)::VARCHAR AS DOUBLE) AS actual,
           CASE WHEN member = 'task_id' THEN actual = goal
                ELSE actual IS NULL OR len(list_filter(cells, lambda c, i:
                    c.header SIMILAR TO if(member LIKE 'item_id%', 'Reward[1-5]Id', 'Reward[1-5]Count')
                    AND list_position(list_transform(cells, lambda d: d.header), c.header) = i
                    AND TRY_CAST(c.cell AS DOUBLE) = actual)) > 0 END AS agrees
    FROM fields
    LEFT JOIN (SELECT * FROM {{listed_segments}} WHERE list_name = 'timed_task_segments') USING (distinct_id)
    LEFT JOIN {{current_sheet_rows}} AS config
        ON sheet = 'timed_tasks' AND config.live_ops_id = fields.live_ops_id
       AND row_key = regexp_replace(goal::VARCHAR, '\.0$', '')
)
SELECT * FROM {{config_verdicts}}
