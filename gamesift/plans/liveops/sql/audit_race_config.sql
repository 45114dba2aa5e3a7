WITH shown AS (
    SELECT distinct_id, race_live_ops_id AS live_ops_id,
           CASE WHEN json_valid(race_snapshot) THEN race_snapshot END AS snapshot
    FROM {{audited_events}}
    WHERE mp_event_name = 'impression_race_popup' AND race_board_level = 1 AND race_live_ops_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY distinct_id, race_live_ops_id)
), fields AS (
    SELECT slot, unnest(['item_id_1', 'item_quantity_1', 'item_id_2', 'item_quantity_2']) AS member,
           'SubConfig1Place' || slot || unnest(['Reward1Id', 'Reward1Count', 'Reward2Id', 'Reward2Count']) AS wanted
    FROM generate_series(1, 3) AS slots(slot)
    UNION ALL
    SELECT NULL, 'target_points', 'SubConfig1TargetPoints'
), paired AS (
    SELECT shown.*, expected_segment, row_id,
           CASE WHEN json_type(snapshot, '$.config_segment') = 'VARCHAR' THEN snapshot ->> '$.config_segment' END
               AS actual_segment,
           list_filter(json_extract(snapshot, '$.place_rewards[*]'),
                       lambda x: TRY_CAST((x -> '$.place')::VARCHAR AS DOUBLE) = slot)[-1] AS prize,
           TRY_CAST((if(slot IS NULL, snapshot::JSON, prize) -> member)::VARCHAR AS DOUBLE) AS actual,
           coalesce(trim(list_filter(cells, lambda c: c.header = wanted)[1].cell, e' \t\r\n'), '') AS expected
    FROM fields, shown
    LEFT JOIN (SELECT * FROM {{listed_segments}} WHERE list_name = 'race_segments') USING (distinct_id)
    LEFT JOIN {{current_sheet_rows}} AS config
        ON sheet = 'race' AND config.live_ops_id = shown.live_ops_id AND row_key = expected_segment
    WHERE json_type(snapshot) = 'OBJECT'
), compared AS (
    SELECT *, (actual IS NULL AND expected = '') OR coalesce(actual, 0) = TRY_CAST(expected AS DOUBLE) AS agrees
    FROM paired
)
SELECT * FROM {{config_verdicts}}
