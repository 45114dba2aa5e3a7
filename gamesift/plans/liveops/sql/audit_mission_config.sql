WITH shown AS (
    SELECT distinct_id, live_ops_id, CASE WHEN json_valid(missions_snapshot) THEN missions_snapshot END AS snapshot
    FROM {{audited_events}}
    WHERE mp_event_name = 'impression_missions_popup' AND live_ops_id IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY distinct_id, live_ops_id)
), fields AS (
    SELECT slot, unnest(['item_id_1', 'item_quantity_1', 'mission_type', 'target_amount']) AS member,
           'SubConfig' || slot || unnest(['Reward1Id', 'Reward1Count', 'Type', 'Amount']) AS wanted
    FROM generate_series(1, 8) AS slots(slot)
), paired AS (
    SELECT shown.*, segment AS expected_segment, row_id, member,
           CASE WHEN json_type(snapshot, '$.config_segment') = 'VARCHAR' THEN snapshot ->> '$.config_segment' END
               AS actual_segment,
           list_filter(json_extract(snapshot, '$.mission_tasks[*]'),
                       lambda x: TRY_CAST((x -> '$.position')::VARCHAR AS DOUBLE) = slot)[-1] -> member AS served,
           coalesce(trim(list_filter(cells, lambda c: c.header = wanted)[1].cell, e' \t\r\n'), '') AS expected
    FROM fields, shown
    LEFT JOIN {{assign_segments}} USING (distinct_id)
    LEFT JOIN {{current_sheet_rows}} AS config
        ON sheet = 'missions' AND config.live_ops_id = shown.live_ops_id AND row_key = segment
    WHERE json_type(snapshot) = 'OBJECT'
), compared AS (
    SELECT *, CASE WHEN json_type(served) SIMILAR TO if(member = 'mission_type', 'VARCHAR', '.*INT|DOUBLE')
                   THEN trim(served ->> '$', e' \t\r\n') ELSE '' END AS actual,
           lower(actual) = lower(expected) OR TRY_CAST(actual AS DOUBLE) = TRY_CAST(expected AS DOUBLE) AS agrees
    FROM paired
)
SELECT * FROM {{config_verdicts}}
