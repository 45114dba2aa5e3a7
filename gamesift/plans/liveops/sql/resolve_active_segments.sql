WITH tasks AS (
    SELECT DISTINCT event_id, distinct_id, res_timestamp,
           CASE WHEN json_valid(tbt_snapshot) THEN tbt_snapshot END AS snapshot,
           CASE WHEN (snapshot -> '$.liveops_id')::VARCHAR SIMILAR TO '-?\d+(\.0)?'
                THEN (snapshot ->> '$.liveops_id')::BIGINT END AS live_ops_id
    FROM (SELECT * EXCLUDE (live_ops_id) FROM game_events)
    WHERE mp_event_name = 'timed_board_task_started' AND distinct_id IS NOT NULL
), loads AS (
    SELECT event_id AS load_event_id, distinct_id, res_timestamp,
           CASE WHEN json_valid(active_segments) THEN json_extract(active_segments, '$[*]') END AS entries
    FROM {{valued_events}}
    WHERE mp_event_name = 'dynamic_configuration_loaded'
    QUALIFY place = max(place) OVER (PARTITION BY distinct_id, res_timestamp)
), joined AS (
    SELECT tasks.*, load_event_id,
           list_filter(entries, lambda x: (x ->> '$.config_type') = 'TimedBoardTaskFeatureConfigData' AND (
               live_ops_id IS NULL OR TRY_CAST((x -> '$.liveops_id')::VARCHAR AS DOUBLE) = live_ops_id))[1] AS entry
    FROM tasks ASOF LEFT JOIN loads
        ON tasks.distinct_id = loads.distinct_id AND tasks.res_timestamp > loads.res_timestamp
)
SELECT event_id, distinct_id, load_event_id, live_ops_id,
       coalesce(CASE WHEN json_type(entry, '$.liveops_segment') = 'VARCHAR'
           THEN nullif(entry ->> '$.liveops_segment', '') END,
                CASE WHEN json_type(snapshot, '$.config_segment') = 'VARCHAR' THEN snapshot ->> '$.config_segment' END)
           AS segment
FROM joined
