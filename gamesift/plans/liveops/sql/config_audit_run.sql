WITH verdicts AS (
    SELECT 'missions' AS feature, * FROM {{audit_mission_config}}
    UNION ALL SELECT 'race', * FROM {{audit_race_config}}
    UNION ALL SELECT 'timed_tasks', * FROM {{audit_timed_task_config}}
)
SELECT feature, live_ops_id, distinct_id, verdict, verdict <> 'match' AS is_difference,
       if(verdict = 'segment_mismatch', verdict, 'match') AS segments_only_verdict,
       count(*) OVER of_event AS audited_users, count(*) FILTER (verdict <> 'match') OVER of_event AS differing_users
FROM verdicts
WINDOW of_event AS (PARTITION BY feature, live_ops_id)
