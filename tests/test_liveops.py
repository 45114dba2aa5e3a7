import json
from collections import Counter
from datetime import date

import pytest

from gamesift.operators.liveops import audits
from gamesift.plans.expected import load_expected_sql
from gamesift.plans.liveops import jobs, queries
from gamesift.plans.steps import StepsFailed
from tests.builders import at, event, list_entry, collect_tuples, values
from tests.compare import collect_dicts, run_sql

TODAY = date(2026, 1, 20)


def test_segment_assignment_at_threshold_boundaries(spark, make_inputs):
    cases = [
        ([3500] * 5, 11.0, "mission_1"),
        ([5500] * 5, 12.0, "mission_1_chapter_12"),
        ([5500] * 3 + [5501] * 3, 11.0, "mission_2"),
        ([9000] * 8 + [1] * 20, 12.0, "mission_2_chapter_12"),
        ([3500] * 4, 12.0, "default"),
        ([3499], 12.0, "above_chapter_12"),
        ([3499] * 5, 11.0, "default"),
        ([9000] * 5, None, "default"),
    ]
    events = [
        event(
            str(user),
            "bubble_purchase",
            at("2026-01-19", days=-day),
            bubble_cost=cost,
            chapter=chapter,
        )
        for user, (costs, chapter, _) in enumerate(cases)
        for day, cost in enumerate(costs)
    ]
    segments_df = queries.assign_segments(
        spark, make_inputs(game_events=events).data_dir
    )
    assert [
        segment for _, segment in collect_tuples(segments_df, "distinct_id", "segment")
    ] == [segment for *_, segment in cases]


@pytest.fixture
def inputs(make_inputs):
    config_by_user = {
        "right": ("Keen", 100, 7),
        "wrong-target": ("keen", 90, 7),
        "wrong-segment": ("idle", 100, 7),
        "other": ("keen", 1, 8),
    }
    popup_events = [
        event(
            user,
            "impression_race_popup",
            at("2026-01-10"),
            race_live_ops_id=live_ops_id,
            race_board_level=1,
            race_snapshot=json.dumps(
                {"config_segment": segment, "target_points": target}
            ),
        )
        for user, (segment, target, live_ops_id) in config_by_user.items()
    ]
    cells = [{"header": "SubConfig1TargetPoints", "cell": "100.0"}]
    return make_inputs(
        game_events=popup_events,
        user_lists=[
            list_entry("race_segments", user, segment="keen") for user in config_by_user
        ],
        config_sheets=[
            {
                "row_id": 1,
                "sheet": "race",
                "live_ops_id": 7,
                "row_key": "keen",
                "cells": cells,
            }
        ],
    )


def test_audit_export_includes_expected_and_actual_values(spark, inputs, warehouse):
    write_result = jobs.audit_configuration(
        inputs, warehouse, TODAY, ["race"], live_ops_id=7
    )["write"]["result"]
    assert write_result["verdicts"] == {
        "config_mismatch": 1,
        "match": 1,
        "segment_mismatch": 1,
        "total": 3,
    }
    exported_df = spark.read.csv(write_result["export"], header=True, escape='"').where(
        "verdict = 'config_mismatch'"
    )
    (mismatches,) = values(exported_df, "mismatches")
    assert json.loads(mismatches) == [
        {"field": "SubConfig1TargetPoints", "expected": "100.0", "actual": "90"}
    ]


def test_segments_only_audit_continues_after_feature_failure(
    inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(
        audits, "audit_missions", lambda events, *_: events.select("no_such_column")
    )
    with pytest.raises(StepsFailed, match="missions") as exc_info:
        jobs.audit_configuration(
            inputs, warehouse, TODAY, ["missions", "race"], segments_only=True
        )
    assert exc_info.value.report["write"]["result"]["verdicts"] == {
        "match": 3,
        "segment_mismatch": 1,
        "total": 4,
    }


def test_unknown_features_are_rejected(inputs, warehouse):
    with pytest.raises(ValueError, match="albums"):
        jobs.audit_configuration(inputs, warehouse, TODAY, ["race", "albums"])


def test_mismatch_summary_reconciles_with_audit_differences(spark, odd_dir):
    count_deltas = Counter()
    for row in collect_dicts(queries.config_mismatch_summary(spark, odd_dir)):
        count_deltas[row["feature"], row["live_ops_id"]] += row["users"]
    for feature, audit_name in zip(jobs.FEATURES, ("mission", "race", "timed_task")):
        for row in run_sql(load_expected_sql(f"audit_{audit_name}_config"), odd_dir):
            count_deltas[feature, row["live_ops_id"]] -= row["differences"] or 0
    assert set(count_deltas.values()) == {0}
