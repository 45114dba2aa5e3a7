"""Boundary tests for the config, timestamp and format audits, with hand-computed expected results."""

import json
from itertools import zip_longest

from gamesift.operators.liveops.segments import (
    CONFIG_LOADED,
    TASK_CONFIG_TYPE,
    TASK_STARTED,
)
from tests.builders import at, event, list_entry

NOON = at("2026-01-10 12:00")


def make_sheet_row(row_id: int, sheet: str, key: str, **cells: str) -> dict:
    cell_entries = [{"header": header, "cell": cell} for header, cell in cells.items()]
    return {
        "row_id": row_id,
        "sheet": sheet,
        "live_ops_id": 7,
        "row_key": key,
        "cells": cell_entries,
    }


def test_mission_audit_compares_numbers_and_normalized_text_with_latest_sheet_row(
    result,
):
    def make_popup_event(
        user: str, *tasks: dict, segment: str = "default", live_ops_id: int = 7
    ) -> dict:
        snapshot = json.dumps({"config_segment": segment, "mission_tasks": tasks})
        return event(
            user,
            "impression_missions_popup",
            NOON,
            live_ops_id=live_ops_id,
            missions_snapshot=snapshot,
        )

    task = {"position": 1, "item_id_1": 5, "mission_type": "MERGE", "target_amount": 10}
    mismatched_task = task | {"target_amount": 11}
    popups = [
        make_popup_event("right", task, segment=" Default"),
        make_popup_event("corrected", mismatched_task),
        make_popup_event(
            "corrected", mismatched_task, task, mismatched_task | {"position": 9}
        ),
        make_popup_event("zero-for-blank", mismatched_task | {"item_quantity_1": 0}),
        make_popup_event("no-tasks"),
        make_popup_event("other-segment", task, segment="mission_1"),
        make_popup_event("other-event", task, live_ops_id=8),
        make_popup_event("suspect", mismatched_task),
    ]
    users = {popup["distinct_id"] for popup in popups}
    spend_events = [
        event(user, "bubble_purchase", at("2026-01-19"), bubble_cost=1, chapter=1.0)
        for user in users
    ]
    cells = {
        "SubConfig1Reward1Id": "5.0",
        "SubConfig1Reward1Count": " ",
        "SubConfig1Type": " merge ",
    }
    tables = {
        "game_events": popups + spend_events,
        "user_lists": [list_entry("potential_fraudsters", "suspect")],
        "config_sheets": [
            make_sheet_row(1, "missions", "default", **cells, SubConfig1Amount="11"),
            make_sheet_row(2, "missions", "default", **cells, SubConfig1Amount="10"),
        ],
    }
    assert result(
        "audit_mission_config", "distinct_id", "verdict", "differences", **tables
    ) == [
        ("corrected", "match", 0),
        ("no-tasks", "config_mismatch", 3),
        ("other-event", "missing_config", None),
        ("other-segment", "segment_mismatch", None),
        ("right", "match", 0),
        ("zero-for-blank", "config_mismatch", 2),
    ]


def test_timed_task_audit_accepts_any_configured_reward_and_uses_latest_loaded_segment(
    result,
):
    def make_task_event(
        user: str, goal: float = 40.0, cycle: int = 1, **overrides: int | None
    ) -> dict:
        defaults = {
            "liveops_id": 7,
            "config_segment": "keen",
            "task_id": 40,
            "item_id_1": 2,
            "item_quantity_1": 10,
        }
        snapshot = json.dumps(defaults | overrides)
        return event(
            user,
            TASK_STARTED,
            NOON,
            goal_item_id_1=goal,
            task_cycle=cycle,
            tbt_snapshot=snapshot,
        )

    def make_config_load_event(user: str, seconds: int) -> dict:
        segments_json = json.dumps(
            [
                {
                    "config_type": TASK_CONFIG_TYPE,
                    "liveops_id": 7,
                    "liveops_segment": "idle",
                }
            ]
        )
        return event(
            user,
            CONFIG_LOADED,
            at("2026-01-10 12:00", seconds=seconds),
            active_segments=segments_json,
        )

    events = [
        make_task_event("right"),
        make_task_event("right", cycle=2, item_id_1=99),
        make_config_load_event("right", seconds=1),
        make_task_event("reloaded"),
        make_config_load_event("reloaded", seconds=-1),
        make_task_event("wrong", task_id=None, item_id_2=3, item_quantity_1=11),
        make_task_event("other-goal", goal=41.0),
        make_task_event("unlisted"),
    ]
    segments = [
        list_entry("timed_task_segments", u, segment=" Keen")
        for u in ("right", "reloaded", "wrong", "other-goal")
    ]
    cells = {
        "Reward1Id": "1",
        "Reward1Count": "10.0",
        "Reward2Id": "three",
        "Reward5Id": "2",
    }
    tables = {
        "game_events": events,
        "user_lists": [
            *segments,
            list_entry("timed_task_segments", "right", segment=" "),
        ],
        "config_sheets": [make_sheet_row(1, "timed_tasks", "40", **cells)],
    }
    assert result(
        "audit_timed_task_config", "distinct_id", "verdict", "differences", **tables
    ) == [
        ("other-goal", "missing_config", None),
        ("reloaded", "segment_mismatch", None),
        ("right", "match", 0),
        ("unlisted", "segment_mismatch", None),
        ("wrong", "config_mismatch", 3),
    ]


def test_timestamp_is_fresh_from_five_days_before_to_one_day_after_load_time(result):
    epoch_seconds = int(NOON.timestamp())
    valid_iso = [
        "2026-01-05T12:00:00Z",
        "2026-01-05 11:59:59.999",
        " 2026-01-11T14:00:00+02:00 ",
        "2027-05-17 15:59:59",
    ]
    invalid_iso = ["2027-05-17 16:00:00", "2026-02-30T00:00:00"]
    epochs = [
        f"{epoch_seconds}",
        "1577836800",
        "1577836799",
        f"{epoch_seconds}000.250",
        f"{epoch_seconds}000.251",
    ]
    events = [
        event("a", "merge", NOON, timestamp_client=raw_ts)
        for raw_ts in (*valid_iso, *invalid_iso, *epochs)
    ]
    events.append(
        event("a", "merge", NOON, loaded_at=at("2026-01-15 12:00", milliseconds=1))
    )
    columns = (
        "column_name",
        "rule_name",
        "tested",
        "null_count",
        "valid_count",
        "invalid_count",
    )
    assert result("audit_timestamps", *columns, game_events=events) == [
        ("res_timestamp", "fresh", 12, 0, 11, 1),
        ("timestamp_client", "epoch_millis", 12, 1, 2, 10),
        ("timestamp_client", "epoch_seconds", 12, 1, 3, 9),
        ("timestamp_client", "fresh", 12, 1, 6, 6),
        ("timestamp_client", "iso", 12, 1, 5, 7),
    ]


def test_format_inference_requires_over_90_percent_id_match_and_unambiguous_text_pattern(
    result,
):
    cases = {
        "bubble_cost": ([5, 1_577_836_800], ("unix_s", None, None)),
        "credit_balance": ([1_577_836_799.0], (None, None, None)),
        "live_ops_id": ([1_577_836_800, 20_000_000_001], ("unix_ms", None, None)),
        "timestamp_client": (["?", "2026-99-99 or so"], ("iso", None, None)),
        "checkout_id": (["12"] * 10 + ["?"], (None, "numeric", "digits")),
        "purchase_id": (["12"] * 9 + ["x"], (None, None, None)),
        "device_id": (["aB-12"], (None, "uuid_like", "hyphenated")),
        "mp_os_version": (["17.1", "17..1"], (None, None, "dotted")),
    }
    rows = zip_longest(*(values for values, _ in cases.values()))
    events = [event("a", "merge", NOON, **dict(zip(cases, row))) for row in rows]
    columns = ("column_name", "time_format", "id_shape", "text_pattern")
    inferred = {
        name: tuple(formats)
        for name, *formats in result(
            "infer_column_formats", *columns, game_events=events
        )
    }
    assert {name: inferred[name] for name in cases} == {
        name: formats for name, (_, formats) in cases.items()
    }
