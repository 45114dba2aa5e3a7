"""Audit the configuration served to players against the configuration sheets.

Each audit returns one verdict per user and live-ops ID. Each sheet row is converted once to an array of values in
a fixed field order, then compared element-wise with a matching array built from the player's snapshot. Each value
is a struct of trimmed `text` and parsed `number`, either of which may be null.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.json_values import (
    as_array,
    as_number,
    as_string,
    is_object,
    get_json_path,
    parse_json,
)
from gamesift.functions.logic import evaluate_once, is_true, build_struct
from gamesift.functions.numbers import number_text, parse_number
from gamesift.functions.text import empty_to_null, trimmed
from gamesift.operators.events import EVENT_ORDER, TIE_BREAKERS, is_event
from gamesift.operators.frames import broadcast_if_small, with_column_evaluated_once
from gamesift.operators.liveops.segments import timed_tasks, with_served_segment
from gamesift.operators.liveops.verdicts import AUDIT_KEY, assign_verdicts
from gamesift.operators.ranking import latest_per_key
from gamesift.sources.sheets import cell, get_latest_sheet_rows

MISSION_POSITIONS = range(1, 9)
# Maps each JSON field of a mission task to the suffix of its sheet header.
MISSION_FIELDS = {
    "item_id_1": "Reward1Id",
    "item_quantity_1": "Reward1Count",
    "mission_type": "Type",
    "target_amount": "Amount",
}
RACE_PLACES = range(1, 4)
# Maps each JSON field of a race prize to the suffix of its sheet header.
PRIZE_FIELDS = {
    "item_id_1": "Reward1Id",
    "item_quantity_1": "Reward1Count",
    "item_id_2": "Reward2Id",
    "item_quantity_2": "Reward2Count",
}
TASK_REWARDS = range(1, 6)


def audit_missions(
    events: DataFrame, segments: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Validate the eight tasks in each user's latest missions popup against their segment's sheet row."""
    snapshots = _get_latest_snapshots(
        events.where(is_event("impression_missions_popup")),
        "live_ops_id",
        "missions_snapshot",
    )
    headers = [
        f"SubConfig{position}{suffix}"
        for position in MISSION_POSITIONS
        for suffix in MISSION_FIELDS.values()
    ]

    def extract_values(task: Column) -> list[Column]:
        return [
            (
                _parse_text_value(as_string(get_json_path(task, key)))
                if key == "mission_type"
                else _parse_json_value(get_json_path(task, key))
            )
            for key in MISSION_FIELDS
        ]

    def values_match(expected: Column, actual: Column) -> Column:
        is_same_text = F.lower(expected["text"]).eqNullSafe(F.lower(actual["text"]))
        return F.when(actual["number"].isNull(), is_same_text).otherwise(
            expected["number"] == actual["number"]
        )

    actual = _values_in_slot_order(
        get_json_path(F.col("snapshot"), "mission_tasks"),
        "position",
        MISSION_POSITIONS,
        extract_values,
    )
    joined = _add_expected_values(
        snapshots, segments, get_latest_sheet_rows(sheets, "missions"), headers
    )
    return assign_verdicts(
        joined, F.isnotnull("expected"), _find_mismatches(actual, values_match)
    )


def audit_races(events: DataFrame, segments: DataFrame, sheets: DataFrame) -> DataFrame:
    """Validate the target and prizes in each user's latest level 1 race popup against their segment's sheet row."""
    popups = events.where(
        is_event("impression_race_popup") & (F.col("race_board_level") == 1)
    )
    snapshots = _get_latest_snapshots(popups, "race_live_ops_id", "race_snapshot")
    snapshot = F.col("snapshot")
    prize_headers = [
        f"SubConfig1Place{place}{suffix}"
        for place in RACE_PLACES
        for suffix in PRIZE_FIELDS.values()
    ]

    def extract_values(prize: Column) -> list[Column]:
        return [_parse_json_value(get_json_path(prize, key)) for key in PRIZE_FIELDS]

    def values_match(expected: Column, actual: Column) -> Column:
        expects_no_reward = expected["text"].isNull() | (expected["number"] == 0)
        return F.when(actual["number"].isNull(), expects_no_reward).otherwise(
            expected["number"] == actual["number"]
        )

    prizes = _values_in_slot_order(
        get_json_path(snapshot, "place_rewards"), "place", RACE_PLACES, extract_values
    )
    actual = F.array_prepend(
        prizes, _parse_json_value(get_json_path(snapshot, "target_points"))
    )
    headers = ["SubConfig1TargetPoints", *prize_headers]
    joined = _add_expected_values(
        snapshots, segments, get_latest_sheet_rows(sheets, "race"), headers
    )
    return assign_verdicts(
        joined, F.isnotnull("expected"), _find_mismatches(actual, values_match)
    )


def audit_timed_tasks(
    events: DataFrame, config_loads: DataFrame, segments: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Validate each user's latest first-cycle timed task against the sheet row for its goal item.

    The game picks a task's rewards from the five in that row, so each reward only has to match one of them.
    `config_loads` is the event log used to look up the configuration loaded before the task.
    """
    tasks = with_served_segment(
        timed_tasks(events.where(F.col("task_cycle") == 1)), config_loads
    )
    latest_tasks = latest_per_key(
        tasks.dropna(subset="live_ops_id"), AUDIT_KEY, ["time_ms", *TIE_BREAKERS]
    )
    goal_item_id = F.col("goal_item_id_1")
    snapshots = latest_tasks.withColumns(
        {"actual_segment": F.col("segment"), "row_key": number_text(goal_item_id)}
    )
    headers = [
        f"Reward{reward}{suffix}"
        for suffix in ("Id", "Count")
        for reward in TASK_REWARDS
    ]
    reward_ids, reward_counts = (
        F.slice("expected.number", start, len(TASK_REWARDS))
        for start in (1, len(TASK_REWARDS) + 1)
    )
    allowed_values = {
        "task_id": F.array(goal_item_id),
        **{f"item_id_{n}": reward_ids for n in (1, 2, 3)},
        "item_quantity_1": reward_counts,
    }
    checks = [
        build_struct(
            field=key,
            allowed=values,
            actual=as_number(get_json_path(F.col("snapshot"), key)),
        )
        for key, values in allowed_values.items()
    ]

    def is_mismatch(check: Column) -> Column:
        is_allowed = is_true(F.array_contains(check["allowed"], check["actual"]))
        return F.when(check["actual"].isNull(), check["field"] == "task_id").otherwise(
            ~is_allowed
        )

    def format_mismatch(check: Column) -> Column:
        expected = F.array_join(F.transform(check["allowed"], number_text), " or ")
        return build_struct(
            field=check["field"], expected=expected, actual=number_text(check["actual"])
        )

    joined = _add_expected_values(
        snapshots,
        segments,
        get_latest_sheet_rows(sheets, "timed_tasks"),
        headers,
        "row_key",
    )
    return assign_verdicts(
        joined,
        F.isnotnull("expected"),
        F.transform(F.filter(F.array(*checks), is_mismatch), format_mismatch),
    )


def _get_latest_snapshots(
    popups: DataFrame, id_column: str, snapshot_column: str
) -> DataFrame:
    """Return the latest popup per user and live-ops ID, dropping it if its snapshot is not a valid JSON object.

    Deduplication runs first, so only the latest snapshots are parsed.
    """
    keyed_popups = popups.select(
        "distinct_id",
        F.col(id_column).alias("live_ops_id"),
        *EVENT_ORDER,
        snapshot_column,
    )
    latest_popups = latest_per_key(
        keyed_popups.dropna(subset=list(AUDIT_KEY)), AUDIT_KEY, EVENT_ORDER
    )
    return (
        with_column_evaluated_once(
            latest_popups, "snapshot", parse_json(F.col(snapshot_column))
        )
        .where(is_object(F.col("snapshot")))
        .withColumn(
            "actual_segment",
            as_string(get_json_path(F.col("snapshot"), "config_segment")),
        )
    )


def _add_expected_values(
    snapshots: DataFrame,
    segments: DataFrame,
    sheet: DataFrame,
    headers: list[str],
    row_key: str = "expected_segment",
) -> DataFrame:
    """Add each user's `expected_segment` and an `expected` array of the matching sheet row's values for `headers`."""
    values = F.transform(
        F.lit(headers),
        lambda header: _parse_text_value(cell(header)).withField("field", header),
    )
    sheet_rows = with_column_evaluated_once(
        broadcast_if_small(sheet), "expected", values
    )
    expected_segments = segments.select(
        "distinct_id", F.col("segment").alias("expected_segment")
    )
    expected_values = sheet_rows.select(
        "live_ops_id", F.col("row_key").alias(row_key), "expected"
    )
    return snapshots.join(expected_segments, "distinct_id", "left").join(
        expected_values, ["live_ops_id", row_key], "left"
    )


def _parse_text_value(text: Column) -> Column:
    return build_struct(text=empty_to_null(trimmed(text)), number=parse_number(text))


def _parse_json_value(value: Column) -> Column:
    return build_struct(text=F.lit(None).cast("string"), number=as_number(value))


def _values_in_slot_order(
    items: Column,
    slot_key: str,
    slots: Iterable[int],
    extract_values: Callable[[Column], list[Column]],
) -> Column:
    """Flatten the values of a JSON array's items into one array in slot order, using the last item for duplicate slots."""

    def flatten_by_slot(entries: Column) -> Column:
        def get_item(slot: Column) -> Column:
            return F.get(
                entries["item"],
                (F.array_position(entries["slot"], slot) - 1).cast("int"),
            )

        ordered_items = F.transform(F.lit([float(slot) for slot in slots]), get_item)
        return F.flatten(
            F.transform(ordered_items, lambda item: F.array(*extract_values(item)))
        )

    slot_entries = F.transform(
        as_array(items),
        lambda item: build_struct(
            slot=as_number(get_json_path(item, slot_key)), item=item
        ),
    )
    return evaluate_once(F.reverse(slot_entries), flatten_by_slot)


def _find_mismatches(
    actual: Column, values_match: Callable[[Column, Column], Column]
) -> Column:
    """Compare `actual` with the `expected` array element-wise, returning the field name and both values for each mismatch."""

    def compare_field(expected_value: Column, actual_value: Column) -> Column:
        actual_text = F.coalesce(
            actual_value["text"], number_text(actual_value["number"])
        )
        mismatch = build_struct(
            field=expected_value["field"],
            expected=expected_value["text"],
            actual=actual_text,
        )
        return F.when(~is_true(values_match(expected_value, actual_value)), mismatch)

    return F.array_compact(F.zip_with("expected", actual, compare_field))
