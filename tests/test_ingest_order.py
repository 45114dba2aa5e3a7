"""Tests that streaming ingestion keeps the first delivery of each event, regardless of file read order."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gamesift.operators.alerts.rules import prepare_count_rules
from gamesift.plans.streams.jobs import ingest_events
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import Workspace
from gamesift.streaming.ingest import find_out_of_order_deliveries
from gamesift.streaming.runner import Feed, Pace
from tests.builders import arrow_table, at, export_line, rule, collect_tuples, values


def make_vendor_line(event_id: str, delay_minutes: int, user: str) -> dict:
    """Build a vendor line for an event at 12:00, fetched `delay_minutes` later."""
    fetched_at = at("2026-01-10 12:00", minutes=delay_minutes)
    return export_line(
        "crash", at("2026-01-10 12:00"), fetched_at, event_id, distinct_id=user
    )


def backlog(spark, data_dir: Path, *files: tuple[int, list[dict]]) -> Inputs:
    """Build inputs with one Parquet file per (modification time offset, lines) pair."""
    (data_dir / "vendor_lines.parquet").mkdir()
    pq.write_table(
        arrow_table("alert_rules", [rule("count", "crash")]),
        data_dir / "alert_rules.parquet",
    )
    for index, (mtime_offset, lines) in enumerate(files):
        path = data_dir / "vendor_lines.parquet" / f"{index}.parquet"
        pq.write_table(arrow_table("vendor_lines", lines), path)
        os.utime(path, (1e9 + mtime_offset, 1e9 + mtime_offset))
    return Inputs(spark, data_dir)


def test_keeps_first_delivery_despite_reversed_file_order_and_stream_restart(
    spark, tmp_path, warehouse, stop_writing
):
    early_lines = [
        make_vendor_line("a", 1, "first"),
        make_vendor_line("tie", 2, "first"),
        make_vendor_line("b", -1, "too early"),
    ]
    late_lines = [
        make_vendor_line("a", 3, "again"),
        make_vendor_line("tie", 2, "again"),
        make_vendor_line("b", 3, "first"),
    ]
    inputs = backlog(spark, tmp_path, (1, late_lines), (2, early_lines))
    trigger = Pace(files_per_batch=1)
    with stop_writing("ingest_log"):
        ingest_events(inputs, warehouse, trigger)
    assert values(warehouse["collected_events"].read(), "event_id") == ["b"]
    ingest_events(inputs, warehouse, trigger)
    stored_rows = collect_tuples(
        warehouse["collected_events"].read(), "event_id", "distinct_id"
    )
    assert stored_rows == [("a", "first"), ("b", "first"), ("tie", "first")]


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ((1, 2, 3), None),
        ((1, 3, 2), ["c", "d"]),
        ((3, 1, 2), ["a", "b"]),
        ((1, 2, 2), ["c", "d"]),
        ((1, 1, 1), ["a", "b", "c", "d"]),
    ],
)
def test_finds_only_deliveries_that_may_be_read_out_of_order(
    spark, tmp_path, times, expected
):
    lines = [
        make_vendor_line(event_id, minute, "user")
        for minute, event_id in enumerate("abcdef")
    ]
    assert (
        get_superseded_ids(
            backlog(spark, tmp_path, *zip(times, (lines[:2], lines[2:4], lines[4:])))
        )
        == expected
    )


def test_interleaved_files_with_same_mtime_are_treated_as_out_of_order(spark, tmp_path):
    lines = [
        make_vendor_line(event_id, minute, "user")
        for minute, event_id in enumerate("abcd")
    ]
    assert get_superseded_ids(
        backlog(spark, tmp_path, (1, lines[::2]), (1, lines[1::2]))
    ) == ["a", "b", "c"]


def get_superseded_ids(inputs: Inputs) -> list[str] | None:
    with Workspace(inputs.spark, "test") as workspace:
        lines_df = Feed.of_input(inputs, "vendor_lines").so_far()
        rules_df = prepare_count_rules(inputs.read("alert_rules"))
        out_of_order_df = find_out_of_order_deliveries(lines_df, rules_df, workspace)
        return (
            None if out_of_order_df is None else values(out_of_order_df, "overtaken_id")
        )
