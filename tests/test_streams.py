"""Streaming output must match the reference SQL over the full input, across micro-batches and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from gamesift.plans.expected import load_expected_sql
from gamesift.plans.streams import jobs
from gamesift.sources.inputs import Inputs
from gamesift.streaming.clock import WATERMARK_SETTINGS
from gamesift.streaming.runner import Pace, LateRowsDropped, StreamJob
from tests.builders import arrow_table, at, event, rule, collect_tuples, values
from tests.compare import assert_rows_equal, collect_dicts, run_sql

ARRIVAL_ORDER = {
    "game_events": ["loaded_at"],
    "vendor_lines": ["fetched_at", "line_id"],
}
FILES = 5
STEPWISE = Pace(files_per_batch=1)
STEPWISE_TO_THE_END = Pace(files_per_batch=1, is_final=True)


def write_file(table, folder: Path, file_index: int) -> None:
    """Write a Parquet file atomically, setting its modification time so files are read in index order."""
    temp_path = folder / f".{file_index}"
    pq.write_table(table, temp_path)
    os.utime(temp_path, (1e9 + file_index, 1e9 + file_index))
    temp_path.rename(folder / f"{file_index}.parquet")


class Feed:
    """Simulate a file stream by writing an edge-case table in arrival order, a few files at a time."""

    def __init__(self, spark, source_dir: str, folder: Path, table_name: str):
        self.rows = pq.read_table(f"{source_dir}/{table_name}.parquet").sort_by(
            [(key, "ascending") for key in ARRIVAL_ORDER[table_name]]
        )
        self.folder = folder / f"{table_name}.parquet"
        self.folder.mkdir(parents=True)
        pq.write_table(
            pq.read_table(f"{source_dir}/alert_rules.parquet"),
            folder / "alert_rules.parquet",
        )
        self.inputs = Inputs(spark, folder)

    def deliver(self, file_indices: range) -> Inputs:
        rows_per_file = len(self.rows) // FILES + 1
        for file_index in file_indices:
            write_file(
                self.rows.slice(file_index * rows_per_file, rows_per_file),
                self.folder,
                file_index,
            )
        return self.inputs


@pytest.fixture
def feed(spark, odd_dir, tmp_path):
    return lambda table_name: Feed(spark, odd_dir, tmp_path / "feed", table_name)


@pytest.fixture
def assert_output(warehouse, odd_dir):
    def assert_matches_sql(stream_name: str, sql_name: str) -> None:
        output_df = (
            warehouse[stream_name].read()
            if warehouse[stream_name].exists()
            else StreamJob(warehouse, stream_name).read_output()
        )
        assert_rows_equal(
            collect_dicts(output_df), run_sql(load_expected_sql(sql_name), odd_dir)
        )

    return assert_matches_sql


def count_state_rows(warehouse, stream_name: str, **options) -> int:
    checkpoint = f"{warehouse.stream_path(stream_name)}/checkpoint"
    return (
        warehouse.spark.read.format("statestore")
        .options(**options)
        .load(checkpoint)
        .count()
    )


def test_export_to_outbox_pipeline_resumes_after_failed_batch(
    feed, warehouse, odd_dir, assert_output, stop_writing
):
    vendor_feed = feed("vendor_lines")
    jobs.ingest_events(vendor_feed.deliver(range(1)), warehouse)
    for file_index, table_name in ((1, "collected_events"), (2, "ingest_log")):
        with stop_writing(table_name):
            jobs.ingest_events(
                vendor_feed.deliver(range(file_index, file_index + 1)),
                warehouse,
                STEPWISE,
            )
    for file_indices, trigger in (
        (range(0), STEPWISE),
        (range(3, FILES), STEPWISE_TO_THE_END),
    ):
        jobs.ingest_events(vendor_feed.deliver(file_indices), warehouse, trigger)
        jobs.alert_on_minutes(vendor_feed.inputs, warehouse, trigger)
        jobs.send_with_cooldown(vendor_feed.inputs, warehouse, pace=trigger)

    ingested_df = warehouse["collected_events"].read().drop("event_date")
    assert_rows_equal(
        collect_dicts(ingested_df),
        run_sql(load_expected_sql("stream_event_ingest"), odd_dir),
    )
    assert_output("minute_alerts", "stream_minute_alerts")
    assert_output("alert_outbox", "stream_alert_cooldown")
    log_rows = collect_tuples(warehouse["ingest_log"].read())
    assert [batch_id for batch_id, *_ in log_rows] == list(range(FILES))
    assert all(
        invalid_count > 0 and late_count > 0
        for _, invalid_count, late_count in log_rows
    )


def test_sliding_windows_emit_once_and_evict_state(feed, warehouse, assert_output):
    event_feed = feed("game_events")
    jobs.alert_on_users(event_feed.deliver(range(3)), warehouse, STEPWISE)
    assert count_state_rows(warehouse, "user_alerts", operatorId=1) < 100
    jobs.alert_on_users(
        event_feed.deliver(range(3, FILES)), warehouse, STEPWISE_TO_THE_END
    )
    assert_output("user_alerts", "stream_sliding_users")


def test_alert_is_emitted_once_any_event_advances_watermark(make_inputs, warehouse):
    events = [
        event("a", "crash", at("2026-01-10 12:01")),
        event("b", "merge", at("2026-01-10 12:16")),
    ]
    jobs.alert_on_users(
        make_inputs(
            game_events=events,
            alert_rules=[rule("users", "crash", alert_threshold=0.0)],
        ),
        warehouse,
    )
    assert values(StreamJob(warehouse, "user_alerts").read_output(), "user_count") == [
        1
    ]


def test_temporary_users_are_matched_across_batches(feed, warehouse, assert_output):
    event_feed = feed("game_events")
    for file_indices in (range(3), range(3, FILES)):
        jobs.spot_temporary_users(event_feed.deliver(file_indices), warehouse, STEPWISE)
    assert_output("temporary_user_matches", "stream_temporary_users")


def test_out_of_order_files_raise_instead_of_silently_dropping_rows(feed, warehouse):
    event_feed = feed("game_events")
    jobs.alert_on_users(event_feed.deliver(range(1, FILES)), warehouse)
    with pytest.raises(LateRowsDropped):
        jobs.alert_on_users(event_feed.deliver(range(1)), warehouse)


@pytest.mark.parametrize(
    ("job", "output", "statement"),
    [
        (jobs.alert_on_users, "user_alerts", "stream_sliding_users"),
        (jobs.spot_temporary_users, "temporary_user_matches", "stream_temporary_users"),
    ],
)
def test_single_query_processes_out_of_order_files_in_multiple_batches(
    feed, warehouse, assert_output, job, output, statement
):
    event_feed = feed("game_events")
    inputs = event_feed.deliver(range(FILES))
    for file_index, mtime_offset in enumerate([1, 0, 3, 3, 2]):
        os.utime(
            event_feed.folder / f"{file_index}.parquet",
            (1e9 + mtime_offset, 1e9 + mtime_offset),
        )
    with patch.object(
        DataStreamWriter, "start", autospec=True, side_effect=DataStreamWriter.start
    ) as start_spy:
        job(inputs, warehouse, Pace(bytes_per_batch=1, is_final=True))
    assert (
        start_spy.call_count == 1
        and len(list(Path(warehouse.root).glob("streams/*/*/commits/[0-9]*"))) > FILES
    )
    assert_output(output, statement)
    assert all(
        inputs.spark.conf.get(setting, None) is None for setting in WATERMARK_SETTINGS
    )


def test_backlog_interrupted_before_final_tick_resumes_with_different_trigger(
    feed, warehouse, assert_output
):
    inputs = feed("game_events").deliver(range(FILES))
    error = OSError("stopped for the test")
    with patch.object(StreamJob, "_tick", side_effect=error), pytest.raises(
        OSError, match="stopped for the test"
    ):
        jobs.alert_on_users(inputs, warehouse, Pace(files_per_batch=3, is_final=True))
    jobs.alert_on_users(inputs, warehouse, Pace(is_final=True))
    assert_output("user_alerts", "stream_sliding_users")


def test_polling_stream_continues_after_draining_backlog(
    spark, feed, warehouse, assert_output
):
    event_feed = feed("game_events")
    trigger = Pace(files_per_batch=3, poll_seconds=1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.spot_temporary_users, event_feed.deliver(range(2)), warehouse, trigger
        )
        while not future.done() and not list(
            Path(warehouse.root).glob("streams/*/clock/[0-9]*")
        ):
            time.sleep(0.1)
        event_feed.deliver(range(2, FILES))
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    future.result()
    assert_output("temporary_user_matches", "stream_temporary_users")


def test_state_stays_bounded_while_draining_backlog(spark, warehouse, tmp_path):
    num_days = 5
    num_users = 20
    events_dir = tmp_path / "game_events.parquet"
    events_dir.mkdir()
    for day in range(num_days):
        crash_events = [
            event(f"u{user}", "crash", at("2026-01-01 12:01", days=day))
            for user in range(num_users)
        ]
        write_file(arrow_table("game_events", crash_events), events_dir, day)
    pq.write_table(
        arrow_table("alert_rules", [rule("users", "crash")]),
        tmp_path / "alert_rules.parquet",
    )
    jobs.alert_on_users(Inputs(spark, tmp_path), warehouse, Pace(bytes_per_batch=1))
    assert values(StreamJob(warehouse, "user_alerts").read_output(), "user_count") == [
        num_users
    ] * (num_days - 1)
    batch_ids = [
        commit.name
        for commit in Path(warehouse.root).glob("streams/*/*/commits/[0-9]*")
    ]
    state_row_counts = [
        count_state_rows(warehouse, "user_alerts", operatorId=1, batchId=batch_id)
        for batch_id in batch_ids
    ]
    # Each window keeps its users in state and is evicted once the next day's batch completes.
    assert len(batch_ids) >= num_days and max(state_row_counts) == 2 * num_users


def test_polling_trigger_cannot_be_final():
    with pytest.raises(ValueError):
        Pace(poll_seconds=10, is_final=True)
