"""Tests for the clustered event log, the ID index of collected events, and the daily sketches."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gamesift.operators.frames import create_literal_df
from gamesift.operators.metrics import sketches
from gamesift.plans.expected import load_expected_sql
from gamesift.plans.ingestion import jobs
from gamesift.plans.metrics.jobs import count_active_users, refresh_user_sketches
from gamesift.plans.metrics.queries import active_user_ranges_run
from gamesift.sources import event_ids
from gamesift.sources.event_store import look_up
from gamesift.sources.scratch import Workspace
from tests.builders import at, event, export_line, collect_tuples, values
from tests.compare import assert_estimates_close, collect_dicts, run_sql
from tests.scans import changed_partitions, files_by_partition, count_scanned_rows

TODAY = date(2026, 1, 20)
LOAD = at("2026-01-19 06:00")
YEAR = at("2026-01-01"), at("2026-12-31")


def test_event_log_matches_source_across_incremental_loads(
    make_inputs, warehouse, stop_writing
):
    duplicate = event(None, "merge", at("2026-01-02"), loaded_at=LOAD)
    log = warehouse["event_log"]
    first_batch = [event("a", "merge", at(f"2026-01-0{day}")) for day in (1, 3, 4)] + [
        duplicate
    ]
    second_batch = [
        duplicate,
        event("b", "merge", at("2026-01-03"), loaded_at=LOAD),
        event("b", "Merge ", at("2026-01-05")),
    ]
    assert jobs.store_events(
        make_inputs(game_events=first_batch), warehouse, TODAY
    ) == {"rows_added": 4, "rows_expired": 0}
    files_before = files_by_partition(log)
    inputs = make_inputs(game_events=first_batch + second_batch)
    assert (
        jobs.store_events(inputs, warehouse, TODAY, loaded_before=LOAD)["rows_added"]
        == 1
    )
    with stop_writing("event_log_intake"):
        jobs.store_events(inputs, warehouse, TODAY)
    assert jobs.store_events(inputs, warehouse, TODAY, keep_days=18) == {
        "rows_added": 0,
        "rows_expired": 1,
    }

    assert collect_tuples(log.read()) == collect_tuples(
        inputs.events.where("event_date > '2026-01-01'")
    )
    assert changed_partitions(log, files_before) == {
        f"2026-01-0{day}" for day in (1, 2, 3, 5)
    }
    assert files_before["2026-01-03"] < files_by_partition(log)["2026-01-03"]
    matches = jobs.look_up_events(
        inputs, warehouse, date(2026, 1, 3), TODAY, ["merge"], ["b", "c"]
    )["rows"]
    assert collect_tuples(matches, "event_date", "distinct_id") == [
        (date(2026, 1, 3), "b")
    ]


@pytest.mark.parametrize("name", ["event_log", "event_daily_summary"])
def test_selective_lookup_skips_most_of_large_partition(spark, warehouse, name):
    events = spark.range(400_000).select(
        F.col("id").alias("event_id"),
        F.lit(TODAY).alias("event_date"),
        F.format_string("name%d", F.col("id") % 20).alias("mp_event_name"),
        F.format_string("user%d", F.col("id") % 10_001).alias("distinct_id"),
    )
    warehouse[name].replace(events)
    by_name, by_user = (
        look_up(warehouse[name], TODAY, TODAY, ["name7"], users)
        for users in ((), ["user7"])
    )
    assert (by_name.count(), values(by_user, "event_id")) == (20_000, [7, 200_027])
    assert (
        count_scanned_rows(by_name) < 30_000
        and 0 < count_scanned_rows(by_user) < 13_000
    )


@pytest.mark.parametrize("name", ["event_log", "event_daily_summary"])
def test_clustered_write_evaluates_input_once(spark, warehouse, name):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    events = spark.range(1000).selectExpr(
        "id AS event_id",
        f"DATE '{TODAY}' AS event_date",
        "'merge' AS mp_event_name",
        "string(id % 7) AS distinct_id",
    )
    assert warehouse[name].replace(events.mapInArrow(count_rows, events.schema)) == 1000
    assert rows_evaluated.value == 1000


def test_small_load_skips_most_of_id_index(spark, warehouse):
    def make_events(start: int, end: int):
        ids = F.format_string("id%d", "id").alias("event_id")
        return spark.range(start, end).select(ids, F.lit(LOAD).alias("event_timestamp"))

    id_index = warehouse["collected_event_ids"]
    for start in (0, 200_000):
        id_index.append(
            event_ids.build_id_index_entries(make_events(start, start + 200_000))
        )
    matches = event_ids.look_up_id_index_entries(
        id_index, make_events(399_998, 402_000)
    )
    assert matches.count() == 2
    assert 0 < count_scanned_rows(matches) < 40_000


def with_fixed_event_time(ids):
    return ids.withColumns(
        {"event_timestamp": F.lit(LOAD), "event_date": F.to_date(F.lit(LOAD))}
    )


def test_duplicate_id_check_skips_most_of_partition(spark, warehouse):
    def make_events(start: int, end: int):
        return with_fixed_event_time(
            spark.range(start, end).selectExpr("md5(string(id)) AS event_id")
        )

    table = warehouse["collected_events"]
    id_index = warehouse["collected_event_ids"]
    table.append(make_events(0, 300_000))
    table.append(make_events(300_000, 302_000))
    with Workspace(spark, "test") as scratch:
        existing_ids = event_ids.find_existing_ids(
            table, id_index, make_events(301_000, 304_000), scratch
        )
        assert (existing_ids.count(), count_scanned_rows(existing_ids)) == (1000, 2000)


@pytest.mark.parametrize(
    "repeated", [["it's", "a\\b", "${x}", "\u00e9\n"], ["short", "long" * 100]]
)
def test_finds_existing_ids_with_special_characters_or_long_values(
    spark, warehouse, repeated
):
    def make_events(*ids: str):
        return with_fixed_event_time(
            create_literal_df(spark, zip(ids), "event_id string")
        )

    table = warehouse["collected_events"]
    id_index = warehouse["collected_event_ids"]
    table.append(make_events("old", *repeated))
    with Workspace(spark, "test") as scratch:
        existing_ids = event_ids.find_existing_ids(
            table, id_index, make_events("new", *repeated, *repeated), scratch
        )
        assert values(existing_ids, "event_id") == sorted(repeated)


@pytest.mark.parametrize("max_pushed_ids", [100, 1])
def test_deduplicates_ids_across_dates_and_interrupted_runs(
    make_inputs, warehouse, stop_writing, monkeypatch, max_pushed_ids
):
    monkeypatch.setattr(event_ids, "MAX_PUSHED_IDS", max_pushed_ids)

    def collect(**days: int) -> int:
        lines = [
            export_line("crash", at("2026-01-01", days=day), insert_id=id_)
            for id_, day in days.items()
        ]
        rules = [{"rule_id": 1, "rule_kind": "count", "event_name": "crash"}]
        return jobs.collect_events(
            make_inputs(vendor_lines=lines, alert_rules=rules), warehouse, *YEAR
        )["loaded"]

    collect(a=0)
    with stop_writing("collected_events"):
        collect(a=40, b=1)
    assert collect(a=41, b=2) == {"crash": 1, "total": 1}
    jobs.compact_table(make_inputs(), warehouse, "collected_event_ids")
    assert collect(b=90, c=3) == {"crash": 1, "total": 1}
    stored = collect_tuples(
        warehouse["collected_events"].read(), "event_id", "event_date"
    )
    assert [(id_, day.day) for id_, day in stored] == [("a", 1), ("b", 3), ("c", 4)]


def test_range_queries_use_only_sketches_and_late_events_update_only_their_partition(
    make_inputs, warehouse, stop_writing
):
    events = [
        event(user, "merge", at("2026-01-01", days=day), mp_os="Apple")
        for day in range(3)
        for user in ("a", "")
    ]
    late_events = [
        event(user, "merge", at("2026-01-02"), loaded_at=LOAD)
        for user in ("a", "b", None)
    ]
    inputs = make_inputs(game_events=events + late_events)
    table = warehouse["daily_user_sketches"]
    refresh_user_sketches(inputs, warehouse, LOAD)
    files_before = files_by_partition(table)
    with stop_writing("sketch_intake"):
        refresh_user_sketches(inputs, warehouse)
    assert [refresh_user_sketches(inputs, warehouse)["dates"] for _ in range(2)] == [
        1,
        0,
    ]
    assert changed_partitions(table, files_before) == {"2026-01-02"}
    assert count_active_users(make_inputs(), warehouse, date(2026, 1, 2), TODAY) == {
        "All": {"events": 6, "users": 3},
        "Android": {"events": 0, "users": 0},
        "Apple": {"events": 4, "users": 2},
        "Other": {"events": 2, "users": 2},
    }


def test_merged_daily_sketches_stay_accurate_for_large_overlapping_user_sets(spark):
    days = spark.range(10).select(F.col("id").cast("int").alias("day"))
    events = days.withColumn(
        "user", F.explode(F.sequence(days.day * 10_000, days.day * 10_000 + 29_999))
    ).select(
        F.col("user").cast("string").alias("distinct_id"),
        F.date_sub(F.lit(TODAY), "day").alias("event_date"),
        F.lit("Apple").alias("mp_os"),
    )
    ranges = sketches.build_trailing_ranges(spark, TODAY, TODAY, range(10))
    estimates = sketches.estimate_users_in_ranges(
        sketches.build_daily_sketches(events), ranges
    ).where("platform = 'All'")
    exact_counts = {lookback: 30_000 + 10_000 * lookback for lookback in range(10)}
    assert_estimates_close(
        dict(collect_tuples(estimates, "lookback_days", "approx_users")), exact_counts
    )


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_trailing_ranges_have_exact_event_counts_and_approximate_user_counts(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    results = collect_dicts(active_user_ranges_run(spark, data_dir)), run_sql(
        load_expected_sql("exact_active_user_ranges"), data_dir
    )
    assert_estimates_close(
        *(
            {tuple(row.values())[:4]: tuple(row.values())[4] for row in rows}
            for rows in results
        )
    )
