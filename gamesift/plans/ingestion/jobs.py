"""Jobs that load downloaded files and raw tables into the warehouse and maintain the resulting tables."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gamesift.functions.times import inclusive_date_range, timestamp_literal, within
from gamesift.operators.alerts.rules import prepare_count_rules
from gamesift.operators.frames import create_literal_df, count_rows_by_value
from gamesift.plans.steps import Report, with_total
from gamesift.sources import ad_reports, calendar, event_store
from gamesift.sources.event_export import (
    append_new_events,
    mark_watched,
    parse_event_lines,
)
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import stage
from gamesift.sources.warehouse import Warehouse

LOAD_MODES = ("replace", "append")
CALENDAR_PARSERS = {
    "calendar_csv": calendar.parse_calendar_records,
    "calendar_page": calendar.parse_calendar_pages,
}


def collect_events(
    inputs: Inputs,
    warehouse: Warehouse,
    start: datetime,
    end: datetime,
    fetched_since: datetime | None = None,
    fetched_until: datetime | None = None,
) -> Report:
    """Append the exported events in a time range that alert rules monitor to `collected_events`, skipping duplicates.

    Incremental runs can filter the input by fetch time. `collected_event_ids` serves as an index of which dates
    to check for the incoming event IDs.
    """
    lines = inputs.feed("events").where(
        within(F.col("fetched_at"), fetched_since, fetched_until)
    )
    parsed = mark_watched(
        parse_event_lines(lines), prepare_count_rules(inputs.read("alert_rules"))
    )
    should_load = F.col("is_wanted") & within(F.col("event_timestamp"), start, end)
    with stage(parsed, should_load, invalid_lines=~F.col("is_valid")) as (
        staged,
        rejected_counts,
    ):
        loaded_counts = append_new_events(
            warehouse["collected_events"], warehouse["collected_event_ids"], staged
        )
    return {**rejected_counts, "loaded": with_total(loaded_counts)}


def store_events(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    loaded_before: datetime | None = None,
    keep_days: int = 400,
) -> Report:
    """Ingest new and late-arriving events into `event_log`, and drop partitions older than `keep_days`.

    The log is partitioned by date and clustered by event name and user. Only partitions that gain rows or expire
    are modified, and an interrupted job can safely be rerun.
    """
    if keep_days < 0:
        raise ValueError("keep_days cannot be negative")
    cutoff_date = run_date - timedelta(days=keep_days)
    added = take_in_events(inputs, warehouse, loaded_before, cutoff_date)
    return {
        "rows_added": added,
        "rows_expired": event_store.expire_partitions(
            warehouse["event_log"], cutoff_date
        ),
    }


def take_in_events(
    inputs: Inputs,
    warehouse: Warehouse,
    loaded_before: datetime | None = None,
    first_day: date | None = None,
) -> int:
    """Sync all columns of the raw log to `event_log` from `first_day` onward, and return the number of rows added."""
    raw_events = inputs.read_all_columns("game_events")
    with event_store.grown_dates(
        raw_events, warehouse["event_log_intake"], loaded_before
    ) as (changed_dates, events):
        events_in_range = events.where(within(F.col("event_date"), first_day, None))
        return event_store.sync_event_partitions(
            warehouse["event_log"], changed_dates, events_in_range
        )


def look_up_events(
    inputs: Inputs,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    event_names: Sequence[str] = (),
    users: Sequence[str] = (),
    summarized: bool = False,
) -> Report:
    """Filter stored events by date range, event names and users, and return the DataFrame under the `rows` key.

    If `summarized` is set, read from `event_daily_summary` instead of `event_log`.
    """
    table = warehouse["event_daily_summary" if summarized else "event_log"]
    return {"rows": event_store.look_up(table, first_day, last_day, event_names, users)}


def store_user_tables(inputs: Inputs, warehouse: Warehouse) -> Report:
    """Overwrite the warehouse copies of `players` and `user_lists`. Unlike the raw tables, they omit erased users."""
    return warehouse.replace_all(
        **{name: inputs.read_all_columns(name) for name in ("players", "user_lists")}
    )


def compact_table(
    inputs: Inputs,
    warehouse: Warehouse,
    table: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Report:
    """Compact a table, or a date range of it, into a few sorted files. Frequent appends create many small files."""
    target = warehouse[table]
    days = inclusive_date_range(first_day, last_day) if first_day or last_day else None
    return {"rows": target.replace(target.read(days), days)}


def collect_ad_reports(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date | None = None,
    since: date | None = None,
) -> Report:
    """Load the daily ad reports fetched on `run_date` into `ad_impressions`, overwriting the two preceding days.

    Set `since` to catch up on earlier runs in the same pass. If neither date is given, all fetched reports are
    replayed. Existing rows are preserved for platforms that sent no report.
    """
    lines = inputs.feed("ads").where(
        within(F.to_date("fetched_at"), since or run_date, run_date)
    )
    # Safe to collect: at most one row per platform and calendar day.
    coverage_rows = ad_reports.get_covered_dates(lines).collect()
    coverage = create_literal_df(
        inputs.spark,
        coverage_rows,
        "platform string, impression_date date, run_date date",
    )
    days = {row.impression_date for row in coverage_rows}

    table = warehouse["ad_impressions"]
    join_keys = ["platform", "impression_date"]
    with _stage_ads(lines, F.isnotnull("impression_date")) as (staged, rejected_counts):
        latest = ad_reports.get_latest_impressions(staged, coverage)
        existing = table.read(days) if table.exists() else latest.limit(0)
        table.replace(
            latest.unionByName(existing.join(coverage, join_keys, "left_anti")), days
        )
        deleted, loaded = (
            count_rows_by_value(df, "platform")
            for df in (existing.join(coverage, join_keys, "left_semi"), latest)
        )
    return {
        **rejected_counts,
        "deleted": with_total(deleted),
        "loaded": with_total(loaded),
    }


def backfill_ad_reports(
    inputs: Inputs,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    mode: str = "replace",
) -> Report:
    """Backfill a date range of `ad_impressions` from refetched reports, replacing or appending to existing rows."""
    days = inclusive_date_range(first_day, last_day)
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {LOAD_MODES}")
    table = warehouse["ad_impressions"]
    in_range = F.col("impression_date").between(first_day, last_day)
    rows_before = table.read(days).count() if table.exists() else 0
    with _stage_ads(inputs.feed("ads_backfill"), in_range) as (staged, rejected_counts):
        impressions = staged.select(*ad_reports.IMPRESSION_COLUMNS)
        rows_inserted = (
            table.replace(impressions, days)
            if mode == "replace"
            else table.append(impressions)
        )
    return {
        **rejected_counts,
        "rows_before": rows_before,
        "rows_deleted": rows_before if mode == "replace" else 0,
        "rows_inserted": rows_inserted,
        "rows_after": table.read(days).count(),
    }


def import_calendar(
    inputs: Inputs,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    run_time: datetime,
    export: str = "calendar_csv",
) -> Report:
    """Overwrite `liveops_calendar` with the exported entries that overlap a date range."""
    if export not in CALENDAR_PARSERS:
        raise ValueError(
            f"unknown export {export!r}; choose from {sorted(CALENDAR_PARSERS)}"
        )
    if first_day > last_day:
        raise ValueError(f"not a date range: {first_day} to {last_day}")
    quality_metrics = Observation()
    entries = CALENDAR_PARSERS[export](inputs.workspace(export)).observe(
        quality_metrics,
        F.count_if(~F.col("is_readable")).alias("unreadable"),
        F.count_if(F.col("is_readable") & F.isnull("date_start")).alias("undated"),
    )
    filtered = entries.where(
        F.col("is_readable") & calendar.overlaps_date_range(first_day, last_day)
    ).drop("is_readable")
    row_count = warehouse["liveops_calendar"].replace(
        filtered.withColumn("imported_at", timestamp_literal(run_time))
    )
    return {**quality_metrics.get, "imported": row_count}


def _stage_ads(
    lines: DataFrame, predicate: Column
) -> AbstractContextManager[tuple[DataFrame, Report]]:
    return stage(
        ad_reports.parse_ad_lines(lines),
        predicate,
        rejected_records=F.isnull("impression_date"),
    )
