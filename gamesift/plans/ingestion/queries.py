"""Queries for the tables produced by the ingestion jobs."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.numbers import sum_money, null_to_zero
from gamesift.functions.times import add_months, floor_timestamp, within
from gamesift.operators.alerts.rules import prepare_count_rules
from gamesift.operators.events import event_time
from gamesift.operators.frames import union_all
from gamesift.plans.ingestion import jobs
from gamesift.plans.snapshot import (
    HISTORY_START,
    NOW,
    set_up_trial_run,
    cast_amounts_to_double,
)
from gamesift.sources import ad_reports
from gamesift.sources.event_export import (
    deduplicate_deliveries,
    mark_watched,
    parse_event_lines,
)
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import materialize
from gamesift.sources.warehouse import Warehouse


def calendar_range(today: date) -> tuple[date, date]:
    """Return the first day of the current month and the last day of the next month."""
    first_day = today.replace(day=1)
    return first_day, add_months(first_day, 2) - timedelta(days=1)


def collected_events(inputs: Inputs, now: datetime) -> DataFrame:
    """Return the same rows as `collect_event_export` without writing them to the warehouse."""
    parsed = parse_event_lines(inputs.feed("events")).where(
        within(F.col("event_timestamp"), HISTORY_START, now)
    )
    return deduplicate_deliveries(
        mark_watched(parsed, prepare_count_rules(inputs.read("alert_rules"))).where(
            "is_wanted"
        )
    )


def ad_impressions(inputs: Inputs) -> DataFrame:
    """Return the same rows as `collect_ad_revenue` without writing them to the warehouse."""
    lines = inputs.feed("ads")
    return ad_reports.get_latest_impressions(
        ad_reports.parse_ad_lines(lines), ad_reports.get_covered_dates(lines)
    )


def collect_event_export(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Load the full export and return the narrow table of deduplicated, monitored events."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.collect_events(inputs, warehouse, HISTORY_START, now)
    return warehouse["collected_events"].read().drop("event_date")


def event_export_catch_up(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Count total and added events by date and name after a two-week load that overlaps the previous one by a week."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    week = timedelta(days=7)
    table = warehouse["collected_events"]
    jobs.collect_events(inputs, warehouse, HISTORY_START, now, fetched_until=now - week)
    before = table.read().withColumn("sign", F.lit(-1))
    jobs.collect_events(
        inputs, warehouse, HISTORY_START, now, fetched_since=now - 2 * week
    )
    agg_exprs = F.count_if(F.col("sign") > 0).alias("event_count"), F.sum("sign").alias(
        "added_count"
    )
    return (
        before.union(table.read().withColumn("sign", F.lit(1)))
        .groupBy("event_date", "event_name")
        .agg(*agg_exprs)
    )


def event_store_run(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    later_run: date = date(2026, 3, 1)
) -> DataFrame:
    """Summarize the log by date and name after runs yesterday, today and on `later_run`, counting rows added today."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    day = timedelta(days=1)
    keys = ["event_date", "mp_event_name"]
    event_log = warehouse["event_log"]
    jobs.store_events(
        inputs,
        warehouse,
        now.date() - day,
        loaded_before=floor_timestamp(now, day) - day,
    )
    counts_before = materialize(
        event_log.read().groupBy(*keys).count(), "stored-before"
    )
    for run_date in (now.date(), later_run):
        jobs.store_events(inputs, warehouse, run_date)
    rows_per_event = (
        event_log.read()
        .groupBy(*keys, "distinct_id", "event_id", event_time().alias("time"))
        .count()
    )
    summary = rows_per_event.groupBy(*keys).agg(
        F.sum("count").alias("event_count"),
        F.count("*").alias("distinct_events"),
        F.count_distinct("distinct_id").alias("users"),
        F.min("time").alias("first_event_time"),
        F.max("time").alias("last_event_time"),
    )
    added_count = (F.col("event_count") - null_to_zero("count")).alias("added_count")
    return summary.join(counts_before, keys, "left").select(
        *keys, "event_count", added_count, *summary.columns[3:]
    )


def collect_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily ad reports and return the impression table, with later reports superseding earlier ones."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.collect_ad_reports(inputs, warehouse)
    return warehouse["ad_impressions"].read()


def backfill_ad_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 12, 10),
    last_day: date = date(2025, 12, 24)
) -> DataFrame:
    """Summarize how backfilling an outage changes the impression table, by load mode, platform and date."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.collect_ad_reports(inputs, warehouse)
    before = warehouse["ad_impressions"].read()
    exploded_modes = F.explode(F.lit(list(jobs.LOAD_MODES)))
    snapshots = [
        before.withColumns({"load_mode": exploded_modes, "state": F.lit("before")})
    ]
    for mode, target_warehouse in zip(
        jobs.LOAD_MODES, (warehouse, Warehouse.temporary(spark)), strict=True
    ):
        table = target_warehouse["ad_impressions"]
        table.create_if_absent(before)
        jobs.backfill_ad_reports(inputs, target_warehouse, first_day, last_day, mode)
        snapshots.append(
            table.read().withColumns(
                {"load_mode": F.lit(mode), "state": F.lit("after")}
            )
        )

    is_before, is_after = (F.col("state") == state for state in ("before", "after"))
    is_replaced = (F.col("load_mode") == "replace") & F.col("impression_date").between(
        first_day, last_day
    )
    return cast_amounts_to_double(
        union_all(snapshots)
        .groupBy("load_mode", "platform", "impression_date")
        .agg(
            F.count_if(is_before).alias("rows_before"),
            F.count_if(is_before & is_replaced).alias("rows_deleted"),
            (F.count_if(is_after) - F.count_if(is_before & ~is_replaced)).alias(
                "rows_inserted"
            ),
            F.count_if(is_after).alias("rows_after"),
            sum_money(F.when(is_after, F.col("revenue"))).alias("revenue_after"),
        )
    )


def import_calendar_csv(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the calendar for the current and next month, imported from the CSV export."""
    return _run_calendar_import(spark, data_dir, "calendar_csv", now)


def import_calendar_pages(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the calendar for the current and next month, imported from the JSON pages."""
    return _run_calendar_import(spark, data_dir, "calendar_page", now)


def _run_calendar_import(
    spark: SparkSession, data_dir: str, export: str, now: datetime
) -> DataFrame:
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.import_calendar(inputs, warehouse, *calendar_range(now.date()), now, export)
    return warehouse["liveops_calendar"].read().drop("imported_at")
