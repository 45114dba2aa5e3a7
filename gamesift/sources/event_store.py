"""Sync tables partitioned by `event_date` with the append-only raw event log, where rows can arrive for any date."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import exact_column, is_true
from gamesift.functions.numbers import null_to_zero
from gamesift.functions.times import (
    inclusive_date_range,
    timestamp_literal,
    is_in_dates,
)
from gamesift.operators.filters import Selection
from gamesift.operators.frames import create_literal_df
from gamesift.sources.tables import Table


@contextmanager
def grown_dates(
    events: DataFrame, intake: Table, loaded_before: datetime | None = None
) -> Iterator[tuple[list[date], DataFrame]]:
    """Yield the dates with new events and all events on those dates, then mark them as processed on success.

    `intake` stores the last processed row count per date. Unlike a load-time watermark, counts also detect the rest
    of a load that was only partially visible to the previous run. For a date-partitioned log, counts come from the
    Parquet footers, and only files with rows loaded at or after the cutoff are scanned to subtract those rows.
    """
    count_deltas_df = events.select("event_date", F.lit(1).alias("rows"))
    if loaded_before:
        is_past_cutoff = F.col("loaded_at") >= timestamp_literal(loaded_before)
        count_deltas_df = count_deltas_df.union(
            events.where(is_past_cutoff).select("event_date", F.lit(-1))
        )
        events = events.where(~is_past_cutoff)
    # Safe to collect: at most one row per calendar day.
    previous_counts = dict(intake.read().collect()) if intake.exists() else {}
    updated_counts = {
        day: row_count
        for day, row_count in count_deltas_df.groupBy("event_date").sum().collect()
        if row_count > previous_counts.get(day, 0)
    }
    yield sorted(updated_counts), events.where(
        is_in_dates("event_date", updated_counts)
    )
    if updated_counts:
        intake.replace(
            create_literal_df(
                intake.spark,
                (previous_counts | updated_counts).items(),
                "event_date date, rows bigint",
            ).coalesce(1)
        )


def sync_event_partitions(
    event_log: Table, dates: Sequence[date], events: DataFrame
) -> int:
    """Sync the given date partitions with `events`, preserving duplicates, and return the number of rows added.

    Usually a partition is only missing rows loaded after its latest stored row, and those are appended. If the counts
    show that other rows are missing too, such as after a split load or an interrupted write, it is rewritten.
    """
    if not event_log.exists():
        return event_log.append(events)
    aggregations = F.count("*").alias("_stored"), F.max("loaded_at").alias(
        "_stored_until"
    )
    stored_stats_df = event_log.read(dates).groupBy("event_date").agg(*aggregations)
    joined_df = event_log.screen(events).join(
        F.broadcast(stored_stats_df), "event_date", "left"
    )
    is_newer = ~is_true(F.col("loaded_at") <= F.col("_stored_until"))
    partition_counts = (
        joined_df.groupBy("event_date")
        .agg(F.count("*") - null_to_zero(F.max("_stored")), F.count_if(is_newer))
        .collect()
    )
    if dates_to_rewrite := [
        day
        for day, added_count, newer_count in partition_counts
        if added_count != newer_count
    ]:
        event_log.replace(
            events.where(is_in_dates("event_date", dates_to_rewrite)), dates_to_rewrite
        )
    if dates_to_append := [
        day
        for day, added_count, newer_count in partition_counts
        if added_count == newer_count > 0
    ]:
        new_events_df = joined_df.where(
            is_newer & is_in_dates("event_date", dates_to_append)
        )
        event_log.append(new_events_df.select(*map(exact_column, events.columns)))
    return sum(added_count for _, added_count, _ in partition_counts)


def expire_partitions(event_log: Table, retention_cutoff: date) -> int:
    """Drop partitions dated before `retention_cutoff` and return the number of rows removed."""
    expired_dates = [
        day for day in event_log.partitions() if day < retention_cutoff.isoformat()
    ]
    if not expired_dates:
        return 0
    row_count = event_log.read(expired_dates).count()
    event_log.replace(event_log.read([]), expired_dates)
    event_log.purge()
    return row_count


def look_up(
    table: Table,
    first_day: date,
    last_day: date,
    event_names: Sequence[str] = (),
    users: Sequence[str] = (),
) -> DataFrame:
    """Return the rows in a date range, filtered by event name and user. An empty list disables that filter.

    Only partitions in the range are listed, and a clustered table also skips pages that cannot contain a match.
    """
    filters = Selection(values={"mp_event_name": event_names, "distinct_id": users})
    return filters.apply(
        table.read(inclusive_date_range(first_day, last_day)), "event_date"
    )
