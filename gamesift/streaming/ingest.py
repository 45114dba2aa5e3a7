"""Streaming ingestion of the event export.

Events are deduplicated by keeping their first delivery. Spark reads files in modification-time order, so a backlog
copied in any other order may yield a later delivery first. Out-of-order deliveries are therefore detected before the
stream starts, so that the later duplicate can be dropped in favor of the earlier one.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.times import interval_literal
from gamesift.operators.frames import broadcast_if_small, create_literal_df
from gamesift.sources.event_export import (
    append_new_events,
    mark_watched,
    parse_event_lines,
)
from gamesift.sources.scratch import Workspace, stage
from gamesift.sources.warehouse import Warehouse

MAX_DELAY = timedelta(minutes=15)
LOG_SCHEMA = "batch_id bigint, invalid_lines bigint, late_lines bigint"


def load_batch(
    lines: DataFrame,
    batch_id: int,
    watched: DataFrame,
    warehouse: Warehouse,
    max_delay: timedelta = MAX_DELAY,
    overtaken: DataFrame | None = None,
) -> None:
    """Append a micro-batch's new, on-time events to `collected_events` and record skipped line counts in `ingest_log`.

    Deduplicating against the table keeps the stream stateless, however long it runs, and makes replaying a batch
    after a restart idempotent. `dropDuplicates` would keep an arbitrary line of a batch rather than the first.
    If `overtaken` (from `find_out_of_order_deliveries`) has an earlier line for an event, that line's batch loads it.
    """
    is_valid = F.col("is_valid")
    is_on_time = _is_on_time(max_delay)
    skip_conditions = {"invalid_lines": ~is_valid, "late_lines": is_valid & ~is_on_time}
    parsed = mark_watched(parse_event_lines(lines), watched)
    with stage(parsed, F.col("is_wanted") & is_on_time, **skip_conditions) as (
        staged,
        skip_counts,
    ):
        if overtaken is not None:
            has_earlier_delivery = (F.col("event_id") == F.col("overtaken_id")) & (
                F.col("turn") < _fetch_order_key("inserted_at")
            )
            staged = staged.join(overtaken, has_earlier_delivery, "left_anti")
        append_new_events(
            warehouse["collected_events"], warehouse["collected_event_ids"], staged
        )
    log_entry = (batch_id, skip_counts["invalid_lines"], skip_counts["late_lines"])
    warehouse["ingest_log"].append_new(
        create_literal_df(warehouse.spark, [log_entry], LOG_SCHEMA), ["batch_id"]
    )


def find_out_of_order_deliveries(
    backlog: DataFrame,
    watched: DataFrame,
    workspace: Workspace,
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame | None:
    """Return the earliest fetch order key (`turn`) per event (`overtaken_id`) among potentially out-of-order lines.

    These are the lines that may be read after a line that was fetched later, and only they are parsed.
    If the files are already in fetch order, return None without reading the raw text.
    """
    lines = backlog.withColumns(
        {"file": F.col("_metadata.file_path"), "turn": _fetch_order_key("fetched_at")}
    )
    files = workspace.keep(_find_out_of_order_files(lines), "files")
    if files.isEmpty():
        return None
    out_of_order = lines.join(broadcast_if_small(files), "file").where(
        F.col("turn") < F.col("reached")
    )
    eligible = mark_watched(parse_event_lines(out_of_order), watched).where(
        F.col("is_wanted") & _is_on_time(max_delay)
    )
    first_deliveries = eligible.groupBy(F.col("event_id").alias("overtaken_id")).agg(
        F.min(_fetch_order_key("inserted_at")).alias("turn")
    )
    return broadcast_if_small(workspace.keep(first_deliveries, "deliveries"))


def _find_out_of_order_files(lines: DataFrame) -> DataFrame:
    """Return each `file` with a line preceding `reached`, the highest fetch order key that may be read before the file.

    Files with the same modification time may be read in any order. The unpartitioned window runs in a single task,
    but over only one row per file.
    """
    file_stats = lines.groupBy("file", "file_time").agg(
        F.min("turn").alias("earliest"), F.max("turn").alias("latest")
    )
    read_order = Window.orderBy("file_time", F.desc("latest"))
    preceding_max = F.max("latest").over(
        read_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_tied_max = F.when(
        F.lead("file_time").over(read_order) == F.col("file_time"),
        F.lead("latest").over(read_order),
    )
    file_stats = file_stats.withColumn(
        "reached", F.greatest(preceding_max, next_tied_max)
    )
    return file_stats.where(F.col("earliest") < F.col("reached")).select(
        "file", "reached"
    )


def _fetch_order_key(fetch_time_col: str) -> Column:
    """Return a sort key that orders lines by fetch time, then by line ID."""
    return F.struct(F.col(fetch_time_col).alias("fetched_at"), "line_id")


def _is_on_time(max_delay: timedelta) -> Column:
    return F.col("event_timestamp").between(
        F.col("inserted_at") - interval_literal(max_delay), F.col("inserted_at")
    )
