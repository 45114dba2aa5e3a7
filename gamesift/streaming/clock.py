"""Watermarks driven by arrival times (ticks), which never advance past an unread row.

Spark normally derives the watermark from the maximum event time seen. When a backlog spans several micro-batches, this
drops rows from out-of-order files. Here only ticks advance the watermark; data rows do not. Each row emits a tick with
its arrival time, capped by a watermark hold: the earliest arrival time in any unprocessed file. Files read in arrival
order therefore evict state incrementally, while any other order gives the same result but retains more state.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.times import to_duration_string
from gamesift.operators.frames import broadcast_if_small

END_OF_STREAM = datetime(9999, 1, 1, tzinfo=UTC)
UNBOUNDED_DELAY = timedelta(days=4_000_000)
# Queries must start with these settings so that the global watermark follows the ticks.
WATERMARK_SETTINGS = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
MAX_BROADCAST_FILES = 2_000_000


def with_tick_watermark(
    df: DataFrame, time_col: str, ticks: DataFrame, delay: timedelta
) -> DataFrame:
    """Add a tick-driven watermark to a stream whose rows arrive at most `delay` after `time_col`.

    Tick rows are filtered out after they update the watermark. Their placeholder columns are derived from the
    timestamp, since the optimizer would push a filter on any other value down below the watermark node.
    """
    tick = F.col(time_col)
    watermarked_ticks = (
        ticks.toDF(time_col)
        .dropna()
        .withWatermark(time_col, to_duration_string(delay + timedelta(seconds=1)))
    )
    placeholders = (
        tick if field.name == time_col else F.unix_seconds(tick).cast(field.dataType)
        for field in df.schema
    )
    return declare_event_time(df, time_col).union(
        watermarked_ticks.where(F.hour(tick) < 0).select(*placeholders)
    )


def declare_event_time(df: DataFrame, time_col: str) -> DataFrame:
    """Declare the event-time column when `with_tick_watermark` drives the watermark in another branch of the query."""
    return df.withWatermark(time_col, to_duration_string(UNBOUNDED_DELAY))


def holds(backlog: DataFrame, arrival_col: str) -> DataFrame:
    """Compute the watermark hold for each `file_time`, which determines the read order.

    `hold` is the earliest arrival in files with that `file_time` or a later one, and `latest` is the latest arrival
    for that `file_time`. The unpartitioned window runs in a single task, but over at most one row per file.
    """
    file_stats = backlog.groupBy("file_time").agg(
        F.min(arrival_col).alias("hold"), F.max(arrival_col).alias("latest")
    )
    return file_stats.withColumn(
        "hold", F.min("hold").over(Window.orderBy(F.desc("file_time")))
    )


def build_ticks_with_holds(
    stream: DataFrame, arrival_col: str, backlog_holds: DataFrame
) -> DataFrame:
    """Return one tick per row: its file's watermark hold, or its arrival time if the file came after the backlog."""
    joined = stream.join(
        broadcast_if_small(backlog_holds, MAX_BROADCAST_FILES), "file_time", "left"
    )
    return joined.select(F.coalesce("hold", arrival_col))
