"""Streaming detection of temporary users."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.times import interval_literal
from gamesift.operators.events import event_millis, event_time
from gamesift.operators.sequences import time_slice
from gamesift.operators.temporal import explode_overlapping_slices
from gamesift.operators.temporary_users import RESTORE_LIMIT, is_fresh_start, is_restore
from gamesift.streaming.clock import declare_event_time, with_tick_watermark

MAX_DELAY = timedelta(hours=48)


def find_restored_starts(
    events: DataFrame,
    ticks: DataFrame,
    max_gap: timedelta = RESTORE_LIMIT,
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Return privacy screen events followed by a restore on the same device within `max_gap`.

    Each is emitted once, as soon as both events have arrived. The join key includes a time bucket, which spreads a
    high-volume device's state across partitions and limits comparisons to rows that are close in time. Rows are
    evicted from state once no matching row could still arrive on time.
    """
    timestamped = events.withColumns({"time": event_time(), "time_ms": event_millis()})
    on_time = timestamped.where(
        F.col("loaded_at").between(
            F.col("time"), F.col("time") + interval_literal(max_delay)
        )
    )
    starts = on_time.where(is_fresh_start()).select(
        "event_id",
        "distinct_id",
        "device_id",
        F.col("time").alias("privacy_time"),
        time_slice(max_gap).alias("slice"),
    )
    starts = with_tick_watermark(
        starts, "privacy_time", ticks, max_delay
    ).dropDuplicates(["event_id", "privacy_time"])
    restores = on_time.where(is_restore()).select(
        "device_id", "time", explode_overlapping_slices(max_gap, timedelta(0), max_gap)
    )
    restores = declare_event_time(
        restores.toDF("restored_device", "restore_time", "restore_slice"),
        "restore_time",
    )
    join_condition = (
        (F.col("device_id") == F.col("restored_device"))
        & (F.col("slice") == F.col("restore_slice"))
        & F.col("restore_time").between(
            F.col("privacy_time"), F.col("privacy_time") + interval_literal(max_gap)
        )
    )
    return starts.join(restores.dropDuplicates(), join_condition, "left_semi").drop(
        "slice"
    )
