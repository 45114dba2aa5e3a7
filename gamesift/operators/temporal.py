"""Temporal joins that avoid a per-key cross product.

A range join compares every left row of a key with every right row, which is quadratic for a hot key such as a busy
player or device. These joins add a time slice to the join key and use aggregates or running windows instead. Only one
right row per key and timestamp can match, so the right side is deduplicated before the shuffle. Both sides store their
event time in `time_ms`. Null keys never match.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import build_struct
from gamesift.functions.numbers import floor_div
from gamesift.functions.times import to_millis
from gamesift.operators.frames import union_all
from gamesift.operators.ranking import first_per_key, latest_per_key
from gamesift.operators.sequences import (
    DEFAULT_SLICE_WIDTH,
    MAX_SLICE_ROWS,
    time_slice,
    with_balanced_slices,
)


def explode_overlapping_slices(
    before: timedelta, after: timedelta, width: timedelta
) -> Column:
    """Generate one row for each slice that overlaps the interval [`time_ms - before`, `time_ms + after`]."""
    first_slice = floor_div(F.col("time_ms") - to_millis(before), to_millis(width))
    last_slice = floor_div(F.col("time_ms") + to_millis(after), to_millis(width))
    return F.explode(F.sequence(first_slice, last_slice))


def slice_width_for_overlap(overlap: timedelta) -> timedelta:
    """Return a slice width at which `explode_overlapping_slices` replicates at most a quarter of the rows."""
    return max(DEFAULT_SLICE_WIDTH, 4 * overlap)


def filter_followed_within(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_delay: timedelta
) -> DataFrame:
    """Return the left rows that are followed by a right row within 0 to `max_delay`, inclusive.

    Slices are `max_delay` wide, so only the last right row of the same slice and the first right row of the next
    slice need to be checked.
    """
    width = max(max_delay, timedelta(milliseconds=1))
    event_time = F.col("time_ms")
    slice_index = time_slice(width)
    slice_assignments = F.array(
        build_struct(_slice=slice_index, _here=event_time, _next=None),
        build_struct(_slice=slice_index - 1, _here=None, _next=event_time),
    )
    right_bounds = (
        right.select(*keys, F.inline(slice_assignments))
        .groupBy(*keys, "_slice")
        .agg(F.max("_here").alias("_last_here"), F.min("_next").alias("_first_next"))
    )
    return (
        left.withColumn("_slice", slice_index)
        .join(right_bounds, [*keys, "_slice"])
        .where(
            (F.col("_last_here") >= event_time)
            | (F.col("_first_next") <= event_time + to_millis(max_delay))
        )
        .select(*left.columns)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    output_column: str,
    lookback: timedelta | None = None,
    width: timedelta = DEFAULT_SLICE_WIDTH,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Add the latest right row strictly before each left row as the struct `output_column`, or null if there is none.

    Both sides are unioned and sorted by time within each slice. The latest right row from earlier slices is carried
    forward into every slice with left rows, so a match can be arbitrarily old unless `lookback` limits it.
    """
    sort_columns = ["time_ms", *tie_breakers]
    payload_columns = [
        column for column in right.columns if column not in (*keys, *sort_columns)
    ]
    deduplicated_right = latest_per_key(
        right.dropna(subset=list(keys)), [*keys, "time_ms"], sort_columns
    ).select(
        *keys, "time_ms", F.struct(*sort_columns, *payload_columns).alias(output_column)
    )
    combined_df = with_balanced_slices(
        union_all([left.withColumn("_is_left", F.lit(True)), deduplicated_right]),
        keys,
        width,
        max_slice_rows,
    )

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        combined_df.groupBy(*keys, "_slice")
        .agg(
            F.max(output_column).alias(output_column),
            F.bool_or("_is_left").alias("_has_left"),
        )
        .withColumn(
            output_column,
            F.last(output_column, ignorenulls=True).over(prior_slices_window),
        )
        .where(F.col("_has_left") & F.col(output_column).isNotNull())
        .select(
            *keys,
            "_slice",
            output_column,
            F.col(output_column)["time_ms"].alias("time_ms"),
        )
    )
    # Sort left rows first, so they do not match right rows with the same timestamp.
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        "time_ms", F.desc("_is_left")
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    match = F.col(output_column)
    if lookback is not None:
        match = F.when(
            F.col("time_ms") - match["time_ms"] <= to_millis(lookback), match
        )
    return (
        union_all([combined_df, carry_forward_df])
        .withColumn(
            output_column, F.last(output_column, ignorenulls=True).over(running_window)
        )
        .where("_is_left")
        .select(*left.columns, match.alias(output_column))
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    output_column: str,
    tolerance: timedelta,
    width: timedelta | None = None,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Add the right row nearest in time to each left row as the struct `output_column`, or null beyond `tolerance`.

    Ties go to the earlier right row, then to the lowest `tie_breakers`. Skewed slices are split at their time
    quantiles. The right rows just outside each slice with left rows are copied into it, so both neighbors of a left row
    are available within its slice. Right rows far from any left row are pruned first, which reads `left` twice.
    """
    width = width or slice_width_for_overlap(2 * tolerance)
    sort_columns = ["time_ms", *tie_breakers]
    payload_columns = [
        column for column in right.columns if column not in (*keys, *sort_columns)
    ]
    sliced_right = right.withColumn(
        "_slice", explode_overlapping_slices(tolerance, tolerance, width)
    )
    candidates = sliced_right.join(
        left.select(*keys, time_slice(width).alias("_slice")).distinct(),
        [*keys, "_slice"],
        "left_semi",
    )
    deduplicated_right = first_per_key(
        candidates.drop("_slice"), [*keys, "time_ms"], sort_columns
    ).select(
        *keys, "time_ms", F.struct(*sort_columns, *payload_columns).alias("_right")
    )
    combined_df = with_balanced_slices(
        union_all([left.withColumn("_is_left", F.lit(True)), deduplicated_right]),
        keys,
        width,
        max_slice_rows,
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("time_ms", "_is_left")
    neighbors = {
        "_before": F.last("_right", ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_after": F.expr("lead(_right) IGNORE NULLS").over(slice_window),
    }
    distances = {
        neighbor: F.abs(F.col(neighbor)["time_ms"] - F.col("time_ms"))
        for neighbor in neighbors
    }
    min_distance = F.least(*distances.values(), F.lit(to_millis(tolerance)))
    nearest_match = F.coalesce(
        *(
            F.when(distance == min_distance, F.col(neighbor))
            for neighbor, distance in distances.items()
        )
    )
    return (
        union_all([combined_df, _get_boundary_neighbors(combined_df, keys)])
        .withColumns(neighbors)
        .where("_is_left")
        .select(*left.columns, nearest_match.alias(output_column))
    )


def _get_boundary_neighbors(combined_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last `_right` before and the first after each slice with left rows, assigned to that slice."""
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_neighbors = F.array(
        *(
            F.expr(f"{offset_expr} IGNORE NULLS").over(key_window)
            for offset_expr in ("lag(_last)", "lead(_first)")
        )
    )
    return (
        combined_df.groupBy(*keys, "_slice")
        .agg(
            F.min("_right").alias("_first"),
            F.max("_right").alias("_last"),
            F.bool_or("_is_left").alias("_has_left"),
        )
        .withColumn("_outside", boundary_neighbors)
        .where("_has_left")
        .select(*keys, "_slice", F.explode(F.array_compact("_outside")).alias("_right"))
        .withColumn("time_ms", F.col("_right.time_ms"))
    )
