"""Skew-resistant window operations on per-player sequences that are too large for one task.

A window partitioned by player sends all of a device farm's events to a single task, and adaptive query execution
cannot split it. These operators partition each sequence into time slices, process the slices in parallel and
then combine them using a few boundary or summary rows from each. For any key, a window partition holds at most one
slice, or a few rows per slice. Slices have a fixed width, and `with_balanced_slices` splits skewed slices further at
their time quantiles. Event time is read from the `time_ms` column, in epoch milliseconds.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.numbers import floor_div, null_to_zero
from gamesift.functions.times import to_millis
from gamesift.operators.frames import broadcast_if_small, join_null_safe
from gamesift.sources.scratch import materialize

DEFAULT_SLICE_WIDTH = timedelta(minutes=10)
MAX_SLICE_ROWS = 20_000
MAX_SUBSLICES = 256
MAX_BROADCAST_SKEWED_SLICES = 10_000


def time_slice(width: timedelta) -> Column:
    """Return the index of the slice that contains a row's `time_ms`."""
    return floor_div(F.col("time_ms"), to_millis(width))


def repartition_by_slice(
    rows: DataFrame, keys: Sequence[str], slice_expr: Column
) -> DataFrame:
    """Add `_slice` and repartition by the keys and slice. Otherwise Spark would reuse a partitioning by the keys only."""
    return rows.withColumn("_slice", slice_expr).repartition(*keys, "_slice")


def with_balanced_slices(
    rows: DataFrame,
    keys: Sequence[str],
    width: timedelta,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Materialize the rows and add `_slice`, the start time of each row's slice.

    A key's slice with more than `max_slice_rows` rows is split at its time quantiles into up to `MAX_SUBSLICES`
    subslices. Only rows with the same `time_ms` are guaranteed to stay in the same slice.
    """
    event_time = F.col("time_ms")
    slice_keys = [*keys, "_slice"]
    sliced_df = materialize(rows, "sequences").withColumn(
        "_slice", time_slice(width) * to_millis(width)
    )
    skewed_slices = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > max_slice_rows)
    )
    largest_slice_rows = skewed_slices.agg(F.max("_rows")).first()[0]
    if not largest_slice_rows:
        return sliced_df
    num_subslices = min(math.ceil(largest_slice_rows / max_slice_rows), MAX_SUBSLICES)
    quantiles = F.percentile_approx(
        event_time,
        [i / num_subslices for i in range(1, num_subslices)],
        20 * num_subslices,
    )
    skewed_rows = join_null_safe(
        sliced_df,
        broadcast_if_small(materialize(skewed_slices, "bursts")),
        slice_keys,
        "left_semi",
    )
    # Approximate quantiles depend on row order, so materialize them before assigning rows to subslices.
    boundaries = materialize(
        skewed_rows.groupBy(*slice_keys).agg(quantiles.alias("_borders")), "borders"
    )
    subslice_start = F.array_max(
        F.filter("_borders", lambda boundary: boundary <= event_time)
    )
    joined_df = join_null_safe(
        sliced_df,
        broadcast_if_small(boundaries, MAX_BROADCAST_SKEWED_SLICES),
        slice_keys,
        "left",
    )
    return joined_df.withColumn("_slice", F.coalesce(subslice_start, "_slice")).drop(
        "_borders"
    )


def filter_by_neighbors(
    rows: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    fields: Sequence[str],
    offsets: Mapping[str, int],
    condition: Column,
    width: timedelta = DEFAULT_SLICE_WIDTH,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Filter rows by a condition that can reference their neighbors in time order.

    Each name in `offsets` becomes a struct column, available to the condition and included in the result. It holds
    the `fields` of the row at that offset (-1 is the previous row), or null beyond the ends of the key's sequence.
    """
    neighbor_struct = F.struct(*fields)
    max_offset = max(abs(offset) for offset in offsets.values())
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("time_ms", *tie_breakers)
    position = F.row_number().over(slice_window)
    sliced_df = with_balanced_slices(rows, keys, width, max_slice_rows).withColumns(
        {
            "_position": position,
            "_at_edge": (position <= max_offset)
            | F.lead("_slice", max_offset).over(slice_window).isNull(),
            **{
                name: _lead_or_lag(neighbor_struct, offset).over(slice_window)
                for name, offset in offsets.items()
            },
        }
    )
    # A neighbor in another slice is a boundary row, as is every row in between. A window over a key's boundary
    # rows therefore fills in the missing neighbors, while interior rows stay partitioned by slice.
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(
        "_slice", "_position"
    )
    resolved_neighbors = {
        name: F.coalesce(
            name, _lead_or_lag(neighbor_struct, offset).over(boundary_window)
        )
        for name, offset in offsets.items()
    }
    return (
        sliced_df.where(F.col("_at_edge") | condition)
        .withColumn("_inner_slice", F.when(~F.col("_at_edge"), F.col("_slice")))
        .withColumns(resolved_neighbors)
        .where(condition)
        .drop("_slice", "_position", "_at_edge", "_inner_slice")
    )


def number_in_sequence(
    rows: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    value: str,
    width: timedelta = DEFAULT_SLICE_WIDTH,
) -> DataFrame:
    """Add the row number `position` and the lagged `value` as `previous`, per key in time order. Drops null keys."""
    sort_columns = ["time_ms", *tie_breakers]
    sliced_df = with_balanced_slices(rows, keys, width)
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    prior_slices_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_slice_state = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("_rows"),
            F.max_by(value, F.struct(*sort_columns)).alias("_last"),
        )
        .select(
            *keys,
            "_slice",
            null_to_zero(F.sum("_rows").over(prior_slices_window)).alias(
                "_rows_before"
            ),
            F.lag("_last").over(key_window).alias("_value_before"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*sort_columns)
    position = F.row_number().over(slice_window)
    previous_value = F.when(position == 1, F.col("_value_before")).otherwise(
        F.lag(value).over(slice_window)
    )
    return sliced_df.join(prior_slice_state, [*keys, "_slice"]).select(
        *rows.columns,
        (F.col("_rows_before") + position).alias("position"),
        previous_value.alias("previous"),
    )


def session_spans(
    rows: DataFrame, keys: Sequence[str], gap: timedelta, split_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows into spans (`first_ms`, `last_ms`, `row_count`) and assign each span a `session` number.

    A key starts a new session after inactivity longer than `gap`. Each span lies within one slice of width `gap`, so
    it cannot contain a session boundary and only the spans need sorting. `split_by` columns subdivide the spans without
    affecting sessionization.
    """
    spans = rows.groupBy(*keys, *split_by, time_slice(gap).alias("_slice")).agg(
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
        F.count("*").alias("row_count"),
    )
    key_window = Window.partitionBy(*keys).orderBy("first_ms")
    inactivity_ms = F.col("first_ms") - F.max("last_ms").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_after_pause", inactivity_ms > to_millis(gap))
        .withColumn("session", F.count_if("_after_pause").over(key_window))
        .drop("_slice", "_after_pause")
    )


def _lead_or_lag(value: Column, offset: int) -> Column:
    return F.lead(value, offset) if offset > 0 else F.lag(value, -offset)
