"""Exact medians of groups that are too large for one task.

Spark's `median` keeps all of a group's distinct values in one task's memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.numbers import floor_div
from gamesift.sources.scratch import materialize

VALUES_PER_TASK = 500_000
RANGES_PER_PASS = 32


def compute_weighted_medians(
    counts: DataFrame, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute the exact weighted `median` per `key` from rows of `value` and `weight`.

    Intended for low-cardinality keys, such as column names. While a key has too many values to sort in one task,
    they are bucketed by approximate quantiles, and those outside the range containing the median are collapsed
    into one sentinel value on each side. Each pass preserves the median and cuts the key's row count about 30x.
    """
    while True:
        key_sizes = counts.groupBy("key").count()
        large_keys = [
            row.key
            for row in key_sizes.where(
                F.col("count") > max(values_per_task, RANGES_PER_PASS)
            ).collect()
        ]
        if not large_keys:
            break
        is_large = F.col("key").isin(large_keys)
        counts = counts.where(~is_large).unionByName(
            materialize(_narrow_median_candidates(counts.where(is_large)), "median")
        )
    low, high = F.min("value"), F.max("value")
    return (
        _select_median_rows(counts)
        .groupBy("key")
        .agg((low / 2 + high / 2).alias("median"))
    )


def _narrow_median_candidates(counts: DataFrame) -> DataFrame:
    """Collapse values outside each key's median range to -inf or inf. The broadcast tables have one row per key."""
    value = F.col("value")
    quantiles = [i / RANGES_PER_PASS for i in range(1, RANGES_PER_PASS)]
    boundaries = counts.groupBy("key").agg(
        F.percentile_approx(value, quantiles, 1000).alias("borders")
    )
    ranges = (
        counts.join(F.broadcast(boundaries), "key")
        .groupBy(
            "key",
            F.array_position(F.sort_array(F.array_append("borders", value)), value),
        )
        .agg(
            F.min(value).alias("value"),
            F.max(value).alias("highest"),
            F.sum("weight").alias("weight"),
        )
    )
    median_bounds = (
        _select_median_rows(ranges)
        .groupBy("key")
        .agg(F.min(value).alias("low"), F.max("highest").alias("high"))
    )
    collapsed_value = (
        F.when(value < F.col("low"), float("-inf"))
        .when(value > F.col("high"), float("inf"))
        .otherwise(value)
    )
    collapsed_counts = counts.join(F.broadcast(median_bounds), "key").withColumn(
        "value", collapsed_value
    )
    return collapsed_counts.groupBy("key", "value").agg(F.sum("weight").alias("weight"))


def _select_median_rows(counts: DataFrame) -> DataFrame:
    """Return the one or two rows per key that cover the median positions by cumulative weight."""
    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = counts.withColumns(
        {
            "upto": F.sum("weight").over(running_window),
            "total": F.sum("weight").over(key_window),
        }
    )

    def covers_position(position: Column) -> Column:
        return position.between(F.col("upto") - F.col("weight") + 1, F.col("upto"))

    return cumulative.where(
        covers_position(floor_div(F.col("total") + 1, 2))
        | covers_position(floor_div(F.col("total"), 2) + 1)
    )
