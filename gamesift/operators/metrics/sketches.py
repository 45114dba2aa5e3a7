"""Approximate distinct user counts for any date range, using one HyperLogLog sketch per day and platform.

Distinct counts are not additive across days, but sketches can be merged. Querying a range therefore reads a few
kilobytes per day, regardless of the number of events and users.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.numbers import total
from gamesift.operators.events import has_user
from gamesift.operators.frames import broadcast_if_small
from gamesift.operators.metrics.engagement import PLATFORMS

OTHER, ALL = "Other", "All"
# Log2 of the register count. Each sketch takes about 4 kB and has a standard error of 1.2%.
REGISTER_BITS = 13
MAX_BROADCAST_SKETCHES = 10_000


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the `event_count` and `users` sketch for identified users, by `event_date` and `platform`."""
    platform = (
        F.when(F.col("mp_os").isin(*PLATFORMS), F.col("mp_os"))
        .otherwise(OTHER)
        .alias("platform")
    )
    # Hash the ID first, because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("distinct_id"), REGISTER_BITS).alias("users")
    return (
        events.where(has_user())
        .groupBy("event_date", platform)
        .agg(F.count("*").alias("event_count"), sketch)
    )


def estimate_users_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimate users for each distinct range from `first_day` to `last_day`, per `platform` and overall.

    `event_count` is exact and `approx_users` is an estimate. Both are 0 for a range without events.
    """
    platforms = F.lit([*PLATFORMS, OTHER])
    included_platforms = F.when(F.col("platform") == ALL, platforms).otherwise(
        F.array("platform")
    )
    exploded_ranges = (
        ranges.distinct()
        .repartition(
            ranges.sparkSession.sparkContext.defaultParallelism, *ranges.columns
        )
        .withColumn("platform", F.explode(F.array_append(platforms, ALL)))
        .withColumn("part", F.explode(included_platforms))
        .withColumn("event_date", F.explode(F.sequence("first_day", "last_day")))
    )
    sketch_lookup = broadcast_if_small(
        sketches.withColumnRenamed("platform", "part"), MAX_BROADCAST_SKETCHES
    )
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")
    grouped = exploded_ranges.join(
        sketch_lookup, ["event_date", "part"], "left"
    ).groupBy(*ranges.columns, "platform")
    return grouped.agg(total("event_count").alias("event_count"), approx_users)


def build_trailing_ranges(
    spark: SparkSession, start: date, end: date, lookbacks: Sequence[int]
) -> DataFrame:
    """Build one trailing range per lookback, ending on each `as_of` date from `start` to `end` inclusive."""
    as_of = F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of")
    dates = spark.range((end - start).days + 1).select(
        as_of, F.explode(F.lit(list(lookbacks))).alias("lookback_days")
    )
    return dates.withColumns(
        {"first_day": F.date_sub("as_of", "lookback_days"), "last_day": F.col("as_of")}
    )
