"""One bounded-size summary row per user, used to derive the player dimension, segments and acquisition cube.

Summaries can be updated incrementally without reading the user's history: for each restated day, the old row is
subtracted from the totals and the new row is added. First and last values need no retraction, because events are
append-only. They are stored with their date and that day's event count, so the newer version of a day takes precedence.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import is_true, alias_columns, build_struct
from gamesift.functions.numbers import null_to_zero, total
from gamesift.operators.cohorts import cube
from gamesift.operators.filters import filter_to_users, exclude_users
from gamesift.operators.frames import union_all
from gamesift.operators.liveops.segments import MEDIAN_DAYS, segment_spenders
from gamesift.operators.metrics.rollups import (
    LATEST_VALUE_COLUMNS,
    LIFETIME_TOTAL_COLUMNS,
    RETENTION_DAYS,
)

# Horizon assigned to ages (days since install) beyond the last cohort horizon.
OUT_OF_RANGE_SENTINEL = 1 << 30
REVENUE_COLUMNS = ("purchase_revenue", "ad_revenue")
TAKEN_OUT, PUT_IN = -1, 1


def build_player_summaries(player_days: DataFrame, players: DataFrame) -> DataFrame:
    """Build a summary for every user in a `player_days` rollup, including users missing from `players`."""
    return _merge_summaries(
        _build_day_summaries(player_days.withColumn("sign", F.lit(PUT_IN)), players)
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the pre- and post-refresh rollup rows, with their `sign`, for users whose daily event counts changed."""
    signed_rows = union_all(
        [
            before.withColumn("sign", F.lit(TAKEN_OUT)),
            after.withColumn("sign", F.lit(PUT_IN)),
        ]
    )
    event_delta = F.sum(F.col("sign") * F.col("event_count")).alias("gain")
    return filter_to_users(
        signed_rows,
        signed_rows.groupBy("distinct_id", "event_date")
        .agg(event_delta)
        .where(F.col("gain") != 0),
    )


def find_summaries_to_rebuild(
    summaries: DataFrame, restatements: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the summaries that must be rebuilt from the user's full history.

    A rebuild is needed when the install date changes, which shifts all ages, or when a day no longer has credit spend,
    so an older day must replace it in `recent_spend`.
    """
    spend_day_delta = F.sum(
        F.when(F.col("total_credits_spent") > 0, F.col("sign"))
    ).alias("gain")
    removed_spend_days = (
        restatements.groupBy("distinct_id", "event_date")
        .agg(spend_day_delta)
        .where(F.col("gain") < 0)
    )
    installs = players.select("distinct_id", F.col("install_date").alias("installed"))
    changed_installs = summaries.join(installs, "distinct_id", "left").where(
        ~F.col("install_date").eqNullSafe(F.col("installed"))
    )
    return filter_to_users(
        summaries,
        union_all(
            users.select("distinct_id")
            for users in (changed_installs, removed_spend_days)
        ),
    )


def apply_restatements(
    summaries: DataFrame,
    restatements: DataFrame,
    dates: Sequence[date],
    players: DataFrame,
) -> DataFrame:
    """Apply the `restated_days` rows for `dates` to the stored summaries, leaving other users unchanged."""
    restated_dates = F.split(F.lit(" ".join(map(str, dates))), " ").try_cast(
        "array<date>"
    )
    unaffected_spend = F.filter(
        "recent_spend",
        lambda day: ~is_true(F.array_contains(restated_dates, day["event_date"])),
    )
    affected = filter_to_users(summaries, restatements).withColumn(
        "recent_spend", unaffected_spend
    )
    return exclude_users(summaries, restatements).unionByName(
        _merge_summaries(
            affected.unionByName(_build_day_summaries(restatements, players))
        )
    )


def derive_player_lifetimes(summaries: DataFrame, players: DataFrame) -> DataFrame:
    """Derive the output of `compute_player_lifetimes` from summaries instead of the rollup."""
    retention_flags = {
        f"d{day}_retention": F.array_contains("active_ages", day).cast("int")
        for day in RETENTION_DAYS
    }
    lifetimes = summaries.select(
        "distinct_id",
        "active_days",
        *LIFETIME_TOTAL_COLUMNS,
        F.col("first_purchase.time").alias("first_purchase_time"),
        F.col("first_purchase.value").alias("first_purchase_value"),
        *(F.col(name)["value"].alias(name) for name in LATEST_VALUE_COLUMNS),
        *alias_columns(retention_flags),
    )
    return players.join(lifetimes, "distinct_id", "left").fillna(
        0, ["active_days", *LIFETIME_TOTAL_COLUMNS, *retention_flags]
    )


def derive_mission_segments(summaries: DataFrame, today: date) -> DataFrame:
    """Derive the output of `compute_mission_segments` from summaries instead of the rollup."""
    sorted_spend = F.sort_array("recent_spend.spent")
    day_count = F.size("recent_spend")
    median_low, median_high = (
        F.get(sorted_spend, F.shiftright(day_count - offset, 1)) for offset in (1, 0)
    )
    return segment_spenders(
        summaries.select(
            "distinct_id",
            (median_low / 2 + median_high / 2).alias("median_spend"),
            "spend_days",
            F.col("last_chapter.value").alias("last_chapter"),
            F.datediff(F.lit(today), "last_active").alias("idle_days"),
        )
    )


def cohort_cube(
    summaries: DataFrame, players: DataFrame, costs: DataFrame
) -> DataFrame:
    """Derive the output of `cube.cohort_cube` from summaries instead of the rollup."""
    horizon = F.col("horizon")
    first_paid = F.col("first_paid")
    active_horizons = F.concat(
        *map(F.map_keys, REVENUE_COLUMNS),
        "active_ages",
        F.array_compact(F.array(first_paid)),
    )
    horizon_metrics = summaries.withColumn(
        "horizon", F.explode(F.array_distinct(active_horizons))
    ).select(
        "distinct_id",
        "horizon",
        *(
            null_to_zero(F.try_element_at(name, horizon)).alias(name)
            for name in REVENUE_COLUMNS
        ),
        (horizon == first_paid).alias("pays_first"),
        F.array_contains("active_ages", horizon).alias("is_retained"),
        first_paid.isNotNull().alias("is_payer"),
    )
    install_metrics = horizon_metrics.join(cube.installs(players), "distinct_id")
    return cube.add_cohort_measures(
        cube.build_cohort_cells(players, costs), install_metrics
    )


def _build_day_summaries(signed_days: DataFrame, players: DataFrame) -> DataFrame:
    """Convert each signed player-day row into a single-day summary."""
    sign, event_date, age, horizon = (
        F.col(name) for name in ("sign", "event_date", "age", "horizon")
    )
    event_count = F.col("event_count")
    spent = F.col("total_credits_spent")
    has_paid = F.col("count_purchases") > 0

    def apply_sign(name: str) -> Column:
        return F.when(sign == PUT_IN, F.col(name)).otherwise(-F.col(name))

    def build_versioned_value(name: str) -> Column:
        return F.when(
            F.isnotnull(name),
            build_struct(event_date=event_date, events=event_count, value=F.col(name)),
        ).alias(name)

    def build_horizon_map(name: str) -> Column:
        return F.when(
            (age >= 0) & (F.col(name) != 0), F.create_map(horizon, apply_sign(name))
        ).alias(name)

    purchase_fields = {
        "time": F.col("first_purchase_time"),
        "value": F.col("first_purchase_value"),
    }
    return (
        signed_days.join(
            players.select("distinct_id", "install_date"), "distinct_id", "left"
        )
        .withColumn("age", F.datediff(event_date, "install_date"))
        .withColumn(
            "horizon",
            F.coalesce(cube.next_horizon(cube.HORIZONS), F.lit(OUT_OF_RANGE_SENTINEL)),
        )
        .select(
            "distinct_id",
            "install_date",
            sign.cast("bigint").alias("active_days"),
            F.when(spent > 0, sign).cast("bigint").alias("spend_days"),
            *(
                apply_sign(measure).alias(name)
                for name, measure in LIFETIME_TOTAL_COLUMNS.items()
            ),
            event_date.alias("first_active"),
            F.when(
                has_paid,
                build_struct(
                    event_date=event_date, events=-event_count, **purchase_fields
                ),
            ).alias("first_purchase"),
            F.when(has_paid & (age >= 0), horizon).alias("first_paid"),
            event_date.alias("last_active"),
            *map(build_versioned_value, LATEST_VALUE_COLUMNS),
            *map(build_horizon_map, REVENUE_COLUMNS),
            F.when(age == horizon, F.array(age)).alias("active_ages"),
            F.when(
                (spent > 0) & (sign == PUT_IN),
                F.array(build_struct(event_date=event_date, spent=spent)),
            ).alias("recent_spend"),
        )
    )


def _merge_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge each user's partial summaries. There are at most two per user and calendar day."""

    def collect_flattened(name: str) -> Column:
        return F.flatten(F.collect_list(name))

    def add_maps(acc: Column, revenue_map: Column) -> Column:
        return F.map_zip_with(
            acc,
            revenue_map,
            lambda _, left, right: F.coalesce(left + right, left, right),
        )

    empty_map = F.create_map().cast("map<int, decimal(38,6)>")
    merged = partial_summaries.groupBy("distinct_id", "install_date").agg(
        *(
            total(name).alias(name)
            for name in ("active_days", "spend_days", *LIFETIME_TOTAL_COLUMNS)
        ),
        *(
            F.min(name).alias(name)
            for name in ("first_active", "first_purchase", "first_paid")
        ),
        *(F.max(name).alias(name) for name in ("last_active", *LATEST_VALUE_COLUMNS)),
        *(
            F.aggregate(F.collect_list(name), empty_map, add_maps).alias(name)
            for name in REVENUE_COLUMNS
        ),
        F.array_distinct(collect_flattened("active_ages")).alias("active_ages"),
        F.slice(
            F.sort_array(collect_flattened("recent_spend"), asc=False), 1, MEDIAN_DAYS
        ).alias("recent_spend"),
    )
    return merged.where(F.col("active_days") > 0)
