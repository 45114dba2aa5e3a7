"""Onboarding funnel metrics for new players' first session."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import (
    all_of,
    first_matching_label,
    is_true,
    alias_columns,
)
from gamesift.functions.numbers import number_text, ratio
from gamesift.functions.text import fits
from gamesift.functions.times import GRAINS, period_start, explode_periods
from gamesift.operators import events as log
from gamesift.operators.events import is_event
from gamesift.operators.filters import count_users_by_dimension

STEPS = (
    log.PRIVACY_SHOWN,
    log.PRIVACY_AGREED,
    "tutorial_started",
    "tutorial_completed",
    log.ONBOARDING_COMPLETED,
)
# Maps each cube dimension to its source column in the players table.
DIMENSIONS = {
    "install_date": "install_date",
    "install_version": "first_app_version",
    "platform": "first_platform",
    "mediasource": "first_mediasource",
    "media_type": "media_type",
    "country": "first_country",
    "is_low_payers_country": "is_low_payers_country",
}
BREAKDOWNS = {
    "detail": (
        "install_date",
        "install_version",
        "platform",
        "mediasource",
        "media_type",
    ),
    "media_type": ("media_type",),
    "version": ("install_version",),
    "total": (),
}
MAJOR_VERSION_USERS = 10_000


def installs(players: DataFrame) -> DataFrame:
    """Return players with an install date, with their columns aliased to the cube's dimension names."""
    dimensions = alias_columns(
        {name: F.col(source) for name, source in DIMENSIONS.items()}
    )
    return players.dropna(subset="install_date").select("distinct_id", *dimensions)


def has_platform() -> Column:
    """Check that the platform is known and not 'none'. Other installs are test builds, excluded from all reports."""
    return ~fits(F.col("platform"), "(?i)none")


def onboarding_cube(
    events: DataFrame, players: DataFrame, steps: Sequence[str] = STEPS
) -> DataFrame:
    """Compute conversion to step k from step 1 (`pct_k`) and from step k-1 (`ratio_k`), by install dimensions."""
    step_flags = {
        f"reached_{step_number}": F.bool_or(is_event(step))
        for step_number, step in enumerate(steps, start=1)
    }
    progress = (
        events.where(is_event(*steps))
        .groupBy("distinct_id")
        .agg(*alias_columns(step_flags))
    )
    step_counts = {
        step_number: F.count_if(flag)
        for step_number, flag in enumerate(step_flags, start=1)
    }
    return (
        installs(players)
        .join(progress, "distinct_id", "left")
        .groupBy(*DIMENSIONS)
        .agg(
            F.count("*").alias("total_users"),
            *(
                ratio(step_counts[k], step_counts[1]).alias(f"pct_{k}")
                for k in step_counts
            ),
            *(
                ratio(step_counts[k], step_counts[k - 1]).alias(f"ratio_{k}")
                for k in step_counts
                if k > 1
            ),
        )
    )


def build_step_report(
    cube: DataFrame, breakdowns: Mapping[str, Sequence[str]] = BREAKDOWNS
) -> DataFrame:
    """Compute user-weighted step rates for each group of each breakdown. Dimensions outside a breakdown are null."""
    dimensions = list(
        dict.fromkeys(
            dimension
            for grouping_set in breakdowns.values()
            for dimension in grouping_set
        )
    )
    breakdown_conditions = {
        name: all_of(
            F.grouping(dimension) == int(dimension not in grouping_set)
            for dimension in dimensions
        )
        for name, grouping_set in breakdowns.items()
    }
    rates = _weighted_rates(cube)
    aggregated = cube.groupingSets(
        [list(grouping_set) for grouping_set in breakdowns.values()], *dimensions
    ).agg(
        first_matching_label(breakdown_conditions).alias("breakdown"),
        F.sum("total_users").alias("users"),
        *alias_columns(rates),
    )
    return aggregated.dropna(subset="users").select(
        "breakdown", *dimensions, "users", *rates
    )


def compute_step_trend(cube: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute the user-weighted `rate` of each step `metric` per install period."""
    rates = _weighted_rates(cube)
    return (
        cube.select("*", explode_periods(F.col("install_date"), grains))
        .groupBy("grain", "period_start")
        .agg(F.sum("total_users").alias("users"), *alias_columns(rates))
        .unpivot(["grain", "period_start", "users"], list(rates), "metric", "rate")
        .select("grain", "period_start", "metric", "users", "rate")
    )


def compute_install_shares(
    player_installs: DataFrame, major_version_users: int = MAJOR_VERSION_USERS
) -> DataFrame:
    """Compute the user count and share of all `installs` for each value of each install dimension.

    `is_default` flags the default dashboard version: the highest one with more than `major_version_users` users.
    """
    labels = {
        **{
            grain: period_start(F.col("install_date"), grain)
            for grain in ("week", "month")
        },
        "version": number_text(F.col("install_version")),
        **{
            column: F.col(column)
            for column in ("platform", "mediasource", "country", "media_type")
        },
    }
    dimension_window = Window.partitionBy("dimension")
    is_major_version = (F.col("dimension") == "version") & (
        F.col("users") > major_version_users
    )
    major_version = F.when(is_major_version, F.col("label").try_cast("double"))
    return (
        count_users_by_dimension(player_installs, labels, F.lit(1))
        .withColumn(
            "share", ratio(F.col("users"), F.sum("users").over(dimension_window))
        )
        .withColumn(
            "is_default",
            is_true(major_version == F.max(major_version).over(dimension_window)),
        )
        .dropna(subset="label")
    )


def _weighted_rates(cube: DataFrame) -> dict[str, Column]:
    """Build a user-weighted average for each step rate. Users with a null rate still count in the denominator."""
    return {
        column: ratio(F.sum(F.col(column) * F.col("total_users")), F.sum("total_users"))
        for column in cube.columns
        if column.startswith(("pct_", "ratio_"))
    }
