"""Acquisition reports over the cohort cube. Every rate is a ratio of sums, never a mean of ratios."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import alias_columns
from gamesift.functions.numbers import (
    null_to_zero,
    percent,
    ratio,
    divide_and_round,
    total,
)
from gamesift.functions.times import GRAINS, period_start, explode_periods
from gamesift.operators.cohorts.cube import CAMPAIGN_DIMENSIONS, HORIZONS, MEASURES
from gamesift.operators.filters import count_users_by_dimension

LIFETIME = "ltv"
DIMENSIONS = (
    "platform",
    "country",
    "mediasource",
    "campaign_name",
    "media_type",
    "install_date",
    "install_week",
    "install_month",
    "install_year",
)
REPORT_COLUMNS = (
    "horizon",
    "cost",
    "installs",
    "cpi",
    "avg_daily_cost",
    "avg_daily_installs",
    "diff_from_today",
    "net_revenue",
    "roas",
    "ftds",
    "ftd_pct",
    "cost_per_payer",
    "retained",
    "retention_pct",
    "retained_payers",
    "payer_retention_pct",
)
# Maps each rate to (numerator, denominator, division function).
RATES = {
    "roas": ("net_revenue", "cost", ratio),
    "ftd_pct": ("ftds", "installs", percent),
    "cost_per_payer": ("cost", "ftds", ratio),
    "retention_pct": ("retained", "installs", percent),
    "payer_retention_pct": ("retained_payers", "ltv_ftds", percent),
}


def aggregate_by_horizon(
    cube: DataFrame,
    dimensions: Sequence[str],
    today: date,
    horizons: Sequence[int] = HORIZONS,
    add_retargeting: bool = False,
    fixed_net_share: bool = False,
) -> DataFrame:
    """Compute the base aggregates for reports: one row per group and horizon, including lifetime.

    Today's cohorts are incomplete and are excluded. `diff_from_today` is the age of a group's most recent cohort,
    and `is_mature` indicates whether that cohort has reached the horizon. With `fixed_net_share`, cells on a
    'fixed_15' net share use that fee for all revenue except lifetime revenue.
    """
    uses_fixed_fee = (F.col("net_share") == "fixed_15") & fixed_net_share
    net_revenue = F.when(uses_fixed_fee, F.col("total_net_revenue_15_pct")).otherwise(
        F.col("total_net_revenue")
    )
    min_cohort_age = F.datediff(F.lit(today), F.max("install_date"))
    return (
        _stack_horizons(cube.where(F.col("install_date") < today), horizons)
        .groupBy(*dimensions, "day")
        .agg(
            F.coalesce(F.concat(F.lit("d"), "day"), F.lit(LIFETIME)).alias("horizon"),
            (min_cohort_age >= null_to_zero("day")).alias("is_mature"),
            min_cohort_age.alias("diff_from_today"),
            F.count_distinct("install_date").alias("install_days"),
            (
                total("cost") + total("rt_cost") if add_retargeting else total("cost")
            ).alias("cost"),
            total(net_revenue).alias("net_revenue"),
            *(
                total(measure).alias(measure)
                for measure in ("installs", "ftds", "ltv_ftds")
            ),
            F.sum("retention").alias("retained"),
            F.sum("payers_retention").alias("retained_payers"),
        )
    )


def acquisition_report(
    horizon_aggregates: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Report spend, ROAS, first-time payers, cost per payer and retention for each `aggregate_by_horizon` row."""
    acquisition_metrics = {
        "cpi": ratio(F.col("cost"), F.col("installs")),
        "avg_daily_cost": ratio(F.col("cost"), F.col("install_days")),
        "avg_daily_installs": ratio(F.col("installs"), F.col("install_days")),
    }
    return horizon_aggregates.withColumns(
        acquisition_metrics | {name: _rate(name) for name in RATES}
    ).select(*dimensions, *REPORT_COLUMNS)


def aggregate_mature_cohorts(horizon_aggregates: DataFrame) -> DataFrame:
    """Sum the `aggregate_by_horizon` output per horizon, using only groups whose cohorts have all reached it.

    Immature groups would contribute full cost but incomplete revenue. A rate without a positive denominator is 0.
    """
    measures = (
        "cost",
        "installs",
        "net_revenue",
        "ftds",
        "retained",
        "retained_payers",
        "ltv_ftds",
    )
    totals = horizon_aggregates.groupBy("horizon").agg(
        F.count_if("is_mature").alias("mature_groups"),
        *(
            total(F.when(F.col("is_mature"), F.col(measure))).alias(measure)
            for measure in measures
        ),
    )
    rates = {
        name: null_to_zero(F.when(F.col(denominator) > 0, _rate(name)))
        for name, (_, denominator, _) in RATES.items()
    }
    for name in ("retention_pct", "payer_retention_pct"):
        rates[name] = F.when(F.col("horizon") != LIFETIME, rates[name])
    return totals.select(
        "horizon",
        "mature_groups",
        "cost",
        "installs",
        "net_revenue",
        "ftds",
        *alias_columns(rates),
    )


def build_time_series(
    cube: DataFrame,
    today: date,
    grains: Sequence[str] = GRAINS,
    horizons: Sequence[int] = (1, 7, 30, 90),
    trailing_periods: int | None = None,
) -> DataFrame:
    """Compute rates per install period. Rates are null until all of the period's cohorts reach the horizon.

    `trailing_periods` limits each grain to the current period plus that many preceding periods.
    """
    by_period = cube.select("*", explode_periods(F.col("install_date"), grains))
    if trailing_periods is not None:
        cutoff_dates = (
            F.when(
                F.col("grain") == grain,
                period_start_before(today, grain, trailing_periods),
            )
            for grain in grains
        )
        by_period = by_period.where(F.col("period_start") >= F.coalesce(*cutoff_dates))
    rates = {
        name: F.when(F.col("is_mature"), _rate(name))
        for name in RATES
        if name != "cost_per_payer"
    }
    return aggregate_by_horizon(
        by_period, ["grain", "period_start"], today, horizons
    ).select(
        "grain",
        "period_start",
        "horizon",
        "cost",
        "installs",
        "diff_from_today",
        *alias_columns(rates),
    )


def period_start_before(today: date, grain: str, num_periods: int) -> Column:
    """Return the start date of the day, week or month `num_periods` before the current one."""
    current_start = period_start(F.lit(today), grain)
    if grain == "month":
        return F.add_months(current_start, -num_periods)
    return F.date_sub(current_start, num_periods * {"day": 1, "week": 7}[grain])


def get_filter_options(cells: DataFrame, today: date) -> DataFrame:
    """Return each distinct `label` per campaign `dimension` with its `installs`, including spend-only labels."""
    dimensions = {name: F.col(name) for name in CAMPAIGN_DIMENSIONS}
    options = count_users_by_dimension(
        cells.where(F.col("install_date") < today), dimensions, F.col("installs")
    )
    return options.withColumnRenamed("users", "installs")


def compute_monthly_spend(cells: DataFrame, today: date) -> DataFrame:
    """Compute monthly cost per platform and in total, with a full-month projection from the daily average."""
    month = F.col("spend_month")
    monthly_spend = (
        cells.where(F.col("install_date") < today)
        .withColumn("spend_month", F.trunc("install_date", "month"))
        .groupingSets(
            [["spend_month", "platform"], ["spend_month"]], "spend_month", "platform"
        )
        .agg(
            (F.grouping("platform") == 1).alias("is_total"),
            total("cost").alias("cost"),
            F.count_distinct("install_date").alias("days_with_data"),
        )
    )
    projected_cost = divide_and_round(
        F.col("cost") * F.dayofmonth(F.last_day(month)), F.col("days_with_data"), 2
    )
    return monthly_spend.select(
        "spend_month",
        F.when(F.col("is_total"), "All").otherwise(F.col("platform")).alias("platform"),
        "is_total",
        F.months_between(F.lit(today.replace(day=1)), month)
        .cast("int")
        .alias("months_ago"),
        "cost",
        "days_with_data",
        projected_cost.alias("projected_cost"),
    )


def _stack_horizons(cube: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Unpivot each cell's `MEASURES` into one row per horizon `day`, plus a lifetime row with a null `day`."""
    stack_rows = [
        ", ".join([str(day), *(f"d{day}_{measure}" for measure in MEASURES)])
        for day in horizons
    ]
    stack_rows.append(
        "NULL, ltv_total_net_revenue, ltv_total_net_revenue, ltv_ftds, NULL, NULL"
    )
    return cube.selectExpr(
        "*",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (day, {', '.join(MEASURES)})",
    )


def _rate(name: str) -> Column:
    numerator, denominator, divide = RATES[name]
    return divide(F.col(numerator), F.col(denominator))
