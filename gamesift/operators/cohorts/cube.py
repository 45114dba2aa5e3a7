"""The acquisition cube: spend, installs and cohort metrics per install date and campaign."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import is_true, alias_columns
from gamesift.functions.numbers import sum_money
from gamesift.functions.text import null_to_unknown
from gamesift.functions.times import period_start
from gamesift.operators.frames import union_all

# Cohort ages, in days, at which measures are computed.
HORIZONS = (0, 1, 3, 7, 14, 21, 30, 45, 60, 75, *range(90, 361, 30))
CAMPAIGN_DIMENSIONS = (
    "platform",
    "country",
    "mediasource",
    "campaign_name",
    "media_type",
)
COHORT_KEY = ("install_date", *CAMPAIGN_DIMENSIONS)
PLAYER_COLUMN_RENAMES = {
    "first_platform": "platform",
    "first_country": "country",
    "first_mediasource": "mediasource",
}

# Maps each measure to its horizon comparison: cumulative ("<=") or on the horizon day only ("=").
MEASURES = {
    "total_net_revenue": "<=",
    "total_net_revenue_15_pct": "<=",
    "ftds": "<=",
    "retention": "=",
    "payers_retention": "=",
}

# The standard app store fee on purchases, and the fee assumed for partners on a 'fixed_15' net share.
STORE_FEE = Decimal("0.30")
FIXED_FEE = Decimal("0.15")


def with_install_periods(df: DataFrame) -> DataFrame:
    """Add the `install_week`, `install_month` and `install_year` columns that reports group and filter by."""
    periods = {
        f"install_{grain}": period_start(F.col("install_date"), grain)
        for grain in ("week", "month")
    }
    return df.withColumns({**periods, "install_year": F.year("install_date")})


def build_cohort_cells(players: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate installs and spend by `COHORT_KEY`, including cohorts that have only one of the two."""
    spend = _select_with_cohort_key(
        costs.withColumnRenamed("cost_date", "install_date"),
        "net_share",
        "cost",
        "rt_cost",
    )
    cells = (
        union_all([installs(players), spend])
        .groupBy(*COHORT_KEY)
        .agg(
            F.when(F.bool_or(F.col("net_share") == "fixed_15"), "fixed_15")
            .otherwise("actual")
            .alias("net_share"),
            F.count("distinct_id").alias("installs"),
            sum_money(F.col("cost")).alias("cost"),
            sum_money(F.col("rt_cost")).alias("rt_cost"),
        )
    )
    is_test = is_true(F.col("campaign_name").rlike("(?i)(?<![a-z])test(?![a-z])"))
    return with_install_periods(cells).withColumn("is_test_campaign", is_test)


def cohort_cube(
    players: DataFrame,
    player_days: DataFrame,
    costs: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    store_fee: Decimal = STORE_FEE,
) -> DataFrame:
    """Return the output of `build_cohort_cells` with measures computed from the `player_days` rollup.

    Net revenue is purchase revenue minus the store fee, plus ad revenue. Net revenue and first-time payers
    (`ftds`) are cumulative from install through day N. `retention` counts players active exactly on day N, and
    `payers_retention` counts the subset who ever paid. Activity before the install date is ignored.
    """
    age = F.col("age")
    first_paid = F.col("first_paid")
    first_paid_age = F.min(F.when(F.col("count_purchases") > 0, age)).over(
        Window.partitionBy("distinct_id")
    )
    activity = (
        player_days.select(
            "distinct_id",
            "event_date",
            "count_purchases",
            "purchase_revenue",
            "ad_revenue",
        )
        .join(installs(players), "distinct_id")
        .withColumn("age", F.datediff("event_date", "install_date"))
        .where(age >= 0)
        .withColumn("first_paid", first_paid_age)
        .withColumns(
            {
                "horizon": next_horizon(horizons),
                "pays_first": age == first_paid,
                "is_retained": age.isin(*horizons),
                "is_payer": first_paid.isNotNull(),
            }
        )
    )
    return add_cohort_measures(
        build_cohort_cells(players, costs), activity, horizons, store_fee
    )


def next_horizon(horizons: Sequence[int]) -> Column:
    """Return the smallest horizon greater than or equal to the row's `age`, or null if there is none."""
    return F.expr(
        f"CASE {' '.join(f'WHEN age <= {day} THEN {day}' for day in sorted(horizons))} END"
    )


def add_cohort_measures(
    cells: DataFrame,
    activity: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    store_fee: Decimal = STORE_FEE,
) -> DataFrame:
    """Aggregate player activity, bucketed by `horizon`, into measures and join them to the cohort cells."""

    def net_revenue(fee: Decimal) -> Column:
        return F.sum("purchase_revenue") * (1 - fee) + F.sum("ad_revenue")

    # Ages in the same horizon bucket are equivalent, so pre-aggregate to shrink the input to the wide aggregation.
    activity = activity.groupBy(*COHORT_KEY, "horizon").agg(
        net_revenue(store_fee).alias("total_net_revenue"),
        net_revenue(FIXED_FEE).alias("total_net_revenue_15_pct"),
        F.count_if("pays_first").alias("ftds"),
        F.count_if("is_retained").alias("retention"),
        F.count_if(F.col("is_retained") & F.col("is_payer")).alias("payers_retention"),
    )
    measures = {
        f"d{horizon}_{measure}": F.expr(
            f"sum({measure}) FILTER (WHERE horizon {comparison} {horizon})"
        )
        for horizon in horizons
        for measure, comparison in MEASURES.items()
    }
    measures |= {
        "ltv_total_net_revenue": F.sum("total_net_revenue"),
        "ltv_ftds": F.sum("ftds"),
    }
    cohort_measures = activity.groupBy(*COHORT_KEY).agg(*alias_columns(measures))
    return cells.join(cohort_measures, list(COHORT_KEY), "left").fillna(
        0, list(measures)
    )


def installs(players: DataFrame) -> DataFrame:
    """Return the `COHORT_KEY` columns and `distinct_id` of each player with an install date."""
    return _select_with_cohort_key(
        players.withColumnsRenamed(PLAYER_COLUMN_RENAMES).dropna(subset="install_date"),
        "distinct_id",
    )


def _select_with_cohort_key(df: DataFrame, *columns: str) -> DataFrame:
    """Select the cohort key and `columns`, filling null dimensions with 'Unknown' for display and filtering."""
    return df.select(
        "install_date",
        *(
            null_to_unknown(dimension).alias(dimension)
            for dimension in CAMPAIGN_DIMENSIONS
        ),
        *columns,
    )
