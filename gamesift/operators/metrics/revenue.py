"""Revenue metrics by day, player, ad and live-ops calendar entry."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import first_matching_label, build_struct
from gamesift.functions.numbers import sum_money, ratio, divide_and_round, total
from gamesift.functions.text import null_to_unknown
from gamesift.operators.events import has_user, is_paid_purchase
from gamesift.operators.filters import TEST_COUNTRIES
from gamesift.operators.frames import union_all


def compute_daily_revenue(player_days: DataFrame) -> DataFrame:
    """Compute revenue and revenue per active user for each date in a `player_days` rollup."""
    return player_days.groupBy("event_date").agg(
        F.count("*").alias("dau"),
        *(
            F.sum(column).alias(column)
            for column in ("purchase_revenue", "ad_revenue", "total_revenue")
        ),
        divide_and_round(F.sum("total_revenue"), F.count("*"), 4).alias("arpdau"),
    )


def compute_cohort_lifetime_revenue(
    events: DataFrame, players: DataFrame, dimensions: Sequence[str] = ("media_type",)
) -> DataFrame:
    """Compute lifetime purchase revenue per player and per payer, by install month and player attributes."""
    player_revenue = (
        events.where(is_paid_purchase())
        .groupBy("distinct_id")
        .agg(sum_money(F.col("price_usd")).alias("revenue"))
    )
    group_columns = [
        null_to_unknown(F.col(dimension).cast("string")).alias(dimension)
        for dimension in dimensions
    ]
    payer_count = F.count_if(F.col("revenue") > 0)
    return (
        players.dropna(subset="install_date")
        .join(player_revenue, "distinct_id", "left")
        .groupBy(
            F.trunc("install_date", "month").alias("install_month"), *group_columns
        )
        .agg(
            F.count("*").alias("users"),
            payer_count.alias("paying_users"),
            total("revenue").alias("total_revenue"),
            ratio(total("revenue"), F.count("*")).alias("arpu"),
            ratio(total("revenue"), payer_count).alias("arppu"),
        )
    )


def compute_ad_breakdown(
    impressions: DataFrame,
    detail_since: date,
    dimensions: Sequence[str] = ("ad_format", "country"),
) -> DataFrame:
    """Aggregate ad network impressions and revenue by day, and also by `dimensions` from `detail_since` onward."""
    group_keys = ["impression_date", *dimensions]
    totals = impressions.groupingSets(
        [group_keys, ["impression_date"]], *group_keys
    ).agg(
        F.when(F.grouping_id() == 0, "detail").otherwise("day").alias("breakdown"),
        F.count("*").alias("impressions"),
        sum_money(F.col("revenue")).alias("revenue"),
    )
    is_day_total = F.col("breakdown") == "day"
    return totals.where(
        is_day_total | (F.col("impression_date") >= detail_since)
    ).select(
        "breakdown",
        "impression_date",
        *(
            F.when(is_day_total, "All").otherwise(F.col(dimension)).alias(dimension)
            for dimension in dimensions
        ),
        "impressions",
        "revenue",
    )


def add_calendar_purchase_metrics(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Add the purchase count, distinct payer count and revenue for each calendar entry's date range.

    Entries overlap heavily, so they are never joined directly to purchases. A payer is counted on a given day only if
    they have no earlier purchase in the range. Purchases can therefore be pre-aggregated by date and previous purchase
    date, and entries deduplicated by date range. The number of calendar days bounds the size of both sides.
    """
    previous_purchase_date = F.lag("event_date").over(
        Window.partitionBy("distinct_id").orderBy("event_date")
    )
    daily_purchases = (
        events.where(is_paid_purchase())
        .groupBy("distinct_id", "event_date")
        .agg(
            F.count("*").alias("purchases"),
            sum_money(F.col("price_usd")).alias("revenue"),
        )
        .withColumn("previous_day", previous_purchase_date)
        .groupBy("event_date", "previous_day")
        .agg(*_sums("purchases", "revenue"), F.count_if(has_user()).alias("payers"))
        .withColumn("month", F.trunc("event_date", "month"))
    )
    entry_ranges = entries.withColumn("last_day", F.greatest("date_start", "date_end"))
    months = F.sequence(
        F.trunc("date_start", "month"),
        F.array_max("last_days"),
        F.expr("INTERVAL 1 MONTH"),
    )
    is_repeat_payer = F.col("previous_day") >= F.col("date_start")
    daily_totals_by_start = (
        entry_ranges.groupBy("date_start")
        .agg(F.sort_array(F.collect_set("last_day")).alias("last_days"))
        .withColumn("month", F.explode(months))
        .join(daily_purchases, "month")
        .where(F.col("event_date") >= F.col("date_start"))
        .withColumn("payers", F.when(is_repeat_payer, 0).otherwise(F.col("payers")))
        .groupBy("date_start", "last_days", "event_date")
        .agg(*_sums("purchases", "payers", "revenue"))
    )
    range_totals = (
        daily_totals_by_start.withColumn("last_day", F.explode("last_days"))
        .where(F.col("event_date") <= F.col("last_day"))
        .groupBy("date_start", "last_day")
        .agg(*_sums("purchases", "payers", "revenue"))
    )
    joined = entry_ranges.join(range_totals, ["date_start", "last_day"], "left")
    return joined.fillna(0, ["purchases", "payers", "revenue"])


def cleaning_effect(
    player_days: DataFrame,
    players: DataFrame,
    temporary_users: DataFrame,
    fraud_lists: Mapping[str, DataFrame],
) -> DataFrame:
    """Break down daily users and revenue in a `player_days` rollup by the first matching exclusion reason.

    `fraud_lists` maps each metric kind to the fraudulent users excluded from it.
    """
    exclusions = {"temporary": temporary_users, **fraud_lists}
    memberships = (
        union_all(
            users.select("distinct_id", F.lit(name).alias("list"))
            for name, users in exclusions.items()
        )
        .groupBy("distinct_id")
        .agg(F.collect_set("list").alias("lists"))
    )

    def assign_bucket(metric_kind: str) -> Column:
        reasons = {
            "unknown": F.col("first_country").isNull(),
            "test_country": F.col("first_country").isin(*TEST_COUNTRIES),
            "temporary": F.array_contains("lists", "temporary"),
            "fraud": F.array_contains("lists", metric_kind),
        }
        return build_struct(
            metric_kind=metric_kind, bucket=first_matching_label(reasons, "clean")
        )

    return (
        player_days.select(
            "distinct_id", "event_date", "purchase_revenue", "ad_revenue"
        )
        .join(players.select("distinct_id", "first_country"), "distinct_id", "left")
        .join(memberships, "distinct_id", "left")
        .select("*", F.inline(F.array(*map(assign_bucket, fraud_lists))))
        .groupBy("metric_kind", "event_date", "bucket")
        .agg(F.count("*").alias("users"), *_sums("purchase_revenue", "ad_revenue"))
    )


def _sums(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
