"""Per-player rollups that metrics read instead of the raw event log.

Taking the first or last string in a group would make Spark sort every event. To avoid this, events are first
pre-aggregated by player, day and state with a hash aggregate. Only these partial aggregates are sorted.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import is_true, alias_columns
from gamesift.functions.numbers import sum_money, to_integer, total
from gamesift.operators import events as log
from gamesift.operators.events import has_user, is_event, is_paid_purchase
from gamesift.operators.sequences import session_spans

RETENTION_DAYS = (0, 1, 3, 7, 14, 21, 30, 45, 60, 75, 90, 120, 150, 180)
SESSION_GAP = timedelta(minutes=30)
LATE_DAYS = 3
# Maps each lifetime total to the daily measure it sums.
LIFETIME_TOTAL_COLUMNS = {
    "ltv_purchases": "count_purchases",
    "ltv_iap_revenue": "purchase_revenue",
    "ltv_ad_revenue": "ad_revenue",
    "ltv_revenue": "total_revenue",
    "ltv_ads_impressions": "count_video_watched",
    "ltv_generations_count": "generations_count",
    "ltv_merges_count": "merges_count",
    "ltv_total_credits_spent": "total_credits_spent",
}
LATEST_VALUE_COLUMNS = (
    "last_event_time",
    "last_chapter",
    "last_credit_balance",
    "last_platform",
)


def aggregate_player_day_totals(events: DataFrame) -> DataFrame:
    """Aggregate the revenue and actions of `player_days` without its state columns. Unused measures are pruned."""
    return (
        events.where(has_user())
        .groupBy("distinct_id", "event_date")
        .agg(*alias_columns(_measures()))
    )


def player_days(events: DataFrame) -> DataFrame:
    """Return one row per player and day with revenue, actions, and start-of-day and end-of-day state."""
    keys = ["distinct_id", "event_date"]
    is_paid = is_true(is_paid_purchase())
    purchase_columns = is_paid.alias("is_paid"), F.when(
        is_paid, F.col("price_usd")
    ).alias("price")
    partial_aggs = _aggregate_by_state(
        events.where(has_user()),
        *keys,
        "chapter",
        "mp_os",
        "mp_country_code",
        *purchase_columns,
    )
    purchase_sort_key = F.when(F.col("is_paid"), F.col("first"))
    state_aggs = {
        **{
            name: to_integer(chapter)
            for name, chapter in _first_and_last_non_null("chapter", "chapter").items()
        },
        **_first_and_last_non_null("credit_balance", "first_balance", "last_balance"),
        **_first_and_last_non_null("platform", "mp_os"),
        **_first_and_last_non_null("country", "mp_country_code"),
        "event_count": F.sum("event_count"),
        "first_purchase_time": F.timestamp_millis(
            F.min(purchase_sort_key["time"]).cast("bigint")
        ),
        "first_purchase_value": F.min_by("price", purchase_sort_key),
        "last_event_time": F.timestamp_millis(F.max("last.time").cast("bigint")),
    }
    return partial_aggs.groupBy(*keys).agg(
        *_summed_measures(), *alias_columns(state_aggs)
    )


def player_chapter_days(events: DataFrame) -> DataFrame:
    """Return one row per player, day and chapter with revenue, actions, and the first and last credit balance."""
    keys = ["distinct_id", "event_date", "chapter"]
    chapter_events = events.withColumn("chapter", to_integer(F.col("chapter"))).where(
        has_user() & F.isnotnull("chapter")
    )
    balance_aggs = _first_and_last_non_null(
        "credit_balance", "first_balance", "last_balance"
    )
    return (
        _aggregate_by_state(chapter_events, *keys)
        .groupBy(*keys)
        .agg(*_summed_measures(), *alias_columns(balance_aggs))
    )


def compute_player_lifetimes(
    daily_rollup: DataFrame,
    players: DataFrame,
    retention_days: Sequence[int] = RETENTION_DAYS,
) -> DataFrame:
    """Enrich each player with lifetime value, first purchase, latest state and retention from `player_days`."""
    purchase_date = F.when(F.col("count_purchases") > 0, F.col("event_date"))

    def get_latest_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.isnotnull(name), F.col("event_date"))).alias(
            name
        )

    lifetimes = daily_rollup.groupBy("distinct_id").agg(
        F.collect_set("event_date").alias("active_dates"),
        *(
            total(measure).alias(name)
            for name, measure in LIFETIME_TOTAL_COLUMNS.items()
        ),
        *(
            F.min_by(name, purchase_date).alias(name)
            for name in ("first_purchase_time", "first_purchase_value")
        ),
        *map(get_latest_non_null, LATEST_VALUE_COLUMNS),
    )
    retention_flags = {
        f"d{day}_retention": F.array_contains(
            "active_dates", F.date_add("install_date", day)
        ).cast("int")
        for day in retention_days
    }
    active_days = F.array_size("active_dates").cast("bigint").alias("active_days")
    return (
        players.join(lifetimes, "distinct_id", "left")
        .select(
            *players.columns,
            active_days,
            *lifetimes.drop("distinct_id", "active_dates").columns,
            *alias_columns(retention_flags),
        )
        .fillna(0, ["active_days", *LIFETIME_TOTAL_COLUMNS, *retention_flags])
    )


def event_days(events: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Aggregate count, first and last time, sessions and most frequent platform by day, player and event name.

    Events loaded more than `late_days` after their event date are excluded, since a daily refresh never sees them.
    This keeps a full rebuild consistent with incremental refreshes.
    """
    on_time_events = events.where(
        has_user() & (F.datediff("loaded_at", "event_date") <= late_days)
    )
    keys = ["event_date", "distinct_id", "mp_event_name"]
    spans = session_spans(
        on_time_events.withColumn("time_ms", log.event_millis()),
        keys=["event_date", "distinct_id"],
        gap=SESSION_GAP,
        split_by=["mp_event_name", "mp_os"],
    )
    # A day has at most 48 sessions, so the set of sessions fits in a 64-bit mask.
    platform_stats = spans.groupBy(*keys, "mp_os").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.bit_or(F.expr("shiftleft(1L, int(session))")).alias("session_bits"),
    )
    platform_sort_key = F.when(
        F.col("mp_os").isNotNull(), F.struct(-F.col("row_count"), "mp_os")
    )
    return platform_stats.groupBy(*keys).agg(
        F.sum("row_count").alias("event_count"),
        F.timestamp_millis(F.min("first_ms")).alias("first_event_time"),
        F.timestamp_millis(F.max("last_ms")).alias("last_event_time"),
        F.bit_count(F.bit_or("session_bits")).cast("bigint").alias("sessions"),
        F.min(platform_sort_key)["mp_os"].alias("platform"),
    )


def _measures() -> dict[str, Column]:
    purchase_revenue = sum_money(F.when(is_paid_purchase(), F.col("price_usd")))
    ad_revenue = sum_money(F.when(is_event(log.AD_REVENUE), F.col("revenue")))
    generation_credits = total(F.when(is_event(log.GENERATION), F.abs("delta_credits")))
    bubble_credits = total(
        F.when(is_event(log.BUBBLE_PURCHASE), F.col("bubble_cost").cast("double"))
    )
    return {
        "count_purchases": F.count_if(is_paid_purchase()),
        "count_video_watched": F.count_if(is_event(log.AD_REVENUE)),
        "generations_count": F.count_if(is_event(log.GENERATION)),
        "merges_count": F.count_if(is_event(log.MERGE)),
        "purchase_revenue": purchase_revenue,
        "ad_revenue": ad_revenue,
        "total_revenue": purchase_revenue + ad_revenue,
        "generation_credits_spent": generation_credits,
        "bubble_credits_spent": bubble_credits,
        "total_credits_spent": generation_credits + bubble_credits,
    }


def _summed_measures() -> list[Column]:
    return [total(name).alias(name) for name in _measures()]


def _aggregate_by_state(events: DataFrame, *state_columns: Column | str) -> DataFrame:
    """Pre-aggregate measures by state, with the sort key and credit balance of the `first` and `last` events."""

    def build_boundary_key(agg_func: Callable[[str], Column]) -> Column:
        return F.struct(
            agg_func("res_timestamp").alias("time"),
            "counter_block",
            agg_func("place").alias("place"),
        )

    keyed_events = events.withColumns(log.packed_sort_key())
    return keyed_events.groupBy(
        *state_columns, F.isnull("credit_balance"), "time_block", "counter_block"
    ).agg(
        *alias_columns(_measures()),
        F.count("*").alias("event_count"),
        build_boundary_key(F.min).alias("first"),
        build_boundary_key(F.max).alias("last"),
        F.min_by("credit_balance", "place").alias("first_balance"),
        F.max_by("credit_balance", "place").alias("last_balance"),
    )


def _first_and_last_non_null(
    name: str, first_column: str, last_column: str | None = None
) -> dict[str, Column]:
    """Build expressions for the first and last non-null values across partial aggregates."""
    is_not_null = F.isnotnull(first_column)
    return {
        f"first_{name}": F.min_by(first_column, F.when(is_not_null, F.col("first"))),
        f"last_{name}": F.max_by(
            last_column or first_column, F.when(is_not_null, F.col("last"))
        ),
    }
