"""Purchase fraud patterns. Each detector returns one row per flagged user, with evidence columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.numbers import (
    floor_div,
    sum_money,
    round_half_away_from_zero,
    divide_and_round,
)
from gamesift.functions.times import TIMESTAMP_SECONDS_FORMAT
from gamesift.operators import events as log
from gamesift.operators.events import (
    event_millis,
    event_time,
    is_event,
    is_paid_purchase,
)
from gamesift.operators.filters import (
    STUDIO_COUNTRIES,
    is_country_not_in,
    filter_to_users,
)
from gamesift.operators.fraud.policy import DEFAULT_POLICY, FraudPolicy
from gamesift.operators.sequences import filter_by_neighbors

# The transaction ID column for each store, and the default store per OS when `payment_platform` is null.
TRANSACTION_ID_COLUMNS = {
    "stash": "checkout_id",
    "googleplay": "google_order_number",
    "apple": "purchase_id",
}
DEFAULT_STORES = {"Android": "googleplay", "Apple": "apple"}


def filter_purchase_events(events: DataFrame) -> DataFrame:
    """Select purchase and purchase-click events, keeping only the columns this module needs."""
    return events.where(is_event(log.PURCHASE, log.PURCHASE_CLICK)).select(
        "distinct_id",
        "event_date",
        "mp_event_name",
        *log.EVENT_ORDER,
        "mp_os",
        "mp_country_code",
        "chapter",
        "price_usd",
        "price_original",
        "currency",
        "payment_platform",
        *TRANSACTION_ID_COLUMNS.values(),
    )


def rapid_purchases(
    events: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return players whose consecutive Apple purchases are closer together than the store's dialog allows."""
    purchase_times = (
        events.where(
            is_event(log.PURCHASE) & _in_period(policy) & (F.col("mp_os") == "Apple")
        )
        .select("distinct_id", event_millis().alias("time_ms"))
        .distinct()
    )
    gap_seconds = floor_div(F.col("next.time_ms") - F.col("time_ms"), 1000)
    is_rapid = gap_seconds.between(*policy.rapid_purchase_seconds)
    rapid_pairs = filter_by_neighbors(
        purchase_times, ["distinct_id"], [], ["time_ms"], {"next": 1}, is_rapid
    )
    daily_stats = _aggregate_daily_cases(
        rapid_pairs,
        F.min(gap_seconds).alias("min_gap"),
        F.max(gap_seconds).alias("max_gap"),
    )
    return daily_stats.groupBy("distinct_id").agg(
        F.sum("cases").alias("rapid_pairs"),
        F.min("min_gap").alias("min_gap_seconds"),
        F.max("max_gap").alias("max_gap_seconds"),
        _concat_distinct(F.col("times")).alias("purchase_times"),
    )


def detect_purchase_flow_anomalies(
    events: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return players who made consecutive purchases with no purchase click between them."""
    flow_events = (
        events.where(is_event(log.PURCHASE, log.PURCHASE_CLICK) & _in_period(policy))
        .select(
            "distinct_id",
            event_millis().alias("time_ms"),
            *log.TIE_BREAKERS,
            is_event(log.PURCHASE).alias("is_purchase"),
        )
        .distinct()
    )
    is_missing_click = (
        F.col("is_purchase")
        & F.col("next.is_purchase")
        & (F.col("next.time_ms") > F.col("time_ms"))
    )
    anomalies = filter_by_neighbors(
        flow_events,
        ["distinct_id"],
        log.TIE_BREAKERS,
        ["time_ms", "is_purchase"],
        {"next": 1},
        is_missing_click,
    )
    return (
        _aggregate_daily_cases(anomalies)
        .groupBy("distinct_id")
        .agg(
            F.sum("cases").alias("anomalies"),
            _concat_distinct(F.col("times")).alias("anomaly_times"),
        )
    )


def refund_abuse(
    events: DataFrame, store_orders: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return Android players whose refund rate exceeds the policy threshold."""
    orders = (
        events.where(is_event(log.PURCHASE) & (F.col("mp_os") == "Android"))
        .where(F.col("event_date") >= policy.transaction_ids_start)
        .select("distinct_id", F.col("google_order_number").alias("order_number"))
        .dropna()
        .distinct()
    )
    refunds = (
        store_orders.where(F.col("financial_status") == "Refund")
        .where(F.col("order_charged_date") >= policy.refunds_start)
        .select("order_number", F.lit(True).alias("is_refunded"))
        .distinct()
    )
    order_count = F.col("total_orders")
    refund_count = F.col("total_refunds")
    return (
        orders.join(refunds, "order_number", "left")
        .groupBy("distinct_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.count("is_refunded").alias("total_refunds"),
            divide_and_round(F.count("is_refunded") * 100, F.count("*"), 2).alias(
                "refund_pct"
            ),
            F.min("order_number").alias("example_order_number"),
        )
        .where(order_count >= policy.min_orders_for_refund_check)
        .where(refund_count * 100 > order_count * policy.max_refund_percent)
    )


def detect_first_chapter_purchases(
    events: DataFrame, players: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return players who installed during the detection period and made repeated purchases in chapter 1."""
    repeat_buyers = (
        events.where(
            is_paid_purchase() & (round_half_away_from_zero(F.col("chapter")) == 1)
        )
        .groupBy("distinct_id")
        .agg(
            F.count("*").alias("chapter1_purchases"),
            sum_money(F.col("price_usd")).cast("double").alias("chapter1_revenue"),
        )
        .where(F.col("chapter1_purchases") > policy.max_first_chapter_purchases)
    )
    return filter_to_users(
        repeat_buyers, players.where(F.col("install_date") >= policy.period_start)
    )


def detect_duplicate_transactions(
    events: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return players who reused a store transaction ID at different times. Duplicate events do not count as reuse."""
    default_stores = (
        F.when(F.col("mp_os") == os, store) for os, store in DEFAULT_STORES.items()
    )
    store = F.coalesce("payment_platform", *default_stores)
    transaction_ids = (
        F.when(store == name, F.col(column))
        for name, column in TRANSACTION_ID_COLUMNS.items()
    )
    reused_transactions = (
        events.where(
            is_event(log.PURCHASE)
            & (F.col("event_date") >= policy.transaction_ids_start)
        )
        .where(
            is_country_not_in(STUDIO_COUNTRIES)
            & (F.col("currency") != log.TEST_CURRENCY)
        )
        .select(
            "distinct_id",
            store.alias("store"),
            F.coalesce(*transaction_ids).alias("id"),
            event_time().alias("at"),
        )
        .dropna()
        .distinct()
        .groupBy("distinct_id", "store", "id")
        .agg(
            F.count("*").alias("uses"),
            F.min("at").alias("first_use"),
            F.max("at").alias("last_use"),
        )
        .where(F.col("uses") > 1)
    )
    return reused_transactions.groupBy("distinct_id").agg(
        F.count_distinct("id").alias("reused_ids"),
        F.max("uses").alias("max_uses"),
        F.min("first_use").alias("first_use_time"),
        F.max("last_use").alias("last_use_time"),
    )


def _in_period(policy: FraudPolicy) -> Column:
    return F.col("event_date") >= policy.period_start


def _aggregate_daily_cases(cases: DataFrame, *aggregates: Column) -> DataFrame:
    """Count `cases` and concatenate their formatted `times` per user and day.

    Pre-aggregating by day limits skew: the single task handling a user only has to combine daily results.
    """
    timestamp = F.timestamp_millis("time_ms")
    return cases.groupBy("distinct_id", F.to_date(timestamp).alias("day")).agg(
        F.count("*").alias("cases"),
        _concat_distinct(F.date_format(timestamp, TIMESTAMP_SECONDS_FORMAT)).alias(
            "times"
        ),
        *aggregates,
    )


def _concat_distinct(column: Column) -> Column:
    """Aggregate distinct values into a comma-separated string in ascending order."""
    return F.array_join(F.sort_array(F.collect_set(column)), ", ")
