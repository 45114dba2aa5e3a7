"""Reconciliation of game client events against the store, the ad network and the error feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import first_matching_label
from gamesift.functions.numbers import multiply_money, sum_money, null_to_zero, total
from gamesift.functions.text import null_to_unknown
from gamesift.operators import events as log
from gamesift.operators.events import is_event
from gamesift.operators.frames import broadcast_if_small, union_all
from gamesift.operators.temporal import nearest_join
from gamesift.sources.scratch import materialize

CHARGED = "Charged"
REFUNDS = ("Refund", "Partial refund")


def aggregate_store_sales(store_orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate deduplicated charges and refunds, with exact USD totals, per day, product and buyer country.

    Each row is converted at the `written_rate` for its date. Rows missing an amount or exchange rate are counted
    in `unconverted_rows` and excluded from the USD totals.
    """
    is_charge = F.col("financial_status") == CHARGED
    amount_usd = F.col("usd")
    rates = rates.withColumnsRenamed(
        {"day": "order_charged_date", "currency": "currency_of_sale"}
    )
    return (
        store_orders.where(F.col("financial_status").isin(CHARGED, *REFUNDS))
        .distinct()
        .join(
            broadcast_if_small(rates),
            ["order_charged_date", "currency_of_sale"],
            "left",
        )
        .withColumn(
            "usd",
            multiply_money(
                F.col("charged_amount").cast("string"), F.col("written_rate")
            ),
        )
        .groupBy(
            "order_charged_date",
            *(
                null_to_unknown(name).alias(name)
                for name in ("sku_id", "country_of_buyer")
            )
        )
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.count_if(~is_charge).alias("refunds"),
            F.count_if(amount_usd.isNull()).alias("unconverted_rows"),
            total(F.when(is_charge, amount_usd)).alias("gross_usd"),
            total(F.when(~is_charge, amount_usd)).alias("refund_usd"),
            total(amount_usd).alias("net_usd"),
        )
    )


def purchases_against_store(
    events: DataFrame, store_orders: DataFrame, rates: DataFrame
) -> DataFrame:
    """Reconcile client purchases with Android store charges in USD, returning one row per order in either source.

    `rates` has one `usd_rate` per `day` and `currency`. If any charge of an order cannot be converted, its
    store amount is null rather than understated.
    """
    client_purchases = (
        events.where(is_event(log.PURCHASE) & F.col("google_order_number").isNotNull())
        .select(
            F.col("google_order_number").alias("order_number"),
            *log.EVENT_ORDER,
            "distinct_id",
            "price_usd"
        )
        .distinct()
        .groupBy("order_number")
        .agg(
            F.count("*").alias("client_events"),
            F.min(F.struct(*log.EVENT_ORDER, "distinct_id", "price_usd")).alias(
                "first"
            ),
        )
    )
    amount_usd = F.col("charged_amount") * F.col("usd_rate")
    store_charges = (
        store_orders.where(F.col("financial_status") == CHARGED)
        .distinct()
        .withColumnsRenamed(
            {"order_charged_date": "day", "currency_of_sale": "currency"}
        )
        .join(rates, ["day", "currency"], "left")
        .groupBy("order_number")
        .agg(
            F.count("*").alias("charges"),
            F.when(F.count(amount_usd) == F.count("*"), F.sum(amount_usd)).alias(
                "store_usd"
            ),
        )
    )
    unmatched_conditions = {
        "client_only": F.col("charges").isNull(),
        "store_only": F.col("client_events").isNull(),
    }
    return client_purchases.join(store_charges, "order_number", "full_outer").select(
        "order_number",
        first_matching_label(unmatched_conditions, "matched").alias("status"),
        "first.distinct_id",
        null_to_zero("client_events").alias("client_events"),
        F.col("first.price_usd").alias("client_usd"),
        "store_usd",
        (F.col("store_usd") - F.col("first.price_usd")).alias("difference_usd"),
    )


def ads_against_network(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Reconcile impressions and ad revenue per user and day between the client and the ad network."""
    client_ads = events.where(is_event(log.AD_REVENUE)).select(
        "distinct_id", "event_date", "revenue", F.lit(True)
    )
    network_ads = impressions.select(
        "user_id", "impression_date", "revenue", F.lit(False)
    )
    is_client = F.col("is_client")
    daily_totals = (
        union_all(
            df.toDF("distinct_id", "revenue_date", "revenue", "is_client")
            for df in (client_ads, network_ads)
        )
        .where(F.col("distinct_id") != "")
        .groupBy("distinct_id", "revenue_date")
        .agg(
            F.count_if(is_client).alias("client_impressions"),
            F.count_if(~is_client).alias("network_impressions"),
            sum_money(F.when(is_client, F.col("revenue"))).alias("client_revenue"),
            sum_money(F.when(~is_client, F.col("revenue"))).alias("network_revenue"),
        )
    )
    unmatched_conditions = {
        "client_only": F.col("network_impressions") == 0,
        "network_only": F.col("client_impressions") == 0,
    }
    return daily_totals.select(
        "distinct_id",
        "revenue_date",
        first_matching_label(unmatched_conditions, "both").alias("status"),
        "client_impressions",
        "network_impressions",
        "client_revenue",
        "network_revenue",
        (F.col("network_revenue") - F.col("client_revenue")).alias("difference"),
    )


def join_errors_to_nearest_event(
    errors: DataFrame, events: DataFrame, tolerance: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Join each collected error to the same player's nearest non-error game event within `tolerance`."""
    timestamped_errors = errors.select(
        "event_id", "distinct_id", F.unix_millis("event_timestamp")
    )
    errors = materialize(
        timestamped_errors.toDF("error_id", "distinct_id", "time_ms"), "errors"
    )
    non_error_events = events.where(
        ~F.col("mp_event_name").startswith(log.ERROR_PREFIX)
    ).select(
        "distinct_id", log.event_millis().alias("time_ms"), "event_id", "mp_event_name"
    )
    return nearest_join(
        errors, non_error_events, ["distinct_id"], ["event_id"], "nearest", tolerance
    ).select(
        "error_id",
        "distinct_id",
        F.timestamp_millis("time_ms").alias("error_time"),
        F.col("nearest.event_id").alias("matched_event_id"),
        F.col("nearest.mp_event_name").alias("matched_event_name"),
        (F.col("nearest.time_ms") - F.col("time_ms")).alias("offset_ms"),
    )
