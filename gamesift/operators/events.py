"""Shared definitions for the wide event log: event names, timestamps, ordering and revenue rules."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamesift.functions.numbers import to_money, null_to_zero

AD_REVENUE = "rewarded_video_revenue_from_impression_data"
BUBBLE_PURCHASE = "bubble_purchase"
GENERATION = "generation"
HARVEST = "rewards_harvest_collect"
MERGE = "merge"
NEW_CHAPTER = "scapes_tasks_new_chapter"
ONBOARDING_COMPLETED = "onboarding_completed"
PRIVACY_AGREED = "click_privacy_popup_agree"
PRIVACY_SHOWN = "impression_privacy"
PURCHASE = "purchase_successful"
PURCHASE_CLICK = "purchase_click"
PURCHASE_FAILED = "purchase_failed"
SCREEN_VIEWED = "screen_viewed"
SESSION_START = "session_start"
STATE_RESTORED = "impression_restore_user_state_by_device_id"
STORE_SHOWN = "impression_store"
ERROR_PREFIX = "impression_error_"

# Many events share the same millisecond timestamp; these columns break ties, nulls first.
TIE_BREAKERS = ("counter_per_session_game_side", "event_id")
EVENT_ORDER = ("res_timestamp", *TIE_BREAKERS)
MILLIS_PER_DAY = 86_400_000
COUNTER_BITS = 35

# Test purchases are made at this price or in this currency.
PENNY_PRICE = 0.01
TEST_CURRENCY = "UAH"


def is_event(*names: str) -> Column:
    return F.col("mp_event_name").isin(*names)


def has_user() -> Column:
    return F.col("distinct_id").isNotNull()


def event_millis() -> Column:
    """Return the event time in epoch milliseconds."""
    return F.col("res_timestamp").cast("bigint")


def event_time() -> Column:
    return F.timestamp_millis(event_millis())


def is_paid_purchase() -> Column:
    """Check whether the event is a successful, non-test purchase with a non-null price and currency."""
    is_non_test = (F.col("price_original") != PENNY_PRICE) & (
        F.col("currency") != TEST_CURRENCY
    )
    return is_event(PURCHASE) & is_non_test


def revenue() -> Column:
    """Return the event's purchase or ad revenue in USD, or null for other events."""
    return to_money(
        F.when(is_paid_purchase(), F.col("price_usd")).when(
            is_event(AD_REVENUE), F.col("revenue")
        )
    )


def packed_sort_key() -> dict[str, Column]:
    """Pack event order into one numeric key, `place`, comparable within the same `time_block` and `counter_block`.

    Hash aggregation requires fixed-width buffer values, and the widest type, decimal, holds 126 bits. These store
    the time of day, the low bits of the counter and the full event ID. The block columns hold the rest of the
    timestamp and counter, and rarely vary within a day.
    """
    time_of_day = F.pmod(event_millis(), F.lit(MILLIS_PER_DAY))
    counter, event_id = map(F.col, TIE_BREAKERS)
    high_bits = F.shiftleft(time_of_day, COUNTER_BITS) + F.pmod(
        null_to_zero(counter), F.lit(1 << COUNTER_BITS)
    )
    return {
        "time_block": F.col("res_timestamp") - time_of_day,
        "counter_block": F.shiftright(counter, COUNTER_BITS),
        "place": high_bits * F.lit(Decimal(2**64)) + event_id,
    }


def last_non_null(value: Column) -> Column:
    """Return an aggregate expression for the last non-null value in event order."""
    return F.max_by(value, F.when(value.isNotNull(), F.struct(*EVENT_ORDER)))
