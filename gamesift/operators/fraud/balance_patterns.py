"""Fraud patterns that depend on the order of a player's balance events.

These detectors sort all input events. Pre-filtering with `filter_events_by_hint` on `balance_swing` or
`tutorial_peak` gives the same result and avoids sorting most of the event log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import any_of, is_true
from gamesift.functions.numbers import null_to_zero
from gamesift.operators.events import TIE_BREAKERS, event_millis
from gamesift.operators.fraud.daily_patterns import (
    has_balance,
    in_tutorial,
    rounded_credit_balance,
    rounded_metapoint_balance,
)
from gamesift.operators.fraud.policy import DEFAULT_POLICY, FraudPolicy
from gamesift.operators.metrics.rollups import player_chapter_days
from gamesift.operators.sequences import filter_by_neighbors

# A reward may be logged one event before the resulting balance change, or up to two events after.
REWARD_EVENT_OFFSETS = {"previous": -1, "next": 1, "next_but_one": 2}


def detect_balance_jumps(
    events: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return players with an excessive balance increase between consecutive events and no nearby reward event."""
    balances = events.where(
        (F.col("event_date") >= policy.period_start) & has_balance()
    ).select(
        "distinct_id",
        event_millis().alias("time_ms"),
        *TIE_BREAKERS,
        rounded_credit_balance().alias("credits"),
        rounded_metapoint_balance().alias("metapoints"),
        F.col("mp_event_name").contains("reward").alias("is_reward"),
    )
    # Duplicate events count as neighbors. Three copies are enough: only the first can be a jump, and it looks two ahead.
    capped_copy_count = F.least(F.count("*"), F.lit(3)).cast("int").alias("copies")
    balances = balances.groupBy(*balances.columns).agg(capped_copy_count)
    balances = balances.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))

    def balance_delta(column: str) -> Column:
        return F.col(column) - null_to_zero(F.col("previous")[column])

    is_jump = (balance_delta("credits") > policy.max_credit_rise) | (
        balance_delta("metapoints") > policy.max_metapoint_rise
    )
    has_nearby_reward = F.col("is_reward") | any_of(
        is_true(F.col(name)["is_reward"]) for name in REWARD_EVENT_OFFSETS
    )
    jumps = filter_by_neighbors(
        balances,
        keys=["distinct_id"],
        tie_breakers=TIE_BREAKERS,
        fields=["credits", "metapoints", "is_reward"],
        offsets=REWARD_EVENT_OFFSETS,
        condition=F.col("previous").isNotNull() & is_jump & ~has_nearby_reward,
    )
    return jumps.groupBy("distinct_id").agg(
        F.count("*").alias("jumps"),
        F.timestamp_millis(F.min("time_ms")).alias("first_jump_time"),
        F.max(F.greatest(balance_delta("credits"), balance_delta("metapoints")))
        .try_cast("bigint")
        .alias("largest_jump"),
    )


def high_tutorial_balance(
    events: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return players with an excessive opening or closing credit balance for a tutorial chapter on any day.

    Players with purchase revenue in those chapter-days are excluded.
    """
    tutorial_events = events.where(
        (F.col("event_date") >= policy.period_start) & in_tutorial(policy)
    )
    opening_balance = F.col("first_credit_balance")
    closing_balance = F.col("last_credit_balance")
    high_balance_chapters = player_chapter_days(tutorial_events).where(
        (opening_balance > policy.max_tutorial_opening_credits)
        | (closing_balance > policy.max_tutorial_closing_credits)
    )
    return (
        high_balance_chapters.groupBy("distinct_id")
        .agg(
            F.max(opening_balance).alias("max_first_balance"),
            F.max(closing_balance).alias("max_last_balance"),
            F.max(F.greatest(opening_balance, closing_balance)).alias(
                "highest_balance"
            ),
            F.sum("purchase_revenue").alias("paid"),
        )
        .where(F.col("paid") == 0)
        .drop("paid")
    )
