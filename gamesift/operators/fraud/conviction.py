"""Build the list of confirmed fraudsters from scored suspects."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import any_of
from gamesift.functions.times import timestamp_literal
from gamesift.operators.events import PENNY_PRICE, PURCHASE, has_user, is_event
from gamesift.operators.filters import STUDIO_COUNTRIES, is_country_not_in
from gamesift.operators.fraud.policy import (
    DEFAULT_POLICY,
    FLAGS,
    PATTERNS,
    FraudPolicy,
    PlatformPolicy,
)


def identify_fraudsters(
    suspects: DataFrame, events: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the suspects who meet their platform's fraud criteria, with their flags."""
    earliest_cutoff = min(
        platform_policy.cutoff for platform_policy in policy.platforms
    )
    last_purchases = (
        events.where(is_event(PURCHASE) & (F.col("price_original") != PENNY_PRICE))
        .where(F.col("event_date") >= earliest_cutoff)
        .groupBy("distinct_id")
        .agg(F.max("event_date").alias("last_purchase_date"))
    )
    return (
        suspects.where(is_country_not_in(STUDIO_COUNTRIES, "first_country"))
        .join(last_purchases, "distinct_id", "left")
        .where(
            any_of(
                _meets_fraud_criteria(platform_policy, policy)
                for platform_policy in policy.platforms
            )
        )
        .select("distinct_id", *FLAGS)
    )


def merge_manual_flags(
    detected_fraudsters: DataFrame, previous_fraudsters: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge the fraudsters detected in this run with all manually flagged users from the previous list.

    Users who were on the previous list keep their earliest `inserted_at`.
    """
    existing_users = (
        previous_fraudsters.where(has_user())
        .groupBy("distinct_id")
        .agg(
            F.bool_or(F.col("manual_flag") == 1).alias("is_manual"),
            F.min("inserted_at").alias("since"),
        )
    )
    return (
        detected_fraudsters.withColumn("is_convicted", F.lit(True))
        .join(existing_users, "distinct_id", "full_outer")
        .where(F.col("is_convicted") | F.col("is_manual"))
        .select(
            "distinct_id",
            F.col("is_manual").cast("int").alias("manual_flag"),
            *FLAGS,
            F.coalesce("since", timestamp_literal(run_time)).alias("inserted_at"),
        )
        .fillna(0)
    )


def _meets_fraud_criteria(
    platform_policy: PlatformPolicy, policy: FraudPolicy
) -> Column:
    def has_any_flag(patterns: Iterable[str]) -> Column:
        return F.array_contains(
            F.array(F.lit(0), *(f"{pattern}_flag" for pattern in patterns)), 1
        )

    ignored_patterns = {*policy.supporting_patterns, *platform_policy.ignored}
    is_recent = (
        F.greatest("install_date", "last_purchase_date") >= platform_policy.cutoff
    )
    has_qualifying_flag = F.when(
        is_recent, has_any_flag(policy.conclusive_patterns)
    ).otherwise(
        has_any_flag(pattern for pattern in PATTERNS if pattern not in ignored_patterns)
    )
    return (F.col("first_platform") == platform_policy.platform) & has_qualifying_flag
