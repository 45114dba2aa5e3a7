"""Queries for individual fraud patterns, fraud lists and fraud reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gamesift.operators.filters import filter_to_users
from gamesift.operators.fraud import (
    balance_patterns,
    daily_patterns,
    purchase_patterns,
    reports,
)
from gamesift.operators.fraud.conviction import identify_fraudsters, merge_manual_flags
from gamesift.operators.fraud.daily_patterns import (
    PatternFactory,
    evaluate_pattern,
    evaluate_patterns,
)
from gamesift.operators.fraud.scorecard import SCORE_COLUMNS, select_scoring_population
from gamesift.plans.fraud import jobs
from gamesift.plans.snapshot import NOW, set_up_trial_run
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import materialize


def fraud_fast_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who reached chapter 20 on their install day without paying."""
    return evaluate_pattern(
        *_load_events_and_population(spark, data_dir), daily_patterns.fast_progression
    )


def fraud_excessive_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who exceeded the game's harvest limit on three or more days."""
    return evaluate_pattern(
        *_load_events_and_population(spark, data_dir), daily_patterns.excessive_harvests
    )


def fraud_rapid_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who advanced many chapters in a day with little spending."""
    return evaluate_pattern(
        *_load_events_and_population(spark, data_dir), daily_patterns.rapid_chapters
    )


def fraud_privacy_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who never got past the privacy screen."""
    return evaluate_pattern(
        *_load_events_and_population(spark, data_dir),
        daily_patterns.privacy_abandonment
    )


def fraud_balance_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with an out-of-range balance, returning one row per player and `violation` type."""
    patterns = {
        "high": daily_patterns.high_balance,
        "negative": daily_patterns.negative_balance,
    }
    findings = evaluate_patterns(
        *_load_events_and_population(spark, data_dir), list(patterns.values())
    )
    violations = findings.toDF("distinct_id", *patterns).unpivot(
        "distinct_id", None, "violation", "evidence"
    )
    return violations.dropna(subset="evidence").select(
        "distinct_id", "violation", "evidence.*"
    )


def fraud_balance_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players whose balance jumped without a matching reward."""
    return balance_patterns.detect_balance_jumps(
        _load_hinted_events(spark, data_dir, daily_patterns.balance_swing)
    )


def fraud_tutorial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who had a high balance during the tutorial without paying."""
    return balance_patterns.high_tutorial_balance(
        _load_hinted_events(spark, data_dir, daily_patterns.tutorial_peak)
    )


def fraud_penny_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with purchases priced at 0.01."""
    return evaluate_pattern(
        *_load_events_and_population(spark, data_dir), daily_patterns.penny_purchases
    )


def fraud_rapid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with Apple purchases only seconds apart."""
    events, population = _load_events_and_population(spark, data_dir)
    return filter_to_users(purchase_patterns.rapid_purchases(events), population)


def fraud_purchase_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with purchases that have no preceding click."""
    events, population = _load_events_and_population(spark, data_dir)
    return filter_to_users(
        purchase_patterns.detect_purchase_flow_anomalies(events), population
    )


def fraud_refund_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Android players who had more than 25% of their orders refunded."""
    store_orders = Inputs(spark, data_dir).read("store_orders")
    events, population = _load_events_and_population(spark, data_dir)
    return filter_to_users(
        purchase_patterns.refund_abuse(events, store_orders), population
    )


def fraud_first_chapter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with multiple purchases in chapter 1."""
    return purchase_patterns.detect_first_chapter_purchases(
        *_load_events_and_population(spark, data_dir)
    )


def fraud_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who redeemed the same store transaction multiple times."""
    events, population = _load_events_and_population(spark, data_dir)
    return filter_to_users(
        purchase_patterns.detect_duplicate_transactions(events), population
    )


def fraud_scorecard(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return each suspect's fifteen fraud flags and offer-wall cheater status."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.rebuild_suspects(inputs, warehouse, now)
    return warehouse["potential_fraudsters"].read().select(*SCORE_COLUMNS)


def offerwall_cheaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspects' IDs and matched patterns for reporting to the partners who were paid for acquiring them."""
    return reports.build_partner_report(jobs.find_suspects(Inputs(spark, data_dir)))


def fraud_daily_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the daily fraud job and return the confirmed fraudsters."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.run_fraud_day(inputs, warehouse, now)
    return warehouse["fraudsters"].read()


def fraud_list_diff(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the users that today's run would add to, remove from or keep on the stored fraud lists."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.stage_fraud_lists(inputs, warehouse, now)
    return warehouse["fraud_list_changes"].read()


def fraud_dashboard(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return fraud list sizes and fraudster counts by day, flag, detection, platform and country."""
    inputs = Inputs(spark, data_dir)
    return reports.build_dashboard_panels(
        *_find_fraudsters_and_suspects(inputs, now), inputs.players, now.date()
    )


def recent_fraudsters(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the 1,000 most recently listed fraudsters."""
    inputs = Inputs(spark, data_dir)
    return reports.get_latest_fraudsters(
        *_find_fraudsters_and_suspects(inputs, now), inputs.players
    )


def _load_events_and_population(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.events, select_scoring_population(
        inputs.players, inputs.user_list("exclusion")
    )


def _load_hinted_events(
    spark: SparkSession, data_dir: str, hint_pattern: PatternFactory
) -> DataFrame:
    events, population = _load_events_and_population(spark, data_dir)
    hints = materialize(
        evaluate_patterns(events, population, [hint_pattern]).toDF(
            "distinct_id", "hint"
        ),
        "hints",
    )
    return daily_patterns.filter_events_by_hint(events, hints, "hint")


def _find_fraudsters_and_suspects(
    inputs: Inputs, now: datetime
) -> tuple[DataFrame, DataFrame]:
    suspects = materialize(
        jobs.find_suspects(inputs).select(*SCORE_COLUMNS), "suspects"
    )
    return (
        merge_manual_flags(
            identify_fraudsters(suspects, inputs.events),
            inputs.user_list("fraudsters"),
            now,
        ),
        suspects,
    )
