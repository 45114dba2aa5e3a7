"""Queries that replay the alert rules over the full snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.times import EPOCH
from gamesift.operators.alerts.thresholds import (
    count_events_per_minute,
    compute_error_user_share,
    add_rule_breach_totals,
)
from gamesift.operators.alerts.tiers import QueryRule
from gamesift.operators.events import PURCHASE_FAILED, has_user, is_event
from gamesift.plans.alerts import jobs
from gamesift.plans.ingestion.jobs import collect_events
from gamesift.plans.ingestion.queries import collected_events
from gamesift.plans.snapshot import HISTORY_START, NOW, set_up_trial_run
from gamesift.sources.inputs import Inputs


def minute_event_counts(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return per-minute counts and sample IDs for each monitored event. Used to tune alert thresholds."""
    counts = count_events_per_minute(
        collected_events(Inputs(spark, data_dir), now), sample_columns=()
    )
    return counts.withColumn("sample_event_ids", F.col("sample_events.event_id")).drop(
        "sample_events"
    )


def detect_minute_anomalies(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the minutes whose collected event count exceeds a rule's threshold, with sample event IDs."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    collect_events(inputs, warehouse, HISTORY_START, now)
    jobs.detect_anomalies(inputs, warehouse, HISTORY_START, now)
    alerts = add_rule_breach_totals(warehouse["minute_alert_outbox"].read())
    sample_ids = F.col("sample_events.event_id").alias("sample_event_ids")
    return alerts.select(
        "rule_id",
        "minute_start",
        "event_name",
        "event_count",
        "threshold",
        sample_ids,
        "rule_total",
        "rule_peak",
    )


def poll_trailing_alerts(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the two-minute polls where the trailing-window event count breached a rule's threshold."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    collect_events(inputs, warehouse, HISTORY_START, now)
    jobs.poll_event_counts(inputs, warehouse, now, first_poll=HISTORY_START)
    alerts = warehouse["trailing_alert_outbox"].read()
    return alerts.select(
        "rule_id", "poll_time", "window_start", "event_name", "event_count", "threshold"
    )


def poll_distinct_user_alerts(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return distinct-user breaches per ten-minute poll, flagged as sent or suppressed by the cooldown."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.poll_user_counts(inputs, warehouse, now, first_poll=EPOCH)
    return (
        warehouse["user_alert_history"]
        .read()
        .select("rule_id", "poll_time", "user_count", "sent")
    )


def tiered_alerts_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the outcome per tiered rule and tier for each hour or day with matching events."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.run_tiered_alerts(inputs, warehouse, now, replay=True)
    return warehouse["tier_history"].read().drop("run_time")


def rule_query_alerts(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Run the four predefined event log checks and report which tiers fire."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    events = inputs.events
    failed_purchases = events.where(is_event(PURCHASE_FAILED) & has_user())
    checks = {
        "negative_credits": lambda: events.where(F.col("credit_balance") < 0).select(
            "event_id"
        ),
        "failed_payers": lambda: failed_purchases.groupBy("distinct_id").agg(
            F.count("*").alias("failure_count")
        ),
        "missing_users": lambda: events.agg(
            F.count_if(~has_user()).alias("null_count")
        ),
        "future_events": lambda: events.agg(
            F.count_if(F.col("event_date") > now.date()).alias("future_count")
        ),
    }
    jobs.run_query_rules(
        warehouse, [QueryRule(name, query) for name, query in checks.items()], now
    )
    return warehouse["query_rule_history"].read().drop("error", "run_time")


def affected_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of hourly active users affected by each error."""
    return compute_error_user_share(Inputs(spark, data_dir).events)
