"""Queries for player segments and audits of the configurations served to players."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gamesift.operators.filters import ACTIVITY_EXCLUSIONS
from gamesift.operators.liveops import segments
from gamesift.operators.liveops.verdicts import AUDIT_KEY, summarize_mismatches
from gamesift.operators.metrics.rollups import player_days
from gamesift.plans.liveops import jobs
from gamesift.plans.snapshot import NOW, set_up_trial_run
from gamesift.sources.inputs import Inputs


def assign_segments(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Assign a mission segment to each recently active spender."""
    return segments.compute_mission_segments(
        player_days(Inputs(spark, data_dir).events), now.date()
    )


def resolve_active_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each timed task to the preceding configuration load and the segment it assigned to the player."""
    events = Inputs(spark, data_dir).events
    tasks = segments.with_served_segment(segments.timed_tasks(events), events)
    return tasks.select(
        "event_id", "distinct_id", "load_event_id", "live_ops_id", "segment"
    )


def audit_mission_config(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Check each player's missions against their spend-based segment."""
    return _audit(spark, data_dir, "missions", now)


def audit_race_config(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Check each player's race target and prizes against their manually assigned segment."""
    return _audit(spark, data_dir, "race", now)


def audit_timed_task_config(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Check each player's first timed task against their manually assigned segment and its goal item."""
    return _audit(spark, data_dir, "timed_tasks", now)


def config_audit_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the audit verdicts for all three features, with totals per live-ops ID."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.audit_configuration(inputs, warehouse, now.date())
    verdicts = warehouse["config_verdicts"].read()
    return verdicts.select(
        "feature",
        "live_ops_id",
        "distinct_id",
        "verdict",
        "is_difference",
        "segments_only_verdict",
        "audited_users",
        "differing_users",
    )


def config_mismatch_summary(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Summarize mismatches between served and expected values by feature, segment and field."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.audit_configuration(inputs, warehouse, now.date())
    return summarize_mismatches(warehouse["config_verdicts"].read())


def _audit(
    spark: SparkSession, data_dir: str, feature: str, now: datetime
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    verdicts = jobs.audit_feature(
        inputs,
        feature,
        inputs.events,
        inputs.user_list(*ACTIVITY_EXCLUSIONS),
        now.date(),
    )
    return verdicts.select(*AUDIT_KEY, "verdict", "differences")
