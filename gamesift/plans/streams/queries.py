"""Queries that return each stream's output after it has processed the full snapshot."""

from pyspark.sql import DataFrame, SparkSession

from gamesift.plans.snapshot import set_up_trial_run
from gamesift.plans.streams import jobs
from gamesift.streaming.runner import Pace, StreamJob

FINAL_RUN_TRIGGER = Pace(is_final=True, bytes_per_batch=16 << 30)


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events from the export, excluding late arrivals."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.ingest_events(inputs, warehouse)
    return warehouse["collected_events"].read().drop("event_date")


def stream_minute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute windows whose on-time event count exceeds a rule's threshold."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.ingest_events(inputs, warehouse)
    jobs.alert_on_minutes(inputs, warehouse, FINAL_RUN_TRIGGER)
    return StreamJob(warehouse, "minute_alerts").read_output()


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute alerts sent under cooldowns of two minutes, five minutes and two hours."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.ingest_events(inputs, warehouse)
    jobs.alert_on_minutes(inputs, warehouse, FINAL_RUN_TRIGGER)
    jobs.send_with_cooldown(inputs, warehouse)
    return StreamJob(warehouse, "alert_outbox").read_output()


def stream_sliding_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-minute sliding windows whose affected user count exceeds a rule's threshold."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.alert_on_users(inputs, warehouse, FINAL_RUN_TRIGGER)
    return StreamJob(warehouse, "user_alerts").read_output()


def stream_temporary_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the privacy screen views followed by a state restore on the same device within two minutes."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.spot_temporary_users(inputs, warehouse, FINAL_RUN_TRIGGER)
    return warehouse["temporary_user_matches"].read()
