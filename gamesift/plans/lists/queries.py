"""Queries for the temporary user list and published profile updates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.operators.markers import MARKERS, explode_batch_updates
from gamesift.plans.lists import jobs
from gamesift.plans.snapshot import NOW, set_up_trial_run


def temporary_users_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the temporary user list after today's run, flagging newly added users."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.refresh_temporary_users(inputs, warehouse, now)
    existing_users = inputs.user_list("temp_users").groupBy("distinct_id").count()
    joined = warehouse["temp_users"].read().join(existing_users, "distinct_id", "left")
    return joined.select("distinct_id", F.isnull("count").alias("is_new"))


def cohort_marker_batches(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the profile update and its batch for each stored fraudster and temporary user."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    for list_name in MARKERS:
        jobs.publish_list(inputs, warehouse, list_name, now)
    return explode_batch_updates(warehouse["marker_outbox"].read())
