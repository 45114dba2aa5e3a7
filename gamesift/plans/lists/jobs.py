"""Jobs that maintain and publish user lists."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.times import timestamp_literal, to_utc
from gamesift.operators.frames import union_all
from gamesift.operators.markers import MARKERS, build_marker_batches
from gamesift.operators.temporary_users import temporary_users
from gamesift.plans.steps import Report
from gamesift.sources.inputs import Inputs
from gamesift.sources.warehouse import Warehouse


def load_current_list(
    inputs: Inputs, warehouse: Warehouse, list_name: str
) -> DataFrame:
    """Read a user list from the warehouse, falling back to the raw list if no job has written it yet."""
    return warehouse[list_name].read_or(inputs.user_list(list_name))


def get_listed_users(
    inputs: Inputs, warehouse: Warehouse, list_names: Sequence[str]
) -> DataFrame:
    """Return the user IDs currently on any of the given lists."""
    return union_all(
        load_current_list(inputs, warehouse, name).select("distinct_id")
        for name in list_names
    )


def refresh_temporary_users(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime, days_back: int = 2
) -> Report:
    """Append new temporary IDs from the raw list and recent events to `temp_users`, then publish the full list."""
    table = warehouse["temp_users"]
    raw_list = inputs.user_list("temp_users").dropna(subset="distinct_id")
    table.append_new(
        raw_list.groupBy("distinct_id").agg(F.min("inserted_at").alias("inserted_at")),
        ["distinct_id"],
    )
    recent_events = inputs.events.where(
        F.col("event_date") >= to_utc(run_time).date() - timedelta(days=days_back)
    )
    detected_users = temporary_users(recent_events).withColumn(
        "inserted_at", timestamp_literal(run_time)
    )
    rows_inserted = table.append_new(detected_users, ["distinct_id"])
    return {
        "inserted": rows_inserted,
        **publish_list(inputs, warehouse, "temp_users", run_time),
    }


def publish_list(
    inputs: Inputs, warehouse: Warehouse, list_name: str, run_time: datetime
) -> Report:
    """Append batched profile updates for all users on a list to `marker_outbox`, one row per vendor request."""
    if list_name not in MARKERS:
        raise ValueError(
            f"list {list_name!r} has no marker; choose from {sorted(MARKERS)}"
        )
    batches = build_marker_batches(
        load_current_list(inputs, warehouse, list_name), list_name, run_time
    )
    return {"batches": warehouse["marker_outbox"].append_new(batches, ["batch_id"])}
