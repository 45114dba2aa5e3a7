"""Ingest the event vendor's export: JSON lines of `{event, properties: {time, distinct_id, $insert_id, ...}}`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.json_values import (
    as_integer,
    as_string,
    get_json_path,
    parse_json,
)
from gamesift.functions.logic import build_struct
from gamesift.functions.text import empty_to_null
from gamesift.operators.frames import count_rows_by_value, with_column_evaluated_once
from gamesift.operators.ranking import first_per_key
from gamesift.sources.event_ids import build_id_index_entries, find_existing_ids
from gamesift.sources.scratch import Workspace
from gamesift.sources.tables import Table

# The declared schema of a line: each field's JSON path and type. All other properties are unconstrained.
LINE_SCHEMA = {
    "name": (("event",), as_string),
    "seconds": (("properties", "time"), as_integer),
    "user": (("properties", "distinct_id"), as_string),
    "insert_id": (("properties", "$insert_id"), as_string),
}
# Valid epoch seconds, covering the years 1 to 9999.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_event_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a row, with `is_valid` false unless it is a JSON object with a name and an integer time.

    Events without an insert ID fall back to a natural key of user, time and name.
    """
    fields = {
        name: convert(get_json_path(F.col("json"), *path))
        for name, (path, convert) in LINE_SCHEMA.items()
    }
    parsed_df = with_column_evaluated_once(
        with_column_evaluated_once(lines_df, "json", parse_json(F.col("raw_line"))),
        "line",
        build_struct(**fields),
    )
    name, seconds, user, insert_id = (F.col("line")[field] for field in LINE_SCHEMA)
    event_timestamp = F.when(
        seconds.between(*EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds)
    )
    natural_key = F.concat_ws("_", F.coalesce(user, F.lit("unknown")), seconds, name)
    return parsed_df.select(
        F.coalesce(empty_to_null(insert_id), natural_key).alias("event_id"),
        event_timestamp.alias("event_timestamp"),
        F.col("fetched_at").alias("inserted_at"),
        name.alias("event_name"),
        user.alias("distinct_id"),
        "line_id",
        "raw_line",
        (name.isNotNull() & event_timestamp.isNotNull()).alias("is_valid"),
    )


def mark_watched(parsed_df: DataFrame, watched: DataFrame) -> DataFrame:
    """Add an `is_wanted` flag marking valid lines whose `event_name` is in `watched`."""
    watched_names_df = watched.select(
        "event_name", F.lit(True).alias("is_wanted")
    ).distinct()
    return parsed_df.join(watched_names_df, "event_name", "left").withColumn(
        "is_wanted", F.col("is_valid") & F.col("is_wanted")
    )


def deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate overlapping fetches, keeping each event's earliest delivery, and project to the narrow schema."""
    return first_per_key(
        deliveries_df, ["event_id"], ["inserted_at", "line_id"]
    ).select(
        "event_id",
        "event_timestamp",
        "inserted_at",
        "event_name",
        "distinct_id",
        F.get_json_object("raw_line", "$.properties").alias("properties"),
        F.to_date("event_timestamp").alias("event_date"),
    )


def append_new_events(
    events: Table, id_index: Table, staged_df: DataFrame
) -> dict[str, int]:
    """Deduplicate and append the staged events whose IDs are not stored yet, and return their counts by event name.

    Index entries are written first, so a stored event is never missing from the ID index.
    """
    with Workspace(events.spark, "event-ids") as workspace:
        if events.exists():
            existing_ids_df = workspace.keep(
                find_existing_ids(events, id_index, staged_df, workspace), "seen"
            )
            staged_df = staged_df.join(existing_ids_df, "event_id", "left_anti")
        new_events_df = events.screen(deduplicate_deliveries(staged_df))
        if id_index.exists():
            id_index.append(build_id_index_entries(new_events_df))
        events.append(new_events_df)
        return count_rows_by_value(new_events_df, "event_name")
