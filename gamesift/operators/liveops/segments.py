"""Expected live-ops segments for players and the segments actually served to their clients."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.json_values import (
    as_array,
    as_id,
    as_string,
    get_json_path,
    parse_json,
)
from gamesift.functions.text import is_blank, empty_to_null, trimmed
from gamesift.operators.events import TIE_BREAKERS, event_millis, has_user, is_event
from gamesift.operators.frames import with_column_evaluated_once
from gamesift.operators.ranking import latest_per_key
from gamesift.operators.temporal import asof_join

TASK_STARTED = "timed_board_task_started"
CONFIG_LOADED = "dynamic_configuration_loaded"
TASK_CONFIG_TYPE = "TimedBoardTaskFeatureConfigData"

# Eligibility criteria and thresholds for mission segmentation.
MAX_INACTIVE_DAYS = 45
MEDIAN_DAYS = 14
REGULAR_SPEND_DAYS = 5
MEDIUM_SPEND = (3_500, 5_500)
LATE_CHAPTER = 12


def compute_mission_segments(player_days: DataFrame, today: date) -> DataFrame:
    """Compute the mission segment of each recently active spender from a `player_days` rollup."""
    has_spend = F.col("total_credits_spent") > 0
    recency = F.count_if(has_spend).over(
        Window.partitionBy("distinct_id").orderBy(F.desc("event_date"))
    )
    recent_spend = F.when(
        has_spend & (F.col("recency") <= MEDIAN_DAYS), F.col("total_credits_spent")
    )
    chapter_date = F.when(F.col("last_chapter").isNotNull(), F.col("event_date"))
    return segment_spenders(
        player_days.withColumn("recency", recency)
        .groupBy("distinct_id")
        .agg(
            F.median(recent_spend).alias("median_spend"),
            F.count_if(has_spend).alias("spend_days"),
            F.max_by("last_chapter", chapter_date).alias("last_chapter"),
            F.datediff(F.lit(today), F.max("event_date")).alias("idle_days"),
        )
    )


def segment_spenders(players: DataFrame) -> DataFrame:
    """Segment recently active spenders using `median_spend`, `spend_days`, `last_chapter` and `idle_days`."""
    spenders = players.where(
        (F.col("spend_days") > 0) & (F.col("idle_days") <= MAX_INACTIVE_DAYS)
    )
    median_spend = F.col("median_spend")
    chapter = F.col("last_chapter")
    tier = F.when(median_spend > MEDIUM_SPEND[1], "mission_2").otherwise("mission_1")
    chapter_suffix = F.when(chapter >= LATE_CHAPTER, f"_chapter_{LATE_CHAPTER}").when(
        chapter < LATE_CHAPTER, ""
    )
    low_spend_segment = F.when(chapter >= LATE_CHAPTER, f"above_chapter_{LATE_CHAPTER}")
    segment = F.when(median_spend < MEDIUM_SPEND[0], low_spend_segment).when(
        F.col("spend_days") >= REGULAR_SPEND_DAYS, F.concat(tier, chapter_suffix)
    )
    return spenders.select(
        "distinct_id",
        F.coalesce(segment, F.lit("default")).alias("segment"),
        *spenders.columns[1:],
    )


def get_manual_segments(entries: DataFrame) -> DataFrame:
    """Return each user's latest non-blank segment from a manually maintained list."""
    latest = latest_per_key(
        entries.where(has_user() & ~is_blank("segment")), ["distinct_id"], ["entry_id"]
    )
    return latest.select("distinct_id", trimmed("segment").alias("segment"))


def timed_tasks(events: DataFrame) -> DataFrame:
    """Return deduplicated timed task start events for identified users."""
    task_starts = events.where(is_event(TASK_STARTED) & has_user())
    time_ms = event_millis().alias("time_ms")
    return task_starts.select(
        "distinct_id", time_ms, *TIE_BREAKERS, "goal_item_id_1", "tbt_snapshot"
    ).distinct()


def with_served_segment(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Add the parsed `snapshot`, its `live_ops_id`, `load_event_id` and `segment` to the output of `timed_tasks`.

    The segment in the task snapshot is unreliable, so it is only a fallback. The preferred source is the player's
    latest config load before the task, using the first active segment that matches this feature and live-ops id.
    """
    config_loads = events.where(is_event(CONFIG_LOADED)).select(
        "distinct_id", event_millis().alias("time_ms"), *TIE_BREAKERS, "active_segments"
    )
    joined = asof_join(tasks, config_loads, ["distinct_id"], TIE_BREAKERS, "load")
    parsed = with_column_evaluated_once(
        joined, "snapshot", parse_json(F.col("tbt_snapshot"))
    )
    snapshot = F.col("snapshot")
    live_ops_id = F.col("live_ops_id")

    def matches_task(entry: Column) -> Column:
        matches_live_ops_id = live_ops_id.isNull() | (
            as_id(get_json_path(entry, "liveops_id")) == live_ops_id
        )
        return (
            as_string(get_json_path(entry, "config_type")) == TASK_CONFIG_TYPE
        ) & matches_live_ops_id

    entries = F.filter(
        as_array(parse_json(F.col("load.active_segments"))), matches_task
    )
    loaded_segments = F.transform(
        entries,
        lambda entry: empty_to_null(as_string(get_json_path(entry, "liveops_segment"))),
    )
    return (
        with_column_evaluated_once(
            parsed, "live_ops_id", as_id(get_json_path(snapshot, "liveops_id"))
        )
        .withColumn("load_event_id", F.col("load.event_id"))
        .withColumn(
            "segment",
            F.coalesce(
                F.get(loaded_segments, 0),
                as_string(get_json_path(snapshot, "config_segment")),
            ),
        )
        .drop("load")
    )
