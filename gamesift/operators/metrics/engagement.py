"""Active user counts, session metrics and audience breakdowns."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.numbers import null_to_zero, ratio, total
from gamesift.functions.text import null_to_unknown
from gamesift.operators import events as log
from gamesift.operators.events import has_user, is_event
from gamesift.operators.metrics.rollups import SESSION_GAP
from gamesift.operators.sequences import session_spans

POWER_USER_EVENTS = 100
WEEK, MONTH = 7, 30
PLATFORMS = ("Android", "Apple")


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Count events per player and day, flagging whether the player started a session or reached end of content."""
    is_end_of_content = is_event(log.NEW_CHAPTER) & (F.col("end_of_content") == 1)
    return (
        events.where(has_user())
        .groupBy("distinct_id", "event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.bool_or(is_event(log.SESSION_START)).alias("started_session"),
            F.bool_or(is_end_of_content).alias("ended_content"),
        )
    )


def get_session_days(events: DataFrame) -> DataFrame:
    """Return each player's active days, defined as days with a session start."""
    session_starts = events.where(is_event(log.SESSION_START) & has_user())
    return session_starts.select("distinct_id", "event_date").distinct()


def power_user_days(
    activity: DataFrame, power_user_threshold: int = POWER_USER_EVENTS
) -> DataFrame:
    """Return the player-days from `aggregate_daily_activity` whose event count exceeds the threshold."""
    return activity.where(F.col("event_count") > power_user_threshold).select(
        "distinct_id", "event_date", "event_count"
    )


def compute_daily_engagement(
    activity: DataFrame,
    dimensions: Sequence[str] = (),
    power_user_threshold: int = POWER_USER_EVENTS,
) -> DataFrame:
    """Compute users, DAU, events per user, power users and end-of-content users from `aggregate_daily_activity`."""
    return activity.groupBy("event_date", *dimensions).agg(
        F.count("*").alias("users"),
        F.count_if("started_session").alias("dau"),
        F.sum("event_count").alias("event_count"),
        ratio(F.sum("event_count"), F.count("*")).alias("events_per_user"),
        F.count_if(F.col("event_count") > power_user_threshold).alias("power_users"),
        F.count_if("ended_content").alias("end_of_content_users"),
    )


def compute_rolling_active_users(
    active_days: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute exact DAU, WAU, MAU and week-over-week retention as of each date in an inclusive range.

    Each rolling window counts a player once, on their last active day in that window. Identifying that day only
    requires the gap to the player's next active day. Players are therefore pre-aggregated into counts per day
    and gap, and only that small table is exploded across the windows.
    """
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("distinct_id").orderBy("event_date")
    )
    gap_counts = (
        active_days.withColumn(
            "gap", F.least(F.datediff(next_active_date, "event_date"), F.lit(MONTH + 1))
        )
        .groupBy("event_date", "gap")
        .agg(F.count("*").alias("players"))
    )
    age, gap = F.col("age"), F.col("gap")
    is_last_of_previous_week = age.between(WEEK + 1, 2 * WEEK) & (gap >= age - WEEK)
    metric_conditions = {
        "dau": age == 1,
        "wau": (age <= WEEK) & (gap > age),
        "mau": gap > age,
        "previous_users": is_last_of_previous_week,
        "retained_users": is_last_of_previous_week & (gap <= age),
    }
    active_counts = (
        gap_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(MONTH))))
        .groupBy(F.date_add("event_date", age).alias("as_of"))
        .agg(
            *(
                F.sum(F.when(condition, F.col("players"))).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    date_spine = active_days.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("as_of"))
    return (
        date_spine.join(active_counts, "as_of", "left")
        .fillna(0)
        .select(
            "as_of",
            "dau",
            "wau",
            "mau",
            ratio(F.col("dau"), F.col("mau")).alias("stickiness"),
            "previous_users",
            "retained_users",
            ratio(F.col("retained_users"), F.col("previous_users")).alias(
                "rolling_retention"
            ),
        )
    )


def estimate_active_users(events: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Count events and estimate distinct users per day and month, by platform and overall, without shuffling ids."""
    user_events = events.where(has_user()).select(
        F.col("event_date").alias("day"),
        F.trunc("event_date", "month").alias("month"),
        F.when(F.col("mp_os").isin(*PLATFORMS), F.col("mp_os"))
        .otherwise("Other")
        .alias("platform"),
        F.xxhash64("distinct_id").alias("user"),
    )
    grouping_sets = [["day", "platform"], ["day"], ["month", "platform"], ["month"]]
    estimates = user_events.groupingSets(grouping_sets, "day", "month", "platform").agg(
        F.count("*").alias("event_count"),
        F.approx_count_distinct("user", relative_error).alias("approx_users"),
    )
    return estimates.select(
        F.when(F.col("day").isNull(), "month").otherwise("day").alias("grain"),
        F.coalesce("day", "month").alias("period_start"),
        F.coalesce("platform", F.lit("All")).alias("platform"),
        "event_count",
        "approx_users",
    )


def compute_daily_sessions(
    events: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate sessions by start date. The average duration excludes zero-length sessions."""
    timestamped_events = events.where(has_user()).withColumn(
        "time_ms", log.event_millis()
    )
    sessions = (
        session_spans(timestamped_events, ["distinct_id"], session_gap)
        .groupBy("distinct_id", "session")
        .agg(
            F.to_date(F.timestamp_millis(F.min("first_ms"))).alias("session_date"),
            (F.max("last_ms") - F.min("first_ms")).alias("length_ms"),
        )
    )
    nonzero_session_count = F.count_if(F.col("length_ms") > 0)
    return sessions.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("distinct_id").alias("users"),
        nonzero_session_count.alias("timed_sessions"),
        ratio(F.sum("length_ms"), nonzero_session_count * 60_000).alias(
            "avg_session_minutes"
        ),
    )


def summarize_audience(
    events: DataFrame, players: DataFrame, active_since: date, top_countries: int = 20
) -> DataFrame:
    """Summarize players, recently active players, recent events and average LTV by platform and by country."""
    user_totals = events.groupBy("distinct_id").agg(
        F.count_if(F.col("event_date") >= active_since).alias("recent_events"),
        F.sum(log.revenue()).alias("revenue"),
    )
    breakdown = (
        players.join(user_totals, "distinct_id", "left")
        .withColumns(
            {
                "platform": null_to_unknown("first_platform"),
                "country": null_to_unknown("first_country"),
            }
        )
        .unpivot(
            ["recent_events", "revenue"], ["platform", "country"], "dimension", "label"
        )
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("recent_events") > 0).alias("active_users"),
            total("recent_events").alias("recent_events"),
            ratio(F.sum(null_to_zero("revenue")), F.count("*")).alias("avg_ltv"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("dimension").orderBy(F.desc("users"), "label")
    )
    is_included = (F.col("dimension") == "platform") | (F.col("rank") <= top_countries)
    return breakdown.withColumn("rank", rank).where(is_included).drop("rank")
