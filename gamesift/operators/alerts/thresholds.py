"""Windowed event and user counts, checked against rule thresholds.

Any number of polls can be replayed at once by assigning each event to the few polls whose windows contain it.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.numbers import floor_div, percent
from gamesift.functions.times import epoch_millis, to_millis
from gamesift.operators.alerts.rules import match_rules
from gamesift.operators.events import ERROR_PREFIX, event_time, has_user
from gamesift.operators.ranking import collect_smallest_values

MINUTE_MS = 60_000
COUNT_POLL_INTERVAL = timedelta(minutes=2)
USER_POLL_INTERVAL = timedelta(minutes=10)
USER_WINDOW = timedelta(minutes=15)


def count_events_per_minute(
    events: DataFrame,
    sample_size: int = 3,
    sample_columns: Sequence[str] = ("distinct_id", "properties"),
) -> DataFrame:
    """Return the `event_count` per event name and minute, with the earliest events as `sample_events`."""
    group_keys = ["event_name", "minute_start"]
    bucketed = events.withColumn(
        "minute_start", F.date_trunc("minute", "event_timestamp")
    )
    sample = F.struct("event_timestamp", "event_id", *sample_columns)
    counts = bucketed.groupBy(*group_keys).agg(F.count("*").alias("event_count"))
    return counts.join(
        collect_smallest_values(
            bucketed, group_keys, sample, sample_size, "sample_events"
        ),
        group_keys,
    )


def find_minute_breaches(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rows from `count_events_per_minute` that exceed a rule's threshold."""
    joined = counts.join(
        rules.select("rule_id", "event_name", "threshold", "alert_channel"),
        "event_name",
    )
    return joined.where(F.col("event_count") > F.col("threshold"))


def add_rule_breach_totals(breaches: DataFrame) -> DataFrame:
    """Add the total and peak event count across each rule's breaches to the output of `find_minute_breaches`."""
    aggregates = F.sum("event_count").alias("rule_total"), F.max("event_count").alias(
        "rule_peak"
    )
    return breaches.join(breaches.groupBy("rule_id").agg(*aggregates), "rule_id")


def find_trailing_window_breaches(
    events: DataFrame,
    rules: DataFrame,
    first_poll: datetime,
    last_poll: datetime,
    interval: timedelta = COUNT_POLL_INTERVAL,
) -> DataFrame:
    """Return the polls at which the event count in a rule's trailing window exceeds its threshold.

    The window is extended by one minute for late events. Collected events have whole-second timestamps, so they
    are pre-aggregated to one count per name and second.
    """
    lookback_ms = (F.col("window_minutes").cast("bigint") + 1) * MINUTE_MS
    event_ms = F.unix_millis("event_timestamp")
    return (
        events.groupBy("event_name", "event_timestamp")
        .agg(F.count("*").alias("event_count"))
        .join(rules, "event_name")
        .withColumn(
            "poll_ms",
            _explode_poll_times(
                event_ms, event_ms + lookback_ms, first_poll, last_poll, interval
            ),
        )
        .groupBy(
            "rule_id",
            F.timestamp_millis("poll_ms").alias("poll_time"),
            F.timestamp_millis(F.col("poll_ms") - lookback_ms).alias("window_start"),
            "event_name",
            "threshold",
            "alert_channel",
        )
        .agg(F.sum("event_count").alias("event_count"))
        .where(F.col("event_count") > F.col("threshold"))
    )


def find_distinct_user_breaches(
    events: DataFrame,
    rules: DataFrame,
    first_poll: datetime,
    last_poll: datetime,
    interval: timedelta = USER_POLL_INTERVAL,
    window: timedelta = USER_WINDOW,
) -> DataFrame:
    """Return the polls at which a rule's distinct user count over the trailing window exceeds its threshold.

    `events` has the columns `name`, `user`, `time` and `loaded_at`. Each poll counts only events already loaded.
    """
    event_ms = F.unix_millis("time")
    loaded_ms = -floor_div(-F.unix_micros("loaded_at"), 1000)
    polls = _explode_poll_times(
        F.greatest(event_ms + 1, loaded_ms),
        event_ms + to_millis(window),
        first_poll,
        last_poll,
        interval,
    )
    return (
        match_rules(events.dropna(subset="user"), rules, "name")
        .withColumn("poll_ms", polls)
        .groupBy(
            "rule_id",
            F.timestamp_millis("poll_ms").alias("poll_time"),
            "threshold",
            "alert_channel",
        )
        .agg(F.count_distinct("user").alias("user_count"))
        .where(F.col("user_count") > F.col("threshold"))
    )


def compute_error_user_share(
    events: DataFrame, prefix: str = ERROR_PREFIX
) -> DataFrame:
    """Compute the percentage of each hour's active users affected by each error."""
    name = F.col("mp_event_name")
    # Every event is also counted under a null name, which serves as the rollup across all events.
    names = F.when(name.startswith(prefix), F.array(name, F.lit(None))).otherwise(
        F.array(F.lit(None))
    )
    active_users = F.max(F.when(name.isNull(), F.col("affected_users"))).over(
        Window.partitionBy("hour_start")
    )
    return (
        events.where(has_user())
        .withColumn("mp_event_name", F.explode(names))
        .groupBy(
            F.date_trunc("hour", event_time()).alias("hour_start"), "mp_event_name"
        )
        .agg(F.count_distinct("distinct_id").alias("affected_users"))
        .withColumn("active_users", active_users)
        .withColumn(
            "affected_pct", percent(F.col("affected_users"), F.col("active_users"))
        )
        .where(name.isNotNull())
    )


def _explode_poll_times(
    earliest_ms: Column,
    latest_ms: Column,
    first_poll: datetime,
    last_poll: datetime,
    interval: timedelta,
) -> Column:
    """Generate one row per scheduled poll time, in epoch milliseconds, within the inclusive bounds."""
    origin = epoch_millis(first_poll)
    step = to_millis(interval)
    first = origin + step * F.greatest(-floor_div(origin - earliest_ms, step), F.lit(0))
    last = F.least(latest_ms, F.lit(epoch_millis(last_poll)))
    return F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step))))
