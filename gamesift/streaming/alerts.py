"""Streaming alerts.

Late rows are filtered by their own arrival time, never by the watermark, so results do not depend on
micro-batch boundaries. Watermarks lag behind that cutoff and only serve to finalize windows and evict state.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gamesift.functions.times import to_duration_string, interval_literal
from gamesift.operators.alerts.rules import match_rules
from gamesift.operators.alerts.thresholds import USER_POLL_INTERVAL, USER_WINDOW
from gamesift.operators.events import event_time, has_user
from gamesift.streaming.clock import with_tick_watermark

MINUTE = timedelta(minutes=1)
GRACE_PERIOD = timedelta(minutes=5)
COOLDOWN_SECONDS = (120, 300, 7200)

BREACH_SCHEMA = (
    "rule_id bigint, minute_start timestamp, event_name string, event_count bigint"
)
SEND_COLUMNS = (
    "rule_id",
    "cooldown_seconds",
    "second",
    "event_count",
    "suppressed_before",
)
SEND_SCHEMA = "rule_id bigint, cooldown_seconds int, second bigint, event_count bigint, suppressed_before bigint"


def minute_alerts(
    events: DataFrame,
    rules: DataFrame,
    ticks: DataFrame,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return one row per rule and finalized one-minute window whose event count exceeds the rule's threshold.

    The state holds one count per rule and window.
    """
    arrival_cutoff = F.date_trunc("minute", "event_timestamp") + interval_literal(
        MINUTE + grace_period
    )
    matched = (
        events.where(F.col("inserted_at") <= arrival_cutoff)
        .join(rules.select("rule_id", "event_name", "threshold"), "event_name")
        .select(
            F.col("event_timestamp").alias("time"), "rule_id", "event_name", "threshold"
        )
    )
    watermarked = with_tick_watermark(matched, "time", ticks, grace_period)
    breaches = _filter_above_threshold(
        watermarked.groupBy(
            F.window("time", to_duration_string(MINUTE)), "rule_id", "event_name"
        )
    )
    return breaches.select(
        "rule_id",
        F.col("window.start").alias("minute_start"),
        "event_name",
        F.col("count").alias("event_count"),
    )


def sliding_user_alerts(
    events: DataFrame,
    rules: DataFrame,
    ticks: DataFrame,
    window: timedelta = USER_WINDOW,
    slide: timedelta = USER_POLL_INTERVAL,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return one row per rule and finalized sliding window whose distinct user count exceeds the rule's threshold."""
    time = F.col("time")
    on_time = events.withColumn("time", event_time()).where(
        has_user()
        & F.col("loaded_at").between(time, time + interval_literal(grace_period))
    )
    matched = match_rules(on_time, rules).select(
        "time", "distinct_id", "rule_id", "threshold"
    )
    # The offset aligns window ends, rather than starts, to multiples of the slide interval.
    windows = F.window(
        "time",
        to_duration_string(window),
        to_duration_string(slide),
        to_duration_string(-window % slide),
    )
    # Structured Streaming has no exact distinct count, so aggregate per user first and then count the users.
    user_groups = with_tick_watermark(matched, "time", ticks, grace_period).groupBy(
        windows, "rule_id", "distinct_id"
    )
    return _filter_above_threshold(
        user_groups.agg(F.max("threshold").alias("threshold")).groupBy(
            "window", "rule_id"
        )
    ).select(
        "rule_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("count").alias("user_count"),
    )


def apply_alert_cooldown(
    breaches: DataFrame, cooldown_seconds: Sequence[int] = COOLDOWN_SECONDS
) -> DataFrame:
    """Return the `minute_alerts` to send for each cooldown, with the number suppressed since the last alert sent.

    The state holds two integers per rule and cooldown, and a micro-batch has at most one row per rule and minute.
    """

    def throttle_alerts(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        rule_id, cooldown = key
        last_sent_at, suppressed_count = state.get if state.exists else (None, 0)
        output_rows = []
        for breach in pd.concat(batches).sort_values("second").itertuples():
            if last_sent_at is None or breach.second - last_sent_at >= cooldown:
                output_rows.append(
                    (
                        rule_id,
                        cooldown,
                        breach.second,
                        breach.event_count,
                        suppressed_count,
                    )
                )
                last_sent_at, suppressed_count = breach.second, 0
            else:
                suppressed_count += 1
        state.update((last_sent_at, suppressed_count))
        if output_rows:
            yield pd.DataFrame(output_rows, columns=list(SEND_COLUMNS))

    cooldowns = F.explode(F.lit(list(cooldown_seconds))).alias("cooldown_seconds")
    alerts = (
        breaches.select(
            "rule_id",
            cooldowns,
            F.unix_seconds("minute_start").alias("second"),
            "event_count",
        )
        .groupBy("rule_id", "cooldown_seconds")
        .applyInPandasWithState(
            throttle_alerts,
            SEND_SCHEMA,
            "last_send bigint, suppressed bigint",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return alerts.withColumn("second", F.timestamp_seconds("second")).withColumnRenamed(
        "second", "minute_start"
    )


def _filter_above_threshold(groups: GroupedData) -> DataFrame:
    counts = groups.agg(
        F.count("*").alias("count"), F.max("threshold").alias("threshold")
    )
    return counts.where(F.col("count") > F.col("threshold"))
