"""Detect temporary user ids.

An Android device that loses its local state starts as a new user and shows the privacy screen. Shortly afterwards,
the original account is restored from the device id. The temporary id is not a real install and distorts metrics.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.operators.events import (
    PRIVACY_SHOWN,
    STATE_RESTORED,
    event_millis,
    has_user,
    is_event,
)
from gamesift.operators.temporal import filter_followed_within

RESTORE_LIMIT = timedelta(minutes=2)


def is_fresh_start() -> Column:
    return _on_android_device() & is_event(PRIVACY_SHOWN) & has_user()


def is_restore() -> Column:
    return _on_android_device() & is_event(STATE_RESTORED)


def temporary_users(
    events: DataFrame, max_delay: timedelta = RESTORE_LIMIT
) -> DataFrame:
    """Return the distinct ids whose privacy screen is followed within `max_delay` by a restore on the same device."""
    timestamped_events = events.withColumn("time_ms", event_millis())
    fresh_starts = timestamped_events.where(is_fresh_start()).select(
        "distinct_id", "device_id", "time_ms"
    )
    restored_starts = filter_followed_within(
        fresh_starts, timestamped_events.where(is_restore()), ["device_id"], max_delay
    )
    return restored_starts.select("distinct_id").distinct()


def _on_android_device() -> Column:
    return (F.col("mp_os") == "Android") & F.col("device_id").isNotNull()
