"""Spark session settings that the library depends on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Required for correct results: dates are in UTC, and duplicate JSON keys are allowed (the last value is used).
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # One player can account for much of the event log, so optimize skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by column and version. Above this many groups (default 128), aggregation becomes sort-based.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JVM does not JIT-compile larger methods, which codegen could otherwise produce for the wide event log.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Above this many IN values (default 10), Parquet skips sorted pages using only the list's min and max.
    "spark.sql.parquet.pushdown.inFilterThreshold": "200",
    # A stream that catches up on a backlog holds more state than the default store can keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation takes longer than planning the wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many stages generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    apply_default_settings(spark, PREFERRED_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the settings that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings within a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("gamesift").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
