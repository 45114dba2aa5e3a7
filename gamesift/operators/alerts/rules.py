"""Alert rule selection and event matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import any_of
from gamesift.operators.frames import broadcast_if_small

DEFAULT_THRESHOLDS = {"count": 5.0, "users": 10.0}
DEFAULT_WINDOW_MINUTES = 1
# Maximum number of rules to broadcast and push down to the scan as an event name filter.
PUSHDOWN_PATTERNS = 100


def get_active_rules(rules: DataFrame, kind: str) -> DataFrame:
    """Return rules of the given kind that are not explicitly disabled, filling null settings with defaults."""
    return rules.where(
        (F.col("rule_kind") == kind) & ~F.col("enabled").eqNullSafe(False)
    ).withColumns(
        {
            "is_prefix": F.coalesce(F.col("match_type") != "exact", F.lit(False)),
            "threshold": F.coalesce(
                "alert_threshold", F.lit(DEFAULT_THRESHOLDS.get(kind))
            ),
            "window_minutes": F.coalesce(
                "time_window_minutes", F.lit(DEFAULT_WINDOW_MINUTES)
            ),
        }
    )


def prepare_count_rules(rules: DataFrame) -> DataFrame:
    """Prepare the active count rules for a join on `event_name`. Only events matching these rules are collected."""
    return broadcast_if_small(get_active_rules(rules, "count"))


def match_rules(
    events: DataFrame, rules: DataFrame, name_column: str = "mp_event_name"
) -> DataFrame:
    """Join batch or streaming events to every rule that matches their name exactly or by prefix.

    A join on `startswith` would compare every event with every rule. Truncating each name to each distinct
    pattern length allows an equi-join instead.
    """
    name = F.col(name_column)
    patterns = (
        rules.select("event_name", "is_prefix").limit(PUSHDOWN_PATTERNS + 1).collect()
    )
    if len(patterns) <= PUSHDOWN_PATTERNS:
        events = events.where(
            any_of(
                name.startswith(pattern) if is_prefix else name == pattern
                for pattern, is_prefix in patterns
            )
        )
        rules = F.broadcast(rules)
    lengths = F.lit(
        sorted(rules.agg(F.collect_set(F.length("event_name"))).first()[0])
    ).cast("array<int>")
    return (
        events.withColumn("_length", F.explode(lengths))
        .where(F.col("_length") <= F.length(name))
        .withColumn("_pattern", F.substring(name, 1, F.col("_length")))
        .join(rules.withColumnRenamed("event_name", "_pattern"), "_pattern")
        .where(F.col("is_prefix") | (F.col("_pattern") == name))
        .drop("_length", "_pattern")
    )
