"""Rules with three severity tiers, each with its own threshold and daily cap."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gamesift.functions.logic import (
    all_of,
    exact_column,
    first_matching_label,
    is_true,
    build_struct,
)
from gamesift.functions.numbers import null_to_zero
from gamesift.operators.alerts.rules import match_rules
from gamesift.operators.events import event_time

TIERS = ("sandbox", "non_critical", "critical")
DEFAULT_TIER_THRESHOLDS = {"sandbox": 1, "non_critical": 10, "critical": 100}
HIGH_VOLUME_ROWS = 100
HISTORY_KEY = ("rule_id", "period_start", "tier")


@dataclass(frozen=True)
class QueryRule:
    """An analyst-defined rule. A tier fires when the query's row count reaches that tier's threshold."""

    name: str
    query: Callable[[], DataFrame]
    thresholds: Mapping[str, int] = field(default_factory=DEFAULT_TIER_THRESHOLDS.copy)


def tier_counts(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matching events per rule, tier and hour or day, omitting empty periods and tiers without a threshold."""
    is_hourly = F.col("resolution").eqNullSafe("H")
    tiers = [
        build_struct(
            tier=tier, threshold=F.col(f"threshold_{tier}"), cap=F.col(f"cap_{tier}")
        )
        for tier in TIERS
    ]
    period = F.when(F.col("is_hourly"), F.date_trunc("hour", event_time())).otherwise(
        F.date_trunc("day", event_time())
    )
    return (
        match_rules(
            events,
            rules.select(
                "rule_id", "event_name", "is_prefix", is_hourly.alias("is_hourly")
            ),
        )
        .groupBy("rule_id", "is_hourly", period.alias("period_start"))
        .agg(F.count("*").alias("row_count"))
        .join(
            rules.select("rule_id", F.inline(F.array(*tiers))).dropna(
                subset="threshold"
            ),
            "rule_id",
        )
    )


def compute_tier_outcomes(
    counts: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Build history rows for the `tier_counts` results that are new or whose count differs from `history`.

    The outcome is 'below', 'capped' or 'sent'. An hourly rule's tier is capped once it has been sent `cap` times
    that day, including in earlier runs. An incomplete period can still fire later, and 'sent' is never reverted.
    """
    daily_keys = ["rule_id", "tier", "day"]
    counts = counts.withColumn("day", F.to_date("period_start"))
    if history is None:
        counts = counts.withColumns(
            {"sent_earlier": F.lit(0), "was_sent": F.lit(False)}
        )
    else:
        was_sent = (F.col("outcome") == "sent").alias("was_sent")
        stored = history.select(
            *HISTORY_KEY, F.col("row_count").alias("stored_count"), was_sent
        )
        daily_sends = stored.groupBy(
            "rule_id", "tier", F.to_date("period_start").alias("day")
        ).agg(F.count_if("was_sent").alias("sent_earlier"))
        counts = (
            counts.join(stored, list(HISTORY_KEY), "left")
            .where(~F.col("row_count").eqNullSafe(F.col("stored_count")))
            .join(daily_sends, daily_keys, "left")
        )
    is_breach = F.col("row_count") >= F.col("threshold")
    already_sent = is_true("was_sent")
    running_window = Window.partitionBy(*daily_keys).orderBy("period_start")
    alert_count = null_to_zero("sent_earlier") + F.count_if(
        is_breach & ~already_sent
    ).over(running_window)
    is_capped = F.col("is_hourly") & (F.col("cap") > 0) & (alert_count > F.col("cap"))
    return counts.select(
        *HISTORY_KEY,
        "row_count",
        "threshold",
        first_matching_label(
            {"sent": already_sent, "below": ~is_breach, "capped": is_capped}, "sent"
        ).alias("outcome"),
        (F.col("row_count") > HIGH_VOLUME_ROWS).alias("high_volume"),
    )


def evaluate_query_rule(rule: QueryRule) -> DataFrame:
    """Evaluate the rule with a single aggregation over its query result, returning one row per tier.

    Queries like `SELECT count(*) ...` return a row even when nothing is wrong. To avoid false alerts, no tier fires
    if the first row, ordered by the first column, has columns with 'count' in their name and all of them are 0.
    """
    result = rule.query()
    zero_checks = [
        (
            exact_column(column.name) == 0
            if isinstance(column.dataType, NumericType)
            else F.lit(False)
        )
        for column in result.schema
        if "count" in column.name.lower()
    ]
    all_zero = F.lit(False)
    if zero_checks:
        first_row = F.min(
            build_struct(
                order=exact_column(result.columns[0]),
                is_zero=is_true(all_of(zero_checks)),
            )
        )
        all_zero = is_true(first_row["is_zero"])
    tiers = [
        build_struct(tier=tier, threshold=F.lit(min_rows).cast("bigint"))
        for tier, min_rows in rule.thresholds.items()
    ]
    return (
        result.agg(F.count("*").alias("row_count"), all_zero.alias("all_zero"))
        .select(
            F.lit(rule.name).alias("rule_name"),
            F.inline(F.array(*tiers)),
            "row_count",
            "all_zero",
        )
        .withColumn(
            "fired", (F.col("row_count") >= F.col("threshold")) & ~F.col("all_zero")
        )
        .withColumn("high_volume", F.col("row_count") > HIGH_VOLUME_ROWS)
    )
