"""Suppression of repeated alerts during a cooldown period."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import is_true
from gamesift.functions.times import interval_literal
from gamesift.operators.frames import union_all


def apply_cooldown(
    breaches: DataFrame,
    time_column: str,
    cooldown: timedelta,
    previous_sends: DataFrame | None = None,
) -> DataFrame:
    """Add a `sent` flag, true for a rule's first breach and any breach at least `cooldown` after its last sent alert.

    Suppressed breaches do not extend the cooldown, so each decision depends on the previous one and cannot be
    computed with `lag`. Instead, each rule's breach times are folded in order. There is at most one per poll,
    regardless of event volume. `previous_sends` carries the cooldown over from earlier runs.
    """
    previous_sends = breaches.limit(0) if previous_sends is None else previous_sends
    times = union_all(
        [
            breaches.select("rule_id", F.col(time_column).alias("breach_time")),
            previous_sends.select("rule_id", F.col(time_column).alias("send_time")),
        ]
    )

    def append_if_due(acc: Column, time: Column) -> Column:
        last_sent = F.coalesce(
            F.try_element_at(acc, F.lit(-1)), F.col("last_earlier_send")
        )
        return F.when(time < last_sent + interval_literal(cooldown), acc).otherwise(
            F.array_append(acc, time)
        )

    sends = (
        times.groupBy("rule_id")
        .agg(
            F.sort_array(F.collect_set("breach_time")).alias("times"),
            F.max("send_time").alias("last_earlier_send"),
        )
        .select(
            "rule_id",
            F.explode(
                F.aggregate("times", F.array().cast("array<timestamp>"), append_if_due)
            ).alias(time_column),
            F.lit(True).alias("sent"),
        )
    )
    return breaches.join(sends, ["rule_id", time_column], "left").withColumn(
        "sent", is_true("sent")
    )
