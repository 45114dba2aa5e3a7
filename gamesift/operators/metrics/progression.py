"""Player progression metrics and detection of state loss on devices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import is_true
from gamesift.functions.numbers import to_integer, total
from gamesift.operators.events import (
    STATE_RESTORED,
    TIE_BREAKERS,
    event_millis,
    has_user,
    is_event,
    last_non_null,
)
from gamesift.operators.filters import exclude_users
from gamesift.operators.frames import union_all
from gamesift.operators.medians import compute_weighted_medians
from gamesift.operators.sequences import filter_by_neighbors
from gamesift.sources.scratch import materialize

# The first and the last chapter of the game.
CHAPTER_RANGE = (1, 118)


def build_chapter_report(
    chapter_days: DataFrame, suspects: DataFrame, fraudsters: DataFrame
) -> DataFrame:
    """Report players, drop-off, credit spend and revenue per chapter from a `player_chapter_days` rollup.

    Activity metrics exclude `suspects`, and revenue metrics exclude `fraudsters`.
    """
    sum_columns = (
        "total_credits_spent",
        "count_purchases",
        "purchase_revenue",
        "ad_revenue",
    )
    player_chapters = (
        chapter_days.where(F.col("chapter").between(*CHAPTER_RANGE))
        .groupBy("distinct_id", "chapter")
        .agg(
            F.count("*").alias("days"),
            *(total(name).alias(name) for name in sum_columns),
        )
        .withColumn(
            "is_furthest",
            F.col("chapter")
            == F.max("chapter").over(Window.partitionBy("distinct_id")),
        )
    )
    player_chapters = materialize(player_chapters, "chapter-stays")
    non_suspects = exclude_users(player_chapters, suspects)
    activity = non_suspects.groupBy("chapter").agg(
        F.count("*").alias("users"),
        F.sum("days").alias("player_days"),
        F.count_if("is_furthest").alias("furthest_users"),
        F.sum("total_credits_spent").alias("credits_spent"),
    )
    medians = compute_weighted_medians(
        non_suspects.groupBy("chapter", "total_credits_spent")
        .count()
        .toDF("key", "value", "weight")
    )
    revenue = exclude_users(player_chapters, fraudsters).groupBy("chapter")
    revenue = revenue.agg(
        F.count_if(F.col("count_purchases") > 0).alias("payers"),
        *(F.sum(name).alias(name) for name in ("purchase_revenue", "ad_revenue")),
    )
    report = player_chapters.select("chapter").distinct()
    for metrics in (activity, medians.toDF("chapter", "median_credits_spent"), revenue):
        report = report.join(metrics, "chapter", "left")
    return report.fillna(0, [*activity.columns, *revenue.columns])


def state_losses(events: DataFrame) -> DataFrame:
    """Return events with a lower chapter than the previous event on the same device, regardless of user.

    `is_permanent` is true if the device's latest chapter is still below the pre-loss chapter. A loss counts as
    restored if a restore event follows it before the device's next loss.
    """
    device_events = events.dropna(subset="device_id").withColumn(
        "time_ms", event_millis()
    )
    sequence_columns = ["device_id", "time_ms", *TIE_BREAKERS]
    chapter = F.col("chapter")
    chapter_events = device_events.where(
        has_user() & chapter.between(*CHAPTER_RANGE)
    ).withColumn("chapter", to_integer(chapter))
    state_columns = ["distinct_id", "chapter"]
    is_chapter_drop = chapter < F.col("before.chapter")
    states = chapter_events.select(*sequence_columns, "event_date", *state_columns)
    losses = filter_by_neighbors(
        states,
        ["device_id"],
        TIE_BREAKERS,
        state_columns,
        {"before": -1},
        is_chapter_drop,
    )

    # If an event is both a loss and a restore, its loss row sorts before its restore row.
    restores = device_events.where(is_event(STATE_RESTORED)).select(
        *sequence_columns, F.lit(True).alias("is_restore")
    )
    combined = union_all([losses.withColumn("is_restore", F.lit(False)), restores])
    tie_breakers = [*TIE_BREAKERS, "is_restore"]
    losses_with_next = filter_by_neighbors(
        combined,
        ["device_id"],
        tie_breakers,
        ["is_restore"],
        {"next": 1},
        ~F.col("is_restore"),
    )
    latest_chapters = chapter_events.groupBy("device_id").agg(
        last_non_null(chapter).alias("latest_chapter")
    )
    return losses_with_next.join(latest_chapters, "device_id").select(
        "event_id",
        "event_date",
        "device_id",
        F.col("before.distinct_id").alias("distinct_id_before"),
        F.col("distinct_id").alias("distinct_id_after"),
        F.col("before.chapter").alias("prev_chapter"),
        chapter.alias("chapter_after_drop"),
        "latest_chapter",
        is_true("next.is_restore").alias("is_restore_user_state"),
        (F.col("before.chapter") > F.col("latest_chapter")).alias("is_permanent"),
    )
