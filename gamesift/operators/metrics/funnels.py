"""Funnels, drop-offs and screen journeys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import all_of, first_matching_label, build_struct
from gamesift.functions.numbers import ratio
from gamesift.functions.times import to_millis
from gamesift.operators import events as log
from gamesift.operators.events import event_millis, has_user, is_event
from gamesift.operators.sequences import repartition_by_slice, number_in_sequence
from gamesift.operators.temporal import (
    slice_width_for_overlap,
    explode_overlapping_slices,
)

PURCHASE_STEPS = (log.STORE_SHOWN, log.PURCHASE_CLICK, log.PURCHASE)


def compute_monthly_funnel(
    events: DataFrame,
    steps: Sequence[str] = PURCHASE_STEPS,
    step_timeout: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Compute user counts and conversion rates per month and funnel step, in two modes.

    In 'any_order' mode, a user needs an event for the step and for every earlier step. In 'timed' mode, those
    events must occur in order, each within `step_timeout` of the previous one. Such sequences are short, so they
    are matched in time slices that overlap by the maximum funnel duration. This takes one sort per slice and
    avoids shuffling all of a user's events to a single task.
    """
    if len(set(steps)) != len(steps) or not steps:
        raise ValueError(
            "a funnel needs at least one step, and every step its own event"
        )
    step_numbers = range(1, len(steps) + 1)
    max_duration = step_timeout * (len(steps) - 1)
    step, time_ms = F.col("step"), F.col("time_ms")
    step_events = (
        events.where(is_event(*steps) & has_user())
        .select(
            F.trunc("event_date", "month").alias("funnel_month"),
            "distinct_id",
            event_millis().alias("time_ms"),
            first_matching_label(
                {step_no: is_event(name) for step_no, name in zip(step_numbers, steps)}
            ).alias("step"),
        )
        .distinct()
    )
    slices = explode_overlapping_slices(
        timedelta(0), max_duration, slice_width_for_overlap(max_duration)
    )
    step_events = repartition_by_slice(
        step_events, ["funnel_month", "distinct_id"], slices
    ).withColumn("ends_chain", step == 1)
    running_window = (
        Window.partitionBy("funnel_month", "distinct_id", "_slice")
        .orderBy("time_ms", "step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for step_no in step_numbers[1:]:
        previous_step_ms = F.max(
            F.when(F.col("ends_chain") & (step == step_no - 1), time_ms)
        ).over(running_window)
        advances_funnel = (step == step_no) & (
            time_ms - previous_step_ms <= to_millis(step_timeout)
        )
        step_events = step_events.withColumn(
            "ends_chain", F.col("ends_chain") | advances_funnel
        )

    user_progress = step_events.groupBy("funnel_month", "distinct_id").agg(
        F.max(F.when(F.col("ends_chain"), step)).alias("chain_length"),
        *(
            F.bool_or(step == step_no).alias(f"saw_{step_no}")
            for step_no in step_numbers
        ),
    )
    counts_by_mode = {
        "any_order": [
            F.count_if(all_of(F.col(f"saw_{n}") for n in step_numbers[:step_no]))
            for step_no in step_numbers
        ],
        "timed": [
            F.count_if(F.col("chain_length") >= step_no) for step_no in step_numbers
        ],
    }

    def build_step_metrics(mode: str, step_no: int) -> Column:
        counts = counts_by_mode[mode]
        conversion = (
            ratio(counts[step_no - 1], counts[step_no - 2]) if step_no > 1 else None
        )
        return build_struct(
            funnel_mode=mode,
            step_no=step_no,
            users=counts[step_no - 1],
            conversion=conversion,
        )

    step_metrics = F.array(
        *(
            build_step_metrics(mode, step_no)
            for mode in counts_by_mode
            for step_no in step_numbers
        )
    )
    monthly_funnels = user_progress.groupBy("funnel_month").agg(
        step_metrics.alias("lines"), F.bool_or("saw_1").alias("has_entries")
    )
    return monthly_funnels.where("has_entries").select(
        "funnel_month", F.inline("lines")
    )


def find_dropoffs(
    events: DataFrame, start_event: str, end_event: str, join_keys: Sequence[str]
) -> DataFrame:
    """Return `start_event` rows with no matching `end_event` on the join keys. Null keys never match."""
    completed_keys = events.where(is_event(end_event)).select(*join_keys).distinct()
    return events.where(is_event(start_event)).join(
        completed_keys, list(join_keys), "left_anti"
    )


def build_screen_journeys(events: DataFrame) -> DataFrame:
    """Number screen views per user and day in event order, and add the previous screen to each."""
    views = (
        events.where(is_event(log.SCREEN_VIEWED) & has_user())
        .select(
            "distinct_id",
            "event_date",
            event_millis().alias("time_ms"),
            *log.TIE_BREAKERS,
            "screen_name",
        )
        .distinct()
    )
    return number_in_sequence(
        views, ["distinct_id", "event_date"], log.TIE_BREAKERS, "screen_name"
    ).select(
        "event_id",
        "distinct_id",
        "event_date",
        F.col("position").alias("step_no"),
        F.timestamp_millis("time_ms").alias("event_time"),
        "screen_name",
        F.col("previous").alias("previous_screen"),
    )
