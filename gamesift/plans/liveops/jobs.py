"""The job that audits live-ops features."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.times import within
from gamesift.operators.filters import (
    ACTIVITY_EXCLUSIONS,
    TEST_COUNTRIES,
    is_country_not_in,
    exclude_users,
)
from gamesift.operators.frames import count_rows_by_value
from gamesift.operators.liveops import audits, segments
from gamesift.operators.liveops.verdicts import (
    combine_audits,
    apply_segment_only_verdicts,
)
from gamesift.operators.metrics.rollups import player_days
from gamesift.parallel import run_concurrently
from gamesift.plans.lists.jobs import get_listed_users
from gamesift.plans.steps import Report, attempt, report_or_raise, with_total
from gamesift.sources.exports import write_export
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import materialize
from gamesift.sources.warehouse import Warehouse

FEATURES = ("missions", "race", "timed_tasks")


def audit_feature(
    inputs: Inputs, feature: str, events: DataFrame, excluded: DataFrame, run_date: date
) -> DataFrame:
    """Audit one feature using `events`. Spending and configuration loads are read from the full event log."""
    config_sheets = inputs.read("config_sheets")
    events = events.where(is_country_not_in(TEST_COUNTRIES))
    if feature == "missions":
        expected_segments = segments.compute_mission_segments(
            player_days(inputs.events), run_date
        )
        verdicts = audits.audit_missions(events, expected_segments, config_sheets)
    elif feature == "race":
        verdicts = audits.audit_races(
            events,
            segments.get_manual_segments(inputs.user_list("race_segments")),
            config_sheets,
        )
    else:
        expected_segments = segments.get_manual_segments(
            inputs.user_list("timed_task_segments")
        )
        verdicts = audits.audit_timed_tasks(
            events, inputs.events, expected_segments, config_sheets
        )
    return exclude_users(verdicts, excluded)


def audit_configuration(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    features: Sequence[str] = FEATURES,
    live_ops_id: int | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    segments_only: bool = False,
) -> Report:
    """Overwrite `config_verdicts` with one verdict per user, feature and live-ops ID, and export it as CSV.

    If a feature's audit raises an error, it is reported and the other features' verdicts are still written.
    """
    if not features or set(features) - set(FEATURES):
        raise ValueError(f"cannot audit {list(features)}; choose from {FEATURES}")
    excluded = get_listed_users(inputs, warehouse, ACTIVITY_EXCLUSIONS)
    events = inputs.events.where(within(F.col("event_date"), first_day, last_day))
    finished = {}

    def run_audit(feature: str) -> None:
        verdicts = audit_feature(inputs, feature, events, excluded, run_date)
        if live_ops_id is not None:
            verdicts = verdicts.where(F.col("live_ops_id") == live_ops_id)
        finished[feature] = materialize(
            apply_segment_only_verdicts(verdicts) if segments_only else verdicts,
            "verdicts",
        )

    tasks = {
        feature: partial(attempt, partial(run_audit, feature)) for feature in features
    }
    outcomes = run_concurrently(inputs.spark, tasks)
    if finished:
        outcomes["write"] = attempt(partial(_write_verdicts, warehouse, finished))
    return report_or_raise(outcomes)


def _write_verdicts(warehouse: Warehouse, finished: dict[str, DataFrame]) -> Report:
    table = warehouse["config_verdicts"]
    export_path = warehouse.new_export_path("config_verdicts")
    table.replace(combine_audits(finished))
    verdicts = table.read()
    write_export(verdicts, export_path)
    return {
        "export": export_path,
        "verdicts": with_total(count_rows_by_value(verdicts, "verdict")),
    }
