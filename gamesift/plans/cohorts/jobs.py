"""Jobs that build the cohort cubes and the reports derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.times import GRAINS
from gamesift.operators.cohorts import onboarding, reports
from gamesift.operators.cohorts.cube import HORIZONS, cohort_cube, with_install_periods
from gamesift.operators.filters import Selection
from gamesift.operators.frames import union_all
from gamesift.operators.metrics.rollups import aggregate_player_day_totals
from gamesift.plans.steps import Report
from gamesift.sources.exports import write_export
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import materialize
from gamesift.sources.warehouse import Warehouse

SELECT_ALL = Selection()


def compute_cohort_cube(
    inputs: Inputs, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    return cohort_cube(
        inputs.players,
        aggregate_player_day_totals(inputs.events),
        inputs.read("marketing_costs"),
        horizons,
    )


def refresh_cohort_cube(
    inputs: Inputs, warehouse: Warehouse, run_date: date, from_rollup: bool = False
) -> Report:
    """Rebuild `cohort_cube` from the event log, or from the `player_daily` table if `from_rollup` is set.

    Once the cube exists, acquisition reports read it instead of the event log and evaluate cohort maturity no
    later than its `as_of` date.
    """
    player_daily = (
        warehouse["player_daily"].read()
        if from_rollup
        else aggregate_player_day_totals(inputs.events)
    )
    cube = cohort_cube(inputs.players, player_daily, inputs.read("marketing_costs"))
    return {
        "rows": warehouse["cohort_cube"].replace(
            cube.withColumn("as_of", F.lit(run_date))
        )
    }


def report_acquisition(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    dimensions: Sequence[str] = (),
    selection: Selection = SELECT_ALL,
    add_retargeting: bool = False,
    fixed_net_share: bool = False,
) -> Report:
    """Overwrite `acquisition_report`, grouped by the given cube dimensions, and export it to CSV with totals."""
    if unknown := set(dimensions) - set(reports.DIMENSIONS):
        raise ValueError(
            f"unknown dimensions {sorted(unknown)}; choose from {reports.DIMENSIONS}"
        )
    cube, as_of = _load_cohort_cube(inputs, warehouse, HORIZONS, run_date)
    aggregates = reports.aggregate_by_horizon(
        selection.apply(cube),
        dimensions,
        as_of,
        HORIZONS,
        add_retargeting,
        fixed_net_share,
    )
    aggregates = materialize(aggregates, "cohort-sums")
    report = reports.acquisition_report(aggregates, dimensions)
    row_count = warehouse["acquisition_report"].replace(report)
    export_path = warehouse.new_export_path("acquisition_report")
    report_with_totals = union_all(
        [report, reports.aggregate_mature_cohorts(aggregates)]
    ).withColumn("is_total", F.isnotnull("mature_groups"))
    write_export(report_with_totals, export_path)
    return {"rows": row_count, "export": export_path}


def chart_cohorts(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    grains: Sequence[str] = GRAINS,
    horizons: Sequence[int] = (1, 7, 30, 90),
    trailing_periods: int | None = None,
    selection: Selection = SELECT_ALL,
) -> Report:
    """Overwrite `cohort_time_series` with rates per install day, week or month, optionally for recent periods only."""
    cube, as_of = _load_cohort_cube(inputs, warehouse, horizons, run_date)
    series = reports.build_time_series(
        selection.apply(cube), as_of, grains, horizons, trailing_periods
    )
    return {"rows": warehouse["cohort_time_series"].replace(series)}


def refresh_onboarding_cube(
    inputs: Inputs, warehouse: Warehouse, steps: Sequence[str] = onboarding.STEPS
) -> Report:
    """Rebuild `onboarding_cube`, using the given events as the first-session funnel steps."""
    cube = onboarding.onboarding_cube(inputs.events, inputs.players, steps)
    return {"rows": warehouse["onboarding_cube"].replace(cube)}


def report_onboarding(
    inputs: Inputs, warehouse: Warehouse, selection: Selection = SELECT_ALL
) -> Report:
    """Overwrite `onboarding_report` with funnel step rates: overall, by media type, by version and at detail level."""
    report = onboarding.build_step_report(
        _load_onboarding_cube(inputs, warehouse, selection)
    )
    return {"rows": warehouse["onboarding_report"].replace(report)}


def chart_onboarding(
    inputs: Inputs,
    warehouse: Warehouse,
    grains: Sequence[str] = GRAINS,
    selection: Selection = SELECT_ALL,
) -> Report:
    """Overwrite `onboarding_trend` with funnel step rates per install day, week or month."""
    trend = onboarding.compute_step_trend(
        _load_onboarding_cube(inputs, warehouse, selection), grains
    )
    return {"rows": warehouse["onboarding_trend"].replace(trend)}


def _load_onboarding_cube(
    inputs: Inputs, warehouse: Warehouse, selection: Selection
) -> DataFrame:
    cube = warehouse["onboarding_cube"].read_or(
        onboarding.onboarding_cube(inputs.events, inputs.players)
    )
    return selection.apply(with_install_periods(cube)).where(onboarding.has_platform())


def _load_cohort_cube(
    inputs: Inputs, warehouse: Warehouse, horizons: Sequence[int], run_date: date
) -> tuple[DataFrame, date]:
    """Return the stored or computed cube and its as-of date: `run_date`, or the stored `as_of` if that is earlier."""
    if not warehouse["cohort_cube"].exists():
        return compute_cohort_cube(inputs, horizons), run_date
    cube = warehouse["cohort_cube"].read()
    return cube, min(run_date, cube.agg(F.max("as_of")).first()[0] or run_date)
