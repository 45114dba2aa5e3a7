"""Acquisition and onboarding reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gamesift.functions.times import add_months
from gamesift.operators.cohorts import onboarding, reports
from gamesift.operators.cohorts.cube import build_cohort_cells
from gamesift.operators.filters import Selection
from gamesift.plans.cohorts import jobs
from gamesift.plans.snapshot import NOW, set_up_trial_run, cast_amounts_to_double
from gamesift.sources.inputs import Inputs

# Configuration for the standard reports.
BY_MONTH_AND_SOURCE = ("install_month", "mediasource")
STORE_PLATFORMS = Selection(values={"platform": ("Apple", "Android")})
FULL_ACCOUNTING = {"add_retargeting": True, "fixed_net_share": True}
OFFERWALLS = Selection(values={"media_type": ("Offerwalls",)})


def build_cohort_cube(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return spend, installs, net revenue, payers and retention at 20 horizons, per install date and campaign."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.refresh_cohort_cube(inputs, warehouse, now.date())
    return cast_amounts_to_double(warehouse["cohort_cube"].read().drop("as_of"))


def cohort_report(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return spend, ROAS, payers and retention per install month, media source and horizon."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.report_acquisition(
        inputs,
        warehouse,
        now.date(),
        BY_MONTH_AND_SOURCE,
        STORE_PLATFORMS,
        **FULL_ACCOUNTING
    )
    return cast_amounts_to_double(warehouse["acquisition_report"].read())


def cohort_mature_total(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return `cohort_report` totals per horizon, including only groups that are mature at that horizon."""
    cube = STORE_PLATFORMS.apply(jobs.compute_cohort_cube(Inputs(spark, data_dir)))
    aggregates = reports.aggregate_by_horizon(
        cube, BY_MONTH_AND_SOURCE, now.date(), **FULL_ACCOUNTING
    )
    return cast_amounts_to_double(reports.aggregate_mature_cohorts(aggregates))


def cohort_time_series(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return ROAS, payer conversion and retention per install day, week and month, excluding immature values."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.chart_cohorts(inputs, warehouse, now.date())
    return cast_amounts_to_double(warehouse["cohort_time_series"].read())


def offerwall_recent_weeks(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return day-7 and lifetime ROAS and retention of offerwall installs for this week and the previous ten."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.chart_cohorts(
        inputs,
        warehouse,
        now.date(),
        ["week"],
        [7],
        trailing_periods=10,
        selection=OFFERWALLS,
    )
    return cast_amounts_to_double(warehouse["cohort_time_series"].read().drop("grain"))


def cohort_filter_options(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the available values for each filter of the standard acquisition report, with install counts."""
    inputs = Inputs(spark, data_dir)
    cells = build_cohort_cells(inputs.players, inputs.read("marketing_costs"))
    return reports.get_filter_options(STORE_PLATFORMS.apply(cells), now.date())


def monthly_spend_projection(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return marketing spend per month and platform, with a month-end projection based on the daily average."""
    inputs = Inputs(spark, data_dir)
    cells = build_cohort_cells(inputs.players, inputs.read("marketing_costs"))
    return cast_amounts_to_double(reports.compute_monthly_spend(cells, now.date()))


def build_onboarding_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of new players who reach each first-session funnel step, grouped by install attributes."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.refresh_onboarding_cube(inputs, warehouse)
    return warehouse["onboarding_cube"].read()


def onboarding_report(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return funnel step rates for the last three months: overall, by media type, by version and at detail level."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.report_onboarding(
        inputs, warehouse, Selection(add_months(now.date(), -3), now.date())
    )
    return warehouse["onboarding_report"].read()


def onboarding_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel step rates per install day, week and month."""
    inputs = Inputs(spark, data_dir)
    cube = onboarding.onboarding_cube(inputs.events, inputs.players)
    return onboarding.compute_step_trend(cube.where(onboarding.has_platform()))


def install_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the install count and share for each value of each install dimension, and the default app version."""
    installs = onboarding.installs(Inputs(spark, data_dir).players)
    return onboarding.compute_install_shares(installs.where(onboarding.has_platform()))
