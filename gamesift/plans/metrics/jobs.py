"""Jobs that maintain the rollup tables and the reports derived from them."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.times import inclusive_date_range, to_utc
from gamesift.operators.filters import (
    ACTIVITY_EXCLUSIONS,
    REVENUE_EXCLUSIONS,
    TEST_COUNTRIES,
    filter_valid_players,
    is_country_not_in,
    filter_to_users,
    exclude_users,
)
from gamesift.operators.frames import create_literal_df
from gamesift.operators.metrics import engagement, progression, rollups, sketches
from gamesift.operators.metrics.revenue import cleaning_effect, compute_daily_revenue
from gamesift.parallel import run_concurrently
from gamesift.plans.fraud.jobs import confirm_fraudsters, rebuild_suspects
from gamesift.plans.lists.jobs import get_listed_users, refresh_temporary_users
from gamesift.plans.metrics.upkeep import PlayerTables
from gamesift.plans.steps import Report
from gamesift.sources.event_store import grown_dates
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import materialize
from gamesift.sources.warehouse import Warehouse


def build_player_daily(
    inputs: Inputs,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Report:
    """Rebuild `player_daily` for a date range, or in full if no range is given."""
    return _rebuild_rollup(
        inputs, warehouse, "player_daily", rollups.player_days, first_day, last_day
    )


def build_player_chapter_daily(
    inputs: Inputs,
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Report:
    """Rebuild `player_chapter_daily` for a date range, or in full if no range is given."""
    return _rebuild_rollup(
        inputs,
        warehouse,
        "player_chapter_daily",
        rollups.player_chapter_days,
        first_day,
        last_day,
    )


def refresh_event_summary(
    inputs: Inputs, warehouse: Warehouse, run_date: date | None = None
) -> Report:
    """Recompute `event_daily_summary` for `run_date` and the previous three days, or in full if no date is given."""
    first_day = run_date and run_date - timedelta(days=rollups.LATE_DAYS)
    return _rebuild_rollup(
        inputs,
        warehouse,
        "event_daily_summary",
        rollups.event_days,
        first_day,
        run_date,
    )


def build_player_dimension(
    inputs: Inputs, warehouse: Warehouse, from_rollup: bool = False
) -> Report:
    """Overwrite `player_dimension` with each player's install attributes and lifetime metrics.

    Reads the event log by default, or the stored `player_daily` table if `from_rollup` is set.
    """
    daily_df = (
        warehouse["player_daily"].read()
        if from_rollup
        else rollups.player_days(inputs.events)
    )
    return {
        "rows": warehouse["player_dimension"].replace(
            rollups.compute_player_lifetimes(daily_df, inputs.players)
        )
    }


def refresh_rollups(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    loaded_before: datetime | None = None,
) -> Report:
    """Incrementally refresh both daily rollups and the player tables derived from them.

    Only dates with newly loaded events are recomputed, no matter how late the events arrive. `player_dimension`,
    `player_segments` and `cohort_cube` are then updated from the changes on those dates, without scanning the event
    log or other rollup partitions. An interrupted run is safe to retry.
    """
    with grown_dates(inputs.events, warehouse["rollup_intake"], loaded_before) as (
        dates,
        events,
    ):
        player_tables = PlayerTables(inputs, warehouse, dates)
        builders = {
            "player_daily": rollups.player_days,
            "player_chapter_daily": rollups.player_chapter_days,
        }
        writes = {
            name: partial(warehouse[name].replace, build(events), dates)
            for name, build in builders.items()
        }
        return {
            "dates": len(dates),
            **run_concurrently(inputs.spark, writes),
            **player_tables.refresh(run_date),
        }


def refresh_user_sketches(
    inputs: Inputs, warehouse: Warehouse, loaded_before: datetime | None = None
) -> Report:
    """Rebuild `daily_user_sketches` for each date with newly loaded events, including late arrivals.

    Each date is recomputed from all of its events, so reruns do not double count.
    """
    with grown_dates(inputs.events, warehouse["sketch_intake"], loaded_before) as (
        dates,
        events,
    ):
        sketches_df = sketches.build_daily_sketches(warehouse.without_erased(events))
        return {
            "dates": len(dates),
            "sketches": warehouse["daily_user_sketches"].replace(sketches_df, dates),
        }


def count_active_users(
    inputs: Inputs, warehouse: Warehouse, first_day: date, last_day: date
) -> Report:
    """Return event counts and approximate distinct users per platform for a date range, from `daily_user_sketches`."""
    sketches_df = warehouse["daily_user_sketches"].read(
        inclusive_date_range(first_day, last_day)
    )
    range_df = create_literal_df(
        inputs.spark, [(first_day, last_day)], "first_day date, last_day date"
    )
    estimates = sorted(
        sketches.estimate_users_in_ranges(sketches_df, range_df).collect()
    )
    return {
        row.platform: {"events": row.event_count, "users": row.approx_users}
        for row in estimates
    }


def report_chapters(inputs: Inputs, warehouse: Warehouse) -> Report:
    """Rebuild `chapter_progression` for valid players from the stored `player_chapter_daily` table."""
    temp_users, suspects, fraudsters = (
        get_listed_users(inputs, warehouse, [name])
        for name in ("temp_users", "potential_fraudsters", "fraudsters")
    )
    daily_df = filter_to_users(
        warehouse["player_chapter_daily"].read(),
        filter_valid_players(inputs.players, temp_users),
    )
    return {
        "rows": warehouse["chapter_progression"].replace(
            progression.build_chapter_report(daily_df, suspects, fraudsters)
        )
    }


def find_state_losses(inputs: Inputs, warehouse: Warehouse) -> Report:
    """Overwrite `state_losses` with each chapter regression on a device and whether it was restored or is permanent."""
    losses = progression.state_losses(warehouse.without_erased(inputs.events))
    return {"rows": warehouse["state_losses"].replace(losses)}


def report_engagement(
    inputs: Inputs, warehouse: Warehouse, split_by: Sequence[str] = ()
) -> Report:
    """Overwrite `daily_engagement`, optionally grouped by player attributes, and `power_user_days`."""
    activity_df = engagement.aggregate_daily_activity(
        inputs.events.where(is_country_not_in(TEST_COUNTRIES))
    )
    activity_df = materialize(
        exclude_users(
            activity_df, get_listed_users(inputs, warehouse, ACTIVITY_EXCLUSIONS)
        ),
        "activity",
    )
    enriched_df = (
        activity_df.join(
            inputs.players.select("distinct_id", *split_by), "distinct_id", "left"
        )
        if split_by
        else activity_df
    )
    return warehouse.replace_all(
        daily_engagement=engagement.compute_daily_engagement(enriched_df, split_by),
        power_user_days=engagement.power_user_days(activity_df),
    )


def report_from_rollups(
    inputs: Inputs, warehouse: Warehouse, first_day: date, last_day: date
) -> Report:
    """Overwrite `daily_revenue` and `active_user_trends` with a date range's metrics, without reading the event log.

    Reads the stored `player_daily` and `event_daily_summary` tables, listing only the required date partitions.
    """
    players = filter_valid_players(
        inputs.players, get_listed_users(inputs, warehouse, REVENUE_EXCLUSIONS)
    )
    daily_df = warehouse["player_daily"].read(inclusive_date_range(first_day, last_day))
    dates_with_lookback = inclusive_date_range(
        first_day - timedelta(days=engagement.MONTH), last_day
    )
    active_days = engagement.get_session_days(
        warehouse["event_daily_summary"].read(dates_with_lookback)
    )
    return warehouse.replace_all(
        daily_revenue=compute_daily_revenue(filter_to_users(daily_df, players)),
        active_user_trends=engagement.compute_rolling_active_users(
            active_days, first_day, last_day
        ),
    )


def refresh_nightly(
    inputs: Inputs, warehouse: Warehouse, run_time: datetime, since: date | None = None
) -> Report:
    """Refresh the user exclusion lists and the daily rollup, then write the lists' impact to `cleaning_effect`.

    `since` sets the start date of the rollup rebuild. Each step is idempotent, so an interrupted run is safe to
    retry. If any refresh fails, the metric is skipped to avoid computing it from stale lists.
    """

    def refresh_fraud_lists() -> Report:
        return rebuild_suspects(inputs, warehouse, run_time) | confirm_fraudsters(
            inputs, warehouse, run_time
        )

    refresh_tasks = {
        "fraud": refresh_fraud_lists,
        "temporary_users": lambda: refresh_temporary_users(inputs, warehouse, run_time),
        "player_daily": lambda: build_player_daily(
            inputs, warehouse, since, since and to_utc(run_time).date()
        ),
    }
    report = run_concurrently(inputs.spark, refresh_tasks)
    impact_df = cleaning_effect(
        warehouse["player_daily"].read(),
        inputs.players,
        warehouse["temp_users"].read(),
        {
            "revenue": warehouse["fraudsters"].read(),
            "activity": warehouse["potential_fraudsters"].read(),
        },
    )
    return {
        **report,
        "cleaning_effect": warehouse["cleaning_effect"].replace(impact_df),
    }


def _rebuild_rollup(
    inputs: Inputs,
    warehouse: Warehouse,
    name: str,
    build_rollup: Callable[[DataFrame], DataFrame],
    first_day: date | None,
    last_day: date | None,
) -> Report:
    table, events = warehouse[name], inputs.events
    if first_day is None and last_day is None:
        return {"rows": table.replace(build_rollup(events))}
    dates = inclusive_date_range(first_day, last_day)
    return {
        "rows": table.replace(
            build_rollup(
                events.where(F.col("event_date").between(first_day, last_day))
            ),
            dates,
        )
    }
