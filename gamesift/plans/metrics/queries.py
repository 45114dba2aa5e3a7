"""Queries for rollups and for engagement, retention, revenue and funnel metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.times import floor_timestamp
from gamesift.operators import events as log
from gamesift.operators.filters import (
    ACTIVITY_EXCLUSIONS,
    REVENUE_EXCLUSIONS,
    STUDIO_COUNTRIES,
    filter_valid_players,
    is_country_not_in,
    filter_to_users,
)
from gamesift.operators.metrics import (
    engagement,
    funnels,
    reconciliation,
    retention,
    revenue,
    rollups,
    sketches,
)
from gamesift.operators.metrics.properties import get_top_property_values
from gamesift.plans.ingestion.queries import (
    ad_impressions,
    calendar_range,
    collected_events,
)
from gamesift.plans.metrics import jobs
from gamesift.plans.snapshot import (
    HISTORY_START,
    NOW,
    set_up_trial_run,
    cast_amounts_to_double,
)
from gamesift.sources import calendar
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import materialize
from gamesift.sources.sheets import currency_rates

# Rollup columns that are dropped from the query output.
CREDIT_SPEND_COLUMNS = ("generation_credits_spent", "bubble_credits_spent")
LIFETIME_INPUT_COLUMNS = (
    "event_count",
    "first_purchase_time",
    "first_purchase_value",
    "last_event_time",
)
GAMEPLAY_DETAIL_COLUMNS = (
    "ltv_ads_impressions",
    "ltv_generations_count",
    "ltv_merges_count",
    "ltv_total_credits_spent",
)


def player_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, action counts and first and last state per player and day."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.build_player_daily(inputs, warehouse)
    return cast_amounts_to_double(
        warehouse["player_daily"]
        .read()
        .drop(*CREDIT_SPEND_COLUMNS, *LIFETIME_INPUT_COLUMNS)
    )


def player_chapter_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, action counts and credit balances per player, day and chapter."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.build_player_chapter_daily(inputs, warehouse)
    return cast_amounts_to_double(
        warehouse["player_chapter_daily"].read().drop(*CREDIT_SPEND_COLUMNS)
    )


def player_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's lifetime value, first purchase, latest state and retention flags."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.build_player_dimension(inputs, warehouse)
    attribute_columns = set(inputs.players.columns) - {"distinct_id", "install_date"}
    return cast_amounts_to_double(
        warehouse["player_dimension"]
        .read()
        .drop(*attribute_columns, *GAMEPLAY_DETAIL_COLUMNS, "last_platform")
    )


def rollup_refresh_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return lifetime metrics per player from the rollups, plus the days added or restated by loads since yesterday."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    one_day = timedelta(days=1)
    join_keys = ["distinct_id", "event_date"]
    jobs.refresh_rollups(
        inputs,
        warehouse,
        now.date() - one_day,
        loaded_before=floor_timestamp(now, one_day) - one_day,
    )
    previous_df = (
        warehouse["player_daily"]
        .read()
        .select(*join_keys, F.col("event_count").alias("count_before"))
    )
    jobs.refresh_rollups(inputs, warehouse, now.date())
    comparison_df = (
        warehouse["player_daily"].read().join(previous_df, join_keys, "left")
    )
    change_counts = comparison_df.groupBy("distinct_id").agg(
        F.count_if(F.isnull("count_before")).alias("added_days"),
        F.count_if(F.col("event_count") > F.col("count_before")).alias("restated_days"),
    )
    segments = warehouse["player_segments"].read().select("distinct_id", "segment")
    players = (
        warehouse["player_dimension"]
        .read()
        .join(change_counts, "distinct_id", "left")
        .fillna(0, change_counts.columns[1:])
    )
    ltv_metrics = (
        "purchases",
        "ads_impressions",
        "generations_count",
        "merges_count",
        "revenue",
        "total_credits_spent",
    )
    return cast_amounts_to_double(players.join(segments, "distinct_id", "left")).select(
        "distinct_id",
        "active_days",
        *change_counts.columns[1:],
        *(f"ltv_{metric}" for metric in ltv_metrics),
        "last_chapter",
        "last_platform",
        "segment",
    )


def chapter_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player counts, drop-offs, in-game spend and revenue per chapter."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.build_player_chapter_daily(inputs, warehouse)
    jobs.report_chapters(inputs, warehouse)
    return cast_amounts_to_double(warehouse["chapter_progression"].read())


def state_loss_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chapter regression on a device, whether a restore followed, and whether the loss is permanent."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.find_state_losses(inputs, warehouse)
    return warehouse["state_losses"].read()


def event_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, timestamps, sessions and platform per day, player and event name."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.refresh_event_summary(inputs, warehouse)
    return warehouse["event_daily_summary"].read()


def nightly_metrics_refresh(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return daily users and revenue by exclusion reason, after refreshing the user lists."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.refresh_nightly(inputs, warehouse, now)
    return cast_amounts_to_double(warehouse["cleaning_effect"].read())


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users, events per user, power users and end-of-content users among valid players."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.report_engagement(inputs, warehouse)
    return warehouse["daily_engagement"].read()


def engagement_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `daily_engagement` grouped by install platform."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.report_engagement(inputs, warehouse, split_by=["first_platform"])
    return warehouse["daily_engagement"].read()


def power_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each valid player had more than 100 events."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.report_engagement(inputs, warehouse)
    return warehouse["power_user_days"].read()


def active_user_trends(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return DAU, WAU, MAU, stickiness and week-over-week retention as of each day."""
    active_days = engagement.get_session_days(Inputs(spark, data_dir).events)
    return engagement.compute_rolling_active_users(
        active_days, HISTORY_START.date() + timedelta(days=1), now.date()
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and month, by platform and overall."""
    return engagement.estimate_active_users(Inputs(spark, data_dir).events)


def active_user_ranges_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Estimate distinct users in each date's trailing day, week, month and quarter, after two sketch refreshes."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    one_day = timedelta(days=1)
    for loaded_before in (floor_timestamp(now, one_day) - one_day, None):
        jobs.refresh_user_sketches(inputs, warehouse, loaded_before)
    ranges = sketches.build_trailing_ranges(
        spark, HISTORY_START.date(), now.date(), lookbacks=(0, 7, 30, 90)
    )
    return sketches.estimate_users_in_ranges(
        warehouse["daily_user_sketches"].read(), ranges
    ).drop("first_day", "last_day")


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and average session duration per day."""
    return engagement.compute_daily_sessions(Inputs(spark, data_dir).events)


def audience_distribution(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return player counts, activity in the last 30 days and player value per platform and top country."""
    inputs = Inputs(spark, data_dir)
    return engagement.summarize_audience(
        inputs.events, inputs.players, now.date() - timedelta(days=30)
    )


def install_cohort_retention(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return installs, activation and D1, D7 and D30 retention per install date for valid players."""
    inputs = Inputs(spark, data_dir)
    players = filter_valid_players(
        inputs.players, inputs.user_list(*ACTIVITY_EXCLUSIONS)
    )
    return retention.compute_cohort_retention(inputs.events, players, now.date())


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active players by install month and days since the start of that month."""
    inputs = Inputs(spark, data_dir)
    return retention.compute_monthly_cohort_activity(
        engagement.get_session_days(inputs.events), inputs.players
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and revenue per active user, excluding fraudsters and test traffic."""
    inputs = Inputs(spark, data_dir)
    players = filter_valid_players(
        inputs.players, inputs.user_list(*REVENUE_EXCLUSIONS)
    )
    daily_df = filter_to_users(
        rollups.aggregate_player_day_totals(inputs.events), players
    )
    return cast_amounts_to_double(revenue.compute_daily_revenue(daily_df))


def revenue_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime revenue per player and per payer, by install month and media type."""
    inputs = Inputs(spark, data_dir)
    return cast_amounts_to_double(
        revenue.compute_cohort_lifetime_revenue(inputs.events, inputs.players)
    )


def ad_revenue_breakdown(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return ad network impressions and revenue per day, and by format and country for the last week."""
    impressions = ad_impressions(Inputs(spark, data_dir))
    return cast_amounts_to_double(
        revenue.compute_ad_breakdown(impressions, now.date() - timedelta(days=7))
    )


def calendar_entry_revenue(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return purchases, payers and revenue within the date range of each current calendar entry."""
    inputs = Inputs(spark, data_dir)
    entries = calendar.parse_calendar_records(inputs.workspace("calendar_csv"))
    current_entries = entries.where(
        F.col("is_readable") & calendar.overlaps_date_range(*calendar_range(now.date()))
    )
    date_ranges = materialize(
        current_entries.select("document_id", "date_start", "date_end"), "calendar"
    )
    metrics_df = revenue.add_calendar_purchase_metrics(date_ranges, inputs.events)
    return cast_amounts_to_double(
        metrics_df.select(
            "document_id", "date_start", "last_day", "purchases", "payers", "revenue"
        )
    )


def store_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store-reported Android sales in USD, gross and net of refunds, per day, product and buyer country."""
    inputs = Inputs(spark, data_dir)
    rates = currency_rates(inputs.read("config_sheets"))
    return cast_amounts_to_double(
        reconciliation.aggregate_store_sales(inputs.read("store_orders"), rates)
    )


def reconcile_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile client-reported Android orders against store records, including the difference in USD."""
    inputs = Inputs(spark, data_dir)
    rates = currency_rates(inputs.read("config_sheets"))
    return reconciliation.purchases_against_store(
        inputs.events, inputs.read("store_orders"), rates
    )


def reconcile_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile client-reported ad revenue against ad network records, per user and day."""
    inputs = Inputs(spark, data_dir)
    return cast_amounts_to_double(
        reconciliation.ads_against_network(inputs.events, ad_impressions(inputs))
    )


def match_errors_to_events(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Join each reported error to the same player's nearest event by timestamp."""
    inputs = Inputs(spark, data_dir)
    errors = collected_events(inputs, now).where(
        F.col("event_name").startswith(log.ERROR_PREFIX)
    )
    return reconciliation.join_errors_to_nearest_event(errors, inputs.events)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly conversion from store view to purchase click to purchase."""
    return funnels.compute_monthly_funnel(Inputs(spark, data_dir).events)


def funnel_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipe starts with no matching reward event on the same day."""
    events = Inputs(spark, data_dir).events.where(
        F.isnotnull("recipes_milestone_id") & is_country_not_in(STUDIO_COUNTRIES)
    )
    join_keys = ["distinct_id", "recipes_milestone_id", "event_date"]
    dropoffs = funnels.find_dropoffs(
        events, "click_recipes_go_board", "rewards_recipes", join_keys
    )
    output_columns = (
        "distinct_id",
        "version_float",
        "mp_os",
        "live_ops_id",
        "recipes_milestone_id",
    )
    return dropoffs.select(
        *output_columns, log.event_time().alias("go_board_time")
    ).distinct()


def user_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered sequence of screen views per user and day."""
    return funnels.build_screen_journeys(Inputs(spark, data_dir).events)


def property_breakdown(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the most frequent screens, signup methods, products and error codes."""
    event_name = F.col("event_name")
    property_filters = {
        "screen_name": event_name == log.SCREEN_VIEWED,
        "signup_method": event_name == log.ONBOARDING_COMPLETED,
        "sku": event_name == log.PURCHASE,
        "error_code": event_name.startswith(log.ERROR_PREFIX),
    }
    return cast_amounts_to_double(
        get_top_property_values(
            collected_events(Inputs(spark, data_dir), now), property_filters
        )
    )
