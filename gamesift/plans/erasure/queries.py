"""Queries for deletion requests and the effect of each erasure job on the ledger or event log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.operators.erasure.ledger import AUTOMATIC_SYSTEMS, SYSTEMS
from gamesift.operators.erasure.requests import get_advertising_ids, extract_requests
from gamesift.operators.frames import join_null_safe
from gamesift.parallel import run_concurrently
from gamesift.plans.erasure import jobs
from gamesift.plans.fraud import jobs as fraud
from gamesift.plans.ingestion import jobs as ingestion
from gamesift.plans.metrics import jobs as metrics
from gamesift.plans.snapshot import HISTORY_START, NOW, set_up_trial_run
from gamesift.sources.inputs import Inputs
from gamesift.sources.warehouse import Warehouse

# Maps each warehouse table to its source table or query, where the names differ.
CONTENTS = {
    "ad_impressions": "collect_ad_revenue",
    "collected_events": "collect_event_export",
    "event_log": "game_events",
    "player_dimension": "player_lifetime",
    "potential_fraudsters": "fraud_scorecard",
    "state_losses": "state_loss_run",
}


def extract_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, ticket, date and stage of each deletion request in the support channel."""
    return extract_requests(Inputs(spark, data_dir).read("erasure_messages"))


def erasure_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertising IDs of each user who requested deletion."""
    inputs = Inputs(spark, data_dir)
    return get_advertising_ids(
        extract_requests(inputs.read("erasure_messages")), inputs.players
    )


def erasure_intake_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the ledger rows appended by running the request intake job at `now`."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.take_in_requests(inputs, warehouse, now)
    appended_rows = (
        warehouse["erasure_ledger"]
        .read()
        .join(inputs.read("erasure_ledger"), "ledger_id", "left_anti")
    )
    return appended_rows.select(
        "message_ts",
        "distinct_id",
        "ticket_id",
        "request_date",
        "install_date",
        "last_activity_date",
        "eligible",
        *(f"{system}_status" for system in AUTOMATIC_SYSTEMS),
    )


def erasure_status_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return each ticket's statuses and pending systems after applying vendor responses."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.update_statuses(inputs, warehouse, now)
    return warehouse["erasure_tickets"].read()


def erasure_ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's install and last-activity dates after backfilling missing values."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.backfill_ledger(inputs, warehouse)
    ledger = warehouse["ledger_backfill"].read()
    return ledger.select(
        "ledger_id",
        "distinct_id",
        "install_date",
        "last_activity_date",
        "was_backfilled",
    )


def erasure_ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's tickets after correcting or deleting rows with a misparsed ticket ID."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.repair_ledger(inputs, warehouse)
    return (
        warehouse["ledger_repair"]
        .read()
        .select("ledger_id", "distinct_id", "ticket_id", "was_repaired")
    )


def erase_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per date before and after erasing pending users from a copy of the event log."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.erase_due_users(inputs, warehouse)
    remaining_counts = (
        warehouse["event_log"]
        .read()
        .groupBy("event_date")
        .agg(F.count("*").alias("rows_after"))
    )
    daily_counts = (
        warehouse["erasure_footprint"]
        .read()
        .join(remaining_counts, "event_date", "left")
        .fillna(0)
    )
    return daily_counts.select(
        "event_date", "rows_before", "rows_deleted", "rows_after", "users_erased"
    )


def erasure_sweep_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return row counts for ten ingested and derived tables before and after erasing pending users."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    build_jobs = {
        "log": ingestion.take_in_events,
        "suspects": partial(fraud.rebuild_suspects, run_time=now),
        "losses": metrics.find_state_losses,
        "days": _build_days_and_dimension,
        "summary": metrics.refresh_event_summary,
        "export": partial(ingestion.collect_events, start=HISTORY_START, end=now),
        "ads": ingestion.collect_ad_reports,
        "users": ingestion.store_user_tables,
    }
    run_concurrently(
        spark,
        {name: partial(job, inputs, warehouse) for name, job in build_jobs.items()},
    )
    jobs.erase_due_users(inputs, warehouse)
    # Users are also erased from `offerwall_cheaters`, but it is omitted here because it is a subset of the scorecard.
    erasure_counts = (
        warehouse["erasure_sweep"]
        .read()
        .where(F.col("table_name") != "offerwall_cheaters")
    )
    return erasure_counts.replace(CONTENTS, subset="table_name")


def erasure_completion_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return each ticket after intake, erasure and vendor responses, with deleted event and requested ad ID counts."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.complete_requests(inputs, warehouse, now)
    join_keys = ["ticket_id", "message_ts"]
    ad_request_counts = (
        warehouse["erasure_outbox"]
        .read()
        .where(F.col("system") == "ad_network")
        .groupBy(*join_keys)
        .count()
    )
    outcomes = (
        warehouse["erasure_tickets"]
        .read()
        .select("ledger_id", "pending_systems", "is_request_completed")
    )
    tickets = (
        warehouse["erasure_ledger"]
        .read()
        .drop("is_request_completed")
        .join(outcomes, "ledger_id")
    )
    tickets = join_null_safe(tickets, ad_request_counts, join_keys, "left").join(
        warehouse["erased_users"].read(), "distinct_id", "left"
    )
    return tickets.fillna(0, ["count", "events_deleted"]).select(
        "ticket_id",
        "distinct_id",
        *(f"{system}_status" for system in SYSTEMS),
        "events_deleted",
        F.col("count").alias("ad_ids_requested"),
        "pending_systems",
        "is_request_completed",
    )


def _build_days_and_dimension(inputs: Inputs, warehouse: Warehouse) -> None:
    """Build `player_daily`, then derive `player_dimension` from it so the event log is aggregated only once."""
    metrics.build_player_daily(inputs, warehouse)
    metrics.build_player_dimension(inputs, warehouse, from_rollup=True)
