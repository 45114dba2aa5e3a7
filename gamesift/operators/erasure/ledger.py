"""The deletion request ledger. Each recording of a request appends a row; a ticket's latest row is its state."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import all_of, any_of, is_true
from gamesift.functions.text import fits
from gamesift.operators.erasure.requests import ADVERTISING_ID_COLUMNS
from gamesift.operators.filters import filter_to_users
from gamesift.operators.frames import union_all
from gamesift.operators.merging import delete_where, update_by_key
from gamesift.operators.ranking import latest_per_key

NOT_STARTED = "not started"
PENDING = "pending"
COMPLETED = "completed"
AUTOMATIC_SYSTEMS = ("analytics", "attribution", "ad_network")
MANUAL_SYSTEMS = ("warehouse", "game_state")
SYSTEMS = (*AUTOMATIC_SYSTEMS, *MANUAL_SYSTEMS)
# Per-vendor patterns for responses that confirm a completed deletion.
COMPLETED_RESPONSE_PATTERNS = {
    "analytics": "(?i)completed|success|done",
    "attribution": "completed|success|done|fulfilled",
}
# Required inactivity before deletion, since an active player's data would just be recreated.
INACTIVITY_DAYS = 14
# The invalid ticket ID that a legacy parser extracted from messages like "ticket number 123".
MISPARSED_TICKET_ID = "number"


def get_latest_tickets(ledger: DataFrame) -> DataFrame:
    return latest_per_key(
        ledger.dropna(subset="ticket_id"), ["ticket_id"], ["inserted_at", "ledger_id"]
    )


def merge_ledger_updates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming ledger rows. On existing rows, only request IDs, replies and completed statuses are applied."""
    updates = {
        f"{system}_status": F.when(is_completed(system), COMPLETED)
        for system in SYSTEMS
    }
    for vendor in COMPLETED_RESPONSE_PATTERNS:
        updates |= {
            name: F.col(name) for name in (f"{vendor}_request_id", f"{vendor}_reply")
        }
    common_columns = [name for name in existing.columns if name in incoming.columns]
    new_rows = incoming.select(common_columns).join(existing, "ledger_id", "left_anti")
    if update_columns := [
        value.alias(name) for name, value in updates.items() if name in common_columns
    ]:
        existing = update_by_key(
            existing, incoming.select("ledger_id", *update_columns), ["ledger_id"]
        )
    return union_all([existing, new_rows])


def has_started() -> Column:
    return F.col("analytics_status").isin(PENDING, COMPLETED)


def is_completed(system: str) -> Column:
    return F.col(f"{system}_status").eqNullSafe(COMPLETED)


def get_user_activity_dates(
    users: DataFrame, players: DataFrame, events: DataFrame
) -> DataFrame:
    """Return `install_date` and `last_activity_date` for the given users found in `players` or `events`."""
    activity = union_all(
        [
            players.select("distinct_id", "install_date"),
            events.select("distinct_id", "event_date"),
        ]
    )
    activity_dates = activity.groupBy("distinct_id").agg(
        F.max("install_date").alias("install_date"),
        F.max("event_date").alias("last_activity_date"),
    )
    return filter_to_users(activity_dates, users)


def build_ledger_entries(
    requests: DataFrame,
    ledger: DataFrame,
    players: DataFrame,
    events: DataFrame,
    today: date,
) -> DataFrame:
    """Build ledger rows for the requests. Requests for recently active players are deferred as `NOT_STARTED`.

    The ad network step starts as completed if it is already done for the ticket or the user has no advertising ID.
    """
    is_inactive = ~is_true(
        F.datediff(F.lit(today), "last_activity_date") < INACTIVITY_DAYS
    )
    previous_statuses = get_latest_tickets(ledger).select(
        "ticket_id", is_completed("ad_network").alias("was_completed")
    )
    initial_statuses = {
        "analytics": F.lit(PENDING),
        "attribution": F.lit(PENDING),
        "ad_network": F.when(F.col("was_completed"), COMPLETED).otherwise(
            _initial_ad_network_status()
        ),
    }
    return (
        requests.join(
            get_user_activity_dates(requests, players, events), "distinct_id", "left"
        )
        .join(_get_advertising_id_flags(players), "distinct_id", "left")
        .join(previous_statuses, "ticket_id", "left")
        .select(
            "message_ts",
            "distinct_id",
            "ticket_id",
            "request_date",
            "install_date",
            "last_activity_date",
            is_inactive.alias("eligible"),
            *(
                F.when(is_inactive, status)
                .otherwise(NOT_STARTED)
                .alias(f"{system}_status")
                for system, status in initial_statuses.items()
            ),
        )
    )


def apply_vendor_responses(
    ledger: DataFrame, acknowledged_requests: DataFrame, players: DataFrame
) -> DataFrame:
    """Apply vendor responses to the open tickets in `acknowledged_requests` and return every ticket's state."""
    is_checked = F.col("checked")

    def resolve_vendor_status(vendor: str) -> Column:
        response = F.col(f"{vendor}_reply")
        should_update = (
            is_checked
            & (F.col(f"{vendor}_request_id") != "")
            & response.isNotNull()
            & ~is_completed(vendor)
        )
        new_status = F.when(
            fits(response, COMPLETED_RESPONSE_PATTERNS[vendor]), COMPLETED
        ).otherwise(PENDING)
        return F.when(should_update, new_status).otherwise(F.col(f"{vendor}_status"))

    statuses = {
        f"{vendor}_status": resolve_vendor_status(vendor)
        for vendor in COMPLETED_RESPONSE_PATTERNS
    }
    statuses["ad_network_status"] = F.coalesce(
        "ad_network_status", F.when(is_checked, _initial_ad_network_status())
    )
    pending_labels = (F.when(~is_completed(system), system) for system in SYSTEMS)
    pending_systems = F.concat_ws(",", *pending_labels)
    was_closed = is_true("is_request_completed")
    return (
        get_latest_tickets(ledger)
        .join(
            acknowledged_requests.select(
                "ticket_id", F.lit(True).alias("is_named")
            ).distinct(),
            "ticket_id",
            "left",
        )
        .join(_get_advertising_id_flags(players), "distinct_id", "left")
        .withColumn("checked", is_true("is_named") & ~was_closed)
        .withColumns(statuses)
        .select(
            "ticket_id",
            "ledger_id",
            "distinct_id",
            "checked",
            *statuses,
            all_of(map(is_completed, AUTOMATIC_SYSTEMS)).alias("automatic_done"),
            (was_closed | (is_checked & (pending_systems == ""))).alias(
                "is_request_completed"
            ),
            pending_systems.alias("pending_systems"),
        )
    )


def repair_ticket_ids(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace misparsed ticket IDs with the ID from the user's latest valid request, or drop the row if none exists."""
    ticket_id = F.col("ticket_id")
    latest_requests = latest_per_key(
        requests.where(ticket_id != MISPARSED_TICKET_ID),
        ["distinct_id"],
        ["message_ts"],
    )
    repaired = (
        ledger.join(
            latest_requests.select("distinct_id", ticket_id.alias("correct_ticket")),
            "distinct_id",
            "left",
        )
        .withColumn(
            "was_repaired",
            is_true(ticket_id == MISPARSED_TICKET_ID) & F.isnotnull("correct_ticket"),
        )
        .withColumn(
            "ticket_id",
            F.when(F.col("was_repaired"), F.col("correct_ticket")).otherwise(ticket_id),
        )
    )
    return delete_where(repaired, ticket_id == MISPARSED_TICKET_ID).select(
        *ledger.columns, "was_repaired"
    )


def get_pending_warehouse_tickets(ledger: DataFrame) -> DataFrame:
    """Return the latest row of each started request whose warehouse step is incomplete."""
    return (
        get_latest_tickets(ledger)
        .where(has_started() & ~is_completed("warehouse"))
        .dropna(subset="distinct_id")
    )


def mark_step_completed(
    ledger: DataFrame, entries: DataFrame, system: str
) -> DataFrame:
    """Return the ledger with the status of `system` set to completed for the given entries."""
    return update_by_key(
        ledger,
        entries.select("ledger_id", F.lit(COMPLETED).alias(f"{system}_status")),
        ["ledger_id"],
    )


def erasure_footprint(daily_row_counts: DataFrame, users: DataFrame) -> DataFrame:
    """Count total rows, rows to delete and affected users per date.

    `daily_row_counts` holds a row `count` per user and date. `users` must be deduplicated.
    """
    return (
        daily_row_counts.join(
            users.withColumn("is_due", F.lit(True)), "distinct_id", "left"
        )
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("rows_before"),
            F.sum(F.when(F.col("is_due"), F.col("count")).otherwise(0)).alias(
                "rows_deleted"
            ),
            F.count("is_due").alias("users_erased"),
        )
    )


def _get_advertising_id_flags(players: DataFrame) -> DataFrame:
    has_id = any_of(F.col(column) != "" for column in ADVERTISING_ID_COLUMNS)
    return players.select("distinct_id", has_id.alias("has_advertising_id"))


def _initial_ad_network_status() -> Column:
    return F.when(F.col("has_advertising_id"), PENDING).otherwise(COMPLETED)
