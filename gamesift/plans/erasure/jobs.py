"""Jobs that maintain `erasure_ledger` and delete user data from the warehouse."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import build_struct
from gamesift.functions.numbers import total
from gamesift.functions.times import timestamp_literal, to_utc, within
from gamesift.operators.erasure import ledger as tickets
from gamesift.operators.erasure.ledger import NOT_STARTED, PENDING
from gamesift.operators.erasure.mentions import (
    count_user_references,
    mask_user_ids_except,
    has_user_id_columns,
)
from gamesift.operators.erasure.requests import (
    get_advertising_ids,
    extract_requests,
    is_deletion_request,
    message_date,
)
from gamesift.operators.filters import can_broadcast_users
from gamesift.operators.frames import (
    join_null_safe,
    create_literal_df,
    count_rows_by_value,
    union_all,
)
from gamesift.operators.merging import (
    backfill_columns,
    diff_snapshots,
    update_by_key,
    with_missing_columns,
)
from gamesift.parallel import run_concurrently
from gamesift.plans.ingestion.jobs import take_in_events
from gamesift.plans.steps import Report
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import Workspace, materialize
from gamesift.sources.tables import Table
from gamesift.sources.warehouse import ERASURE_AUDIT_TABLES, Warehouse

# Generated IDs start far above those of the source ledger to avoid collisions as it grows.
FIRST_GENERATED_LEDGER_ID = 1 << 62
OUTBOX_KEY = ("message_ts", "ticket_id", "system", "subject")
ERASURE_REPORT_SCHEMA = "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint, users_erased bigint"


def complete_requests(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Report:
    """Process deletion requests end to end: record them, erase the users and apply the responses received so far.

    Every step is idempotent, so the job can be rerun after an interruption or after `confirm_step`.
    """
    return {
        **take_in_requests(inputs, warehouse, run_time, first_day, last_day),
        **erase_due_users(inputs, warehouse),
        **update_statuses(
            inputs, warehouse, run_time, first_day, last_day, check_all_started=True
        ),
    }


def take_in_requests(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Report:
    """Extract new deletion requests from the messages in a date range and append them to the ledger.

    Vendor requests for eligible entries are written to `erasure_outbox`. A deferred request is recorded again
    once it becomes eligible; a started request is never recorded again.
    """
    ledger = _load_current_ledger(inputs, warehouse)
    messages = _read_messages(inputs, first_day, last_day)
    requests = extract_requests(messages)
    new_requests = requests.where(F.col("stage") == "new")
    entries = tickets.build_ledger_entries(
        new_requests, ledger, inputs.players, inputs.events, to_utc(run_time).date()
    )
    next_id = max(
        (ledger.agg(F.max("ledger_id")).first()[0] or 0) + 1, FIRST_GENERATED_LEDGER_ID
    )
    entries_with_ids = (
        entries.join(
            ledger.groupBy("ticket_id").agg(F.max("inserted_at").alias("inserted_at")),
            "ticket_id",
            "left",
        )
        .withColumn(
            "inserted_at", F.greatest("inserted_at", timestamp_literal(run_time))
        )
        .orderBy("message_ts")
        .withColumn("ledger_id", F.monotonically_increasing_id() + next_id)
    )
    entries = materialize(entries_with_ids, "requests")

    table = warehouse["erasure_ledger"]
    _store_ledger(warehouse, with_missing_columns(ledger, entries))
    unstarted_entries = entries.join(
        table.read().where("eligible"), "message_ts", "left_anti"
    )
    vendor_requests = union_all(
        [
            _build_user_requests(unstarted_entries),
            _build_device_requests(unstarted_entries, inputs.players),
        ]
    )
    warehouse["erasure_outbox"].append_new(vendor_requests, OUTBOX_KEY)
    initial_statuses = {
        f"{system}_status": F.lit(NOT_STARTED) for system in tickets.MANUAL_SYSTEMS
    }
    new_rows = unstarted_entries.withColumns(
        {**initial_statuses, "is_request_completed": F.lit(False)}
    )
    join_keys = ["message_ts", "eligible"]
    table.append(
        join_null_safe(new_rows, table.read().select(join_keys), join_keys, "left_anti")
    )

    eligibility_counts = count_rows_by_value(entries, "eligible")
    unparsed_count = (
        messages.where(is_deletion_request())
        .join(requests, "message_ts", "left_anti")
        .count()
    )
    return {
        "started": eligibility_counts.get(True, 0),
        "deferred": eligibility_counts.get(False, 0),
        "unreadable": unparsed_count,
    }


def update_statuses(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    first_day: date | None = None,
    last_day: date | None = None,
    check_all_started: bool = False,
) -> Report:
    """Apply vendor responses to open tickets marked as in progress by the messages in a date range.

    Only the latest ledger row of each such ticket is updated. Tickets that become pending on the ad network have
    their requests appended to `erasure_outbox`. `erasure_tickets` is overwritten with the state of every ticket.
    """
    ledger = _load_current_ledger(inputs, warehouse)
    tickets_to_check = extract_requests(
        _read_messages(inputs, first_day, last_day)
    ).where(F.col("stage") == "in_progress")
    if check_all_started:
        started_tickets = tickets.get_latest_tickets(ledger).where(
            tickets.has_started()
        )
        tickets_to_check = tickets_to_check.select("ticket_id").union(
            started_tickets.select("ticket_id")
        )
    tickets_table = warehouse["erasure_tickets"]
    tickets_table.replace(
        tickets.apply_vendor_responses(ledger, tickets_to_check, inputs.players)
    )
    checked_tickets = tickets_table.read().where("checked")
    missing_ad_status = checked_tickets.join(
        ledger.where(F.isnull("ad_network_status")).select("ledger_id", "message_ts"),
        "ledger_id",
    )
    warehouse["erasure_outbox"].append_new(
        _build_device_requests(missing_ad_status, inputs.players), OUTBOX_KEY
    )
    status_columns = (f"{system}_status" for system in tickets.AUTOMATIC_SYSTEMS)
    completed_flag = F.when(F.col("is_request_completed"), True).alias(
        "is_request_completed"
    )
    updates = checked_tickets.select(
        "ledger_id",
        *status_columns,
        completed_flag,
        timestamp_literal(run_time).alias("checked_at"),
    )
    _store_ledger(warehouse, update_by_key(ledger, updates, ["ledger_id"]))
    completion_counts = count_rows_by_value(checked_tickets, "is_request_completed")
    return {
        "closed": completion_counts.get(True, 0),
        "still_open": completion_counts.get(False, 0),
    }


def confirm_step(
    inputs: Inputs, warehouse: Warehouse, system: str, ticket_ids: Sequence[str]
) -> Report:
    """Mark the step for a system, such as 'ad_network' or 'game_state', as completed on the given tickets.

    Tickets are looked up with Parquet predicate pushdown, and only the ledger partitions containing them are read.
    """
    if system not in tickets.SYSTEMS or system == "warehouse":
        raise ValueError(f"{system!r} is not a system that confirms its own step")
    confirmed_tickets = materialize(
        tickets.get_latest_tickets(get_ticket_rows(inputs, warehouse, ticket_ids)),
        "confirmed",
    )
    incomplete_tickets = confirmed_tickets.where(~tickets.is_completed(system))
    updates = tickets.mark_step_completed(
        incomplete_tickets, incomplete_tickets, system
    )
    source_ledger = inputs.read("erasure_ledger")
    warehouse["erasure_ledger"].merge(
        updates, incomplete_tickets.select("ledger_id"), initial=source_ledger
    )
    return {"confirmed": confirmed_tickets.count()}


def get_ticket_rows(
    inputs: Inputs, warehouse: Warehouse, ticket_ids: Sequence[str]
) -> DataFrame:
    """Return the current ledger rows for the given tickets, including updates from the source ledger."""
    table = warehouse["erasure_ledger"]
    ticket_filter = F.col("ticket_id").isin(list(ticket_ids))
    source_ledger = _load_delivered_ledger(inputs, warehouse)
    if not table.exists():
        return source_ledger.where(ticket_filter)
    # A repaired row has a different ticket ID from its source row, so merge whole partitions before filtering.
    ledger_ids = union_all(
        df.where(ticket_filter).select("ledger_id")
        for df in (table.read(), source_ledger)
    )
    partitions = table.partitions_of(ledger_ids)
    return tickets.merge_ledger_updates(
        table.read(partitions), source_ledger.where(table.layout.value.isin(partitions))
    ).where(ticket_filter)


def backfill_ledger(inputs: Inputs, warehouse: Warehouse) -> Report:
    """Backfill the ledger's missing install and last-activity dates. Changed rows are flagged in `ledger_backfill`."""
    ledger = _load_current_ledger(inputs, warehouse)
    activity_dates = tickets.get_user_activity_dates(
        ledger, inputs.players, inputs.events
    )
    backfilled = backfill_columns(
        ledger, activity_dates, ["distinct_id"], "was_backfilled"
    )
    return _rewrite_ledger(warehouse, backfilled, "was_backfilled", "ledger_backfill")


def repair_ledger(inputs: Inputs, warehouse: Warehouse) -> Report:
    """Correct or delete ledger rows with a misparsed ticket ID. Changed rows are flagged in `ledger_repair`."""
    ledger = _load_current_ledger(inputs, warehouse)
    repaired = tickets.repair_ticket_ids(
        ledger, extract_requests(inputs.read("erasure_messages"))
    )
    dropped_ids = ledger.join(repaired, "ledger_id", "left_anti").select("ledger_id")
    warehouse["dropped_ledger_rows"].append_new(dropped_ids, ["ledger_id"])
    report = _rewrite_ledger(warehouse, repaired, "was_repaired", "ledger_repair")
    return {**report, "deleted": ledger.count() - report["rows"]}


def erase_due_users(inputs: Inputs, warehouse: Warehouse) -> Report:
    """Delete users with a pending warehouse step from all tables that reference them, except erasure audit tables.

    Newly loaded raw events are ingested into `event_log` first. Only partitions that reference a pending user are
    rewritten, and `erased_users` excludes those users from all later writes. Per-table counts are written to
    `erasure_sweep`, and per-date event log counts to `erasure_footprint`. Superseded files are deleted if this run
    wrote them; those from earlier runs are listed in `erasure_purge_list` for the storage retention process. The
    warehouse step is marked completed by the first run that finds no remaining user references or superseded files.
    """
    ledger = _load_current_ledger(inputs, warehouse)
    take_in_events(inputs, warehouse)
    pending_tickets = tickets.get_pending_warehouse_tickets(ledger)
    users = materialize(pending_tickets.select("distinct_id").distinct(), "due-users")
    footprint_table = warehouse["erasure_footprint"]
    with Workspace(inputs.spark, "erasure") as workspace:
        events = warehouse["event_log"].read().select("event_date", "distinct_id")
        if can_broadcast_users(users):
            events = mask_user_ids_except(events, users)
        user_day_counts = workspace.keep(
            events.groupBy("event_date", "distinct_id").count(), "user-days"
        )
        footprint_table.replace(tickets.erasure_footprint(user_day_counts, users))
        grouped_by_user = users.join(user_day_counts, "distinct_id", "left").groupBy(
            "distinct_id"
        )
        warehouse["erased_users"].append_new(
            grouped_by_user.agg(total("count").alias("events_deleted")), ["distinct_id"]
        )

    tables = {
        name: warehouse[name]
        for name in warehouse.table_names()
        if name not in ERASURE_AUDIT_TABLES
    }
    tables = {
        name: table
        for name, table in tables.items()
        if has_user_id_columns(table.current().schema.names)
    }
    # If the user list is small enough to broadcast, files are filtered without a shuffle and keep their partitioning.
    erase_from_table = partial(
        _erase_users_from_table,
        users=users,
        in_place=can_broadcast_users(warehouse["erased_users"].read()),
    )
    counts = run_concurrently(
        inputs.spark,
        {name: partial(erase_from_table, table) for name, table in tables.items()},
    )
    paths_to_purge = [path for table in tables.values() for path in table.purge()]
    warehouse.replace_all(
        erasure_sweep=create_literal_df(
            inputs.spark,
            [(name, *counts[name]) for name in tables],
            ERASURE_REPORT_SCHEMA,
        ).coalesce(1),
        erasure_purge_list=create_literal_df(
            inputs.spark, zip(paths_to_purge), "path string"
        ).coalesce(1),
    )
    if not paths_to_purge:
        _store_ledger(
            warehouse, tickets.mark_step_completed(ledger, pending_tickets, "warehouse")
        )
    deleted_by_table = {
        name: rows_deleted for name, (_, rows_deleted, _, _) in counts.items()
    }
    return {
        "rows_deleted": deleted_by_table["event_log"],
        "rows_deleted_by_table": deleted_by_table,
        "folders_to_purge": len(paths_to_purge),
    }


def _erase_users_from_table(
    table: Table, users: DataFrame, in_place: bool
) -> tuple[int, int, int, int]:
    """Rewrite the partitions that reference the users, then verify that no references remain.

    The write itself filters out erased users. Returns (rows before, rows deleted, rows after, users erased).
    """
    before = after = count_user_references(
        table.read(), users, table.layout.value, in_place
    ).first()
    if before.users:
        partitions = before.partitions if table.layout.partition else None
        table.replace(table.read(partitions), partitions, is_gathered=in_place)
        after = count_user_references(
            table.read(), users, table.layout.value, in_place
        ).first()
    if after.users:
        raise RuntimeError(
            f"{table.path} still names {after.users} of the users who are due"
        )
    return before.rows, before.rows - after.rows, after.rows, before.users


def _store_ledger(warehouse: Warehouse, ledger: DataFrame) -> None:
    """Write `ledger` to `erasure_ledger`, overwriting only the partitions with changed rows."""
    table = warehouse["erasure_ledger"]
    key_columns = ["ledger_id"]
    if not table.exists():
        table.replace(ledger)
        return
    diff = diff_snapshots(
        with_missing_columns(table.read(), ledger), ledger, key_columns, ledger.columns
    )
    changed_rows = materialize(
        diff.where(F.col("change") != "unchanged").select(*key_columns, "new"),
        "ledger-changes",
    )
    table.merge(
        changed_rows.dropna(subset="new").select("new.*"),
        changed_rows.select(key_columns),
    )


def _load_current_ledger(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Return the stored ledger merged with source ledger updates, excluding rows dropped by a repair."""
    source_ledger = _load_delivered_ledger(inputs, warehouse)
    if not warehouse["erasure_ledger"].exists():
        return source_ledger
    return materialize(
        tickets.merge_ledger_updates(warehouse["erasure_ledger"].read(), source_ledger),
        "ledger",
    )


def _load_delivered_ledger(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    source_ledger = inputs.read("erasure_ledger")
    tombstones = warehouse["dropped_ledger_rows"]
    if warehouse["erasure_ledger"].exists() and tombstones.exists():
        return source_ledger.join(tombstones.read(), "ledger_id", "left_anti")
    return source_ledger


def _read_messages(
    inputs: Inputs, first_day: date | None, last_day: date | None
) -> DataFrame:
    return inputs.read("erasure_messages").where(
        within(message_date(), first_day, last_day)
    )


def _build_user_requests(entries: DataFrame) -> DataFrame:
    """Build one outbox row per eligible entry and `system` that deletes by user ID, with that ID as `subject`."""
    request_structs = [
        build_struct(system=system, subject=F.col("distinct_id"))
        for system in tickets.COMPLETED_RESPONSE_PATTERNS
    ]
    return entries.where("eligible").select(
        "message_ts", "ticket_id", "distinct_id", F.inline(F.array(*request_structs))
    )


def _build_device_requests(entries: DataFrame, players: DataFrame) -> DataFrame:
    """Build one outbox row per advertising ID for entries pending on the ad network, with that ID as `subject`."""
    pending_entries = entries.where(F.col("ad_network_status") == PENDING)
    device_entries = pending_entries.join(
        get_advertising_ids(pending_entries, players).where("needs_request"),
        "distinct_id",
    )
    request_columns = F.lit("ad_network").alias("system"), F.col(
        "advertising_id"
    ).alias("subject")
    return device_entries.select(
        "message_ts", "ticket_id", "distinct_id", *request_columns
    )


def _rewrite_ledger(
    warehouse: Warehouse, ledger: DataFrame, flag_column: str, audit_table_name: str
) -> Report:
    """Write `ledger` to an audit table and then to `erasure_ledger`. `flag_column` marks the changed rows."""
    warehouse[audit_table_name].replace(ledger)
    audit_df = warehouse[audit_table_name].read()
    _store_ledger(warehouse, audit_df.drop(flag_column))
    return (
        audit_df.agg(
            F.count("*").alias("rows"), F.count_if(flag_column).alias("updated")
        )
        .first()
        .asDict()
    )
