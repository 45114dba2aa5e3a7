"""Tests for user data erasure. All chat messages and advertising IDs are synthetic."""

import json
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gamesift.operators import filters
from gamesift.operators.erasure.mentions import count_user_references
from gamesift.operators.frames import create_literal_df
from gamesift.parallel import run_concurrently
from gamesift.plans.alerts.jobs import detect_anomalies
from gamesift.plans.erasure import jobs
from gamesift.plans.fraud.jobs import run_fraud_day
from gamesift.plans.ingestion import jobs as ingestion
from gamesift.plans.metrics import jobs as metrics
from gamesift.plans.metrics.jobs import build_player_daily
from gamesift.plans.quality.jobs import validate_release
from gamesift.sources.warehouse import ERASURE_AUDIT_TABLES
from tests.builders import (
    at,
    event,
    export_line,
    list_entry,
    player,
    rule,
    collect_tuples,
    values,
)
from tests.compare import collect_dicts
from tests.scans import changed_partitions, files_by_partition, count_scanned_rows

RUN_TIME = at("2026-01-20 12:00")
AD_ID = "11111111-2222-3333-4444-555555555555"


def make_message(day: int, text: str) -> dict:
    return {
        "message_ts": f"{at('2026-01-01', days=day - 1).timestamp():.6f}",
        "message_text": text,
    }


def ticket(ledger_id: int, ticket_id: str | None, user: str, **fields) -> dict:
    return {
        "ledger_id": ledger_id,
        "ticket_id": ticket_id,
        "distinct_id": user,
        "inserted_at": at("2026-01-01"),
        **fields,
    }


def test_intake_defers_active_players_and_recovers_from_write_failure(
    make_inputs, warehouse, stop_writing
):
    users = ("idle-14", "idle-13", "unknown")
    inputs = make_inputs(
        erasure_messages=[
            *(
                make_message(10 + n, f"delete user_id: {user}, ticket {n}")
                for n, user in enumerate(users)
            ),
            make_message(14, "delete that user, see ticket"),
            make_message(1, "delete user_id: too-early, ticket 9"),
        ],
        erasure_ledger=[ticket(40, "old", "someone")],
        players=[player(user, last_gaid=AD_ID) for user in users[:2]],
        game_events=[
            event("idle-14", "merge", at("2026-01-06")),
            event("idle-13", "merge", at("2026-01-07")),
        ],
    )
    with stop_writing("erasure_outbox"):
        jobs.take_in_requests(inputs, warehouse, RUN_TIME, date(2026, 1, 2))
    for _ in range(2):
        report = jobs.take_in_requests(inputs, warehouse, RUN_TIME, date(2026, 1, 2))
        assert report == {"started": 2, "deferred": 1, "unreadable": 1}
    ledger_rows = collect_tuples(
        warehouse["erasure_ledger"].read(),
        "ledger_id",
        "distinct_id",
        "ad_network_status",
        "warehouse_status",
    )
    assert [row[1:] for row in ledger_rows] == [
        ("someone", None, None),
        ("idle-14", "pending", "not started"),
        ("idle-13", "not started", "not started"),
        ("unknown", "completed", "not started"),
    ]
    assert collect_tuples(warehouse["erasure_outbox"].read(), "system", "subject") == [
        ("ad_network", AD_ID),
        *(
            (system, user)
            for system in ("analytics", "attribution")
            for user in ("idle-14", "unknown")
        ),
    ]


def test_status_update_changes_only_latest_rows_of_checked_tickets(
    make_inputs, warehouse
):
    reply_fields = {
        "analytics_status": "pending",
        "analytics_request_id": "r",
        "analytics_reply": "DONE",
    }
    inputs = make_inputs(
        erasure_ledger=[
            ticket(1, "7", "a", **reply_fields),
            ticket(2, "7", "a", **reply_fields),
            ticket(3, "8", "b", **reply_fields),
        ],
        erasure_messages=[make_message(10, ":computer: delete user_id: a, ticket 7")],
    )
    expected = {
        row["ledger_id"]: row | {"checked_at": None}
        for row in collect_dicts(inputs.read("erasure_ledger"))
    }
    expected[2] |= {"analytics_status": "completed", "ad_network_status": "completed"}
    expected[2]["checked_at"] = RUN_TIME.replace(tzinfo=None)
    for _ in range(2):
        assert jobs.update_statuses(inputs, warehouse, RUN_TIME) == {
            "closed": 0,
            "still_open": 1,
        }
        assert {
            row["ledger_id"]: row
            for row in collect_dicts(warehouse["erasure_ledger"].read())
        } == expected


def test_ledger_backfill_adds_missing_date_columns(make_inputs, warehouse):
    inputs = make_inputs(
        erasure_ledger=[ticket(1, "7", "a"), ticket(2, "8", "stranger")],
        players=[player("a")],
    )
    ledger = warehouse["erasure_ledger"]
    ledger.replace(inputs.read("erasure_ledger").select("ledger_id", "distinct_id"))
    for _ in range(2):
        assert jobs.backfill_ledger(inputs, warehouse) == {"rows": 2, "updated": 1}
        assert collect_tuples(ledger.read()) == [
            (1, "a", date(2025, 6, 1), None),
            (2, "stranger", None, None),
        ]


def test_ledger_repair_recovers_from_write_failure_and_is_idempotent(
    make_inputs, warehouse, stop_writing
):
    inputs = make_inputs(
        erasure_ledger=[
            ticket(1, "number", "a"),
            ticket(2, "number", "b"),
            ticket(3, None, "a"),
        ],
        erasure_messages=[make_message(10, "Ticket number 7: delete user_id: a")],
    )
    with stop_writing("erasure_ledger"):
        jobs.repair_ledger(inputs, warehouse)
    assert jobs.repair_ledger(inputs, warehouse) == {
        "rows": 2,
        "updated": 1,
        "deleted": 1,
    }
    assert jobs.repair_ledger(inputs, warehouse) == {
        "rows": 2,
        "updated": 0,
        "deleted": 0,
    }
    assert collect_tuples(
        warehouse["erasure_ledger"].read(), "ledger_id", "ticket_id"
    ) == [(1, "7"), (3, None)]


@pytest.mark.parametrize("max_broadcast_users", [1, 0])
def test_erasure_rewrites_only_partitions_containing_due_users(
    make_inputs, warehouse, stop_writing, monkeypatch, max_broadcast_users
):
    monkeypatch.setattr(filters, "MAX_BROADCAST_USERS", max_broadcast_users)
    users_by_date = {
        "2026-01-01": ["kept"],
        "2026-01-02": ["due", "due", "kept", None],
        "2026-01-03": ["due"],
    }
    inputs = make_inputs(
        game_events=[
            event(user, "merge", at(day))
            for day, users in users_by_date.items()
            for user in users
        ],
        erasure_ledger=[
            ticket(1, "7", "due", analytics_status="pending"),
            ticket(2, "8", "kept"),
        ],
    )
    event_log = warehouse["event_log"]
    event_log.replace(inputs.events)
    unaffected_files = event_log.read([date(2026, 1, 1)]).inputFiles()
    with stop_writing("event_log"):
        jobs.erase_due_users(inputs, warehouse)
    assert event_log.read().count() == 6

    assert [
        jobs.erase_due_users(inputs, warehouse)["rows_deleted"] for _ in range(2)
    ] == [3, 0]
    assert collect_tuples(event_log.read()) == collect_tuples(
        inputs.events.where("distinct_id IS DISTINCT FROM 'due'")
    )
    assert event_log.read([date(2026, 1, 1)]).inputFiles() == unaffected_files
    stored_dirs = {
        str(path) for path in Path(event_log.path).glob("data/*/event_date=*")
    }
    active_dirs = {
        str(Path(file.removeprefix("file://")).parent)
        for file in event_log.read().inputFiles()
    }
    assert (
        set(values(warehouse["erasure_purge_list"].read(), "path"))
        == stored_dirs - active_dirs
    )


def read_stored_user_ids(warehouse, table_name: str) -> set[str]:
    files = Path(warehouse[table_name].path).rglob("*.parquet")
    return {
        user
        for file in files
        for user in pq.ParquetFile(file)
        .read(["distinct_id"])["distinct_id"]
        .to_pylist()
    }


def test_request_completes_end_to_end_after_write_failure(
    make_inputs, warehouse, stop_writing
):
    inputs = make_inputs(
        erasure_messages=[make_message(10, "delete user_id: leaver, ticket 7")],
        players=[player("leaver", last_gaid=AD_ID)],
        game_events=[
            event(user, "merge", at("2025-12-01")) for user in ("leaver", "stayer")
        ],
    )
    build_player_daily(inputs, warehouse)
    with stop_writing("player_daily"):
        jobs.complete_requests(inputs, warehouse, RUN_TIME)
    for system in ("analytics", "attribution", "ad_network", "game_state"):
        assert jobs.confirm_step(inputs, warehouse, system, ["7"]) == {"confirmed": 1}
    assert jobs.complete_requests(inputs, warehouse, at("2026-01-21"))["closed"] == 1

    build_player_daily(inputs, warehouse)
    assert (
        read_stored_user_ids(warehouse, "event_log")
        == read_stored_user_ids(warehouse, "player_daily")
        == {"stayer"}
    )
    assert values(warehouse["erasure_ledger"].read(), "is_request_completed") == [True]
    assert values(warehouse["erasure_outbox"].read(), "system") == [
        "ad_network",
        "analytics",
        "attribution",
    ]


def test_warehouse_step_completes_only_after_files_from_earlier_runs_are_purged(
    make_inputs, warehouse, monkeypatch
):
    inputs = make_inputs(
        game_events=[event("due", "merge", at("2026-01-01"))],
        erasure_ledger=[ticket(1, "7", "due", analytics_status="pending")],
    )
    warehouse["event_log"].replace(inputs.events)
    monkeypatch.setattr("gamesift.sources.tables.THIS_RUN", "later")
    assert jobs.erase_due_users(inputs, warehouse)["folders_to_purge"] == 1
    assert not warehouse["erasure_ledger"].exists()
    shutil.rmtree(*values(warehouse["erasure_purge_list"].read(), "path"))
    assert jobs.erase_due_users(inputs, warehouse)["folders_to_purge"] == 0
    assert values(warehouse["erasure_ledger"].read(), "warehouse_status") == [
        "completed"
    ]
    assert not read_stored_user_ids(warehouse, "event_log")


def test_status_update_applies_replies_and_rows_added_between_runs(
    make_inputs, warehouse
):
    pending_ticket = ticket(
        1, "7", "a", analytics_status="pending", analytics_request_id="r"
    )
    other_tables = {
        "erasure_messages": [
            make_message(10, ":computer: delete user_id: a, ticket 7")
        ],
        "players": [player("a", last_gaid=AD_ID)],
    }
    for ledger_rows in (
        [pending_ticket],
        [pending_ticket | {"analytics_reply": "done"}, ticket(2, "8", "b")],
    ):
        jobs.update_statuses(
            make_inputs(erasure_ledger=ledger_rows, **other_tables), warehouse, RUN_TIME
        )
    statuses = collect_tuples(
        warehouse["erasure_ledger"].read(),
        "ticket_id",
        "analytics_status",
        "ad_network_status",
    )
    assert statuses == [("7", "completed", "pending"), ("8", None, None)]
    assert collect_tuples(warehouse["erasure_outbox"].read(), "system", "subject") == [
        ("ad_network", AD_ID)
    ]


def test_confirm_step_rewrites_only_affected_ledger_partition(make_inputs, warehouse):
    inputs = make_inputs(
        erasure_ledger=[
            ticket(1, "7", "a"),
            ticket(5000, "8", "b"),
            ticket(5001, "9", "c"),
        ]
    )
    jobs.confirm_step(inputs, warehouse, "game_state", ["7"])
    ledger = warehouse["erasure_ledger"]
    files_before = files_by_partition(ledger)
    jobs.confirm_step(inputs, warehouse, "game_state", ["8"])
    assert (set(files_before), changed_partitions(ledger, files_before)) == (
        {"0", "4"},
        {"4"},
    )
    statuses = collect_tuples(ledger.read(), "ticket_id", "game_state_status")
    assert statuses == [("7", "completed"), ("8", "completed"), ("9", None)]


def test_ticket_lookup_prunes_partitions_includes_new_rows_and_confirmation_is_idempotent(
    make_inputs, warehouse
):
    existing_rows = [
        ticket(ledger_id, str(ledger_id), "a") for ledger_id in range(0, 8000, 10)
    ]
    jobs.confirm_step(
        make_inputs(erasure_ledger=existing_rows), warehouse, "game_state", ["0"]
    )
    inputs = make_inputs(
        erasure_ledger=[
            *existing_rows,
            ticket(9000, "5000", "a", analytics_reply="done"),
        ]
    )
    ticket_df = jobs.get_ticket_rows(inputs, warehouse, ["5000", "unknown"])
    ledger = warehouse["erasure_ledger"]
    assert collect_tuples(ticket_df, "ledger_id", "analytics_reply") == [
        (5000, None),
        (9000, "done"),
    ]
    assert {
        file for file in ticket_df.inputFiles() if ledger.path in file
    } == files_by_partition(ledger)["4"]
    assert (
        count_scanned_rows(ledger.read().where("ticket_id IN ('5000', 'unknown')"))
        < len(existing_rows) / 4
    )

    for ticket_ids, expected_partitions in (
        (["5000"], {"8"}),
        (["5000"], set()),
        (["unknown"], set()),
    ):
        files_before = files_by_partition(ledger)
        jobs.confirm_step(inputs, warehouse, "game_state", ticket_ids)
        assert changed_partitions(ledger, files_before) == expected_partitions
    assert values(
        ledger.read().where("game_state_status = 'completed'"), "ledger_id"
    ) == [0, 9000]


def test_erased_user_is_absent_from_all_non_audit_tables_after_rebuild(
    make_inputs, warehouse
):
    noon = at("2026-01-10 12:00")
    users = ("leaver", "stayer")
    fields = {
        "device_id": "shared",
        "version_float": 2.0,
        "credit_balance": -1.0,
        "delta_credits": -5.0,
    }
    inputs = make_inputs(
        game_events=[
            event(
                user,
                "generation",
                at("2026-01-10 12:00", minutes=offset, seconds=second),
                chapter=9.0 - offset,
                **fields,
            )
            for offset, user in zip((0, 5), users)
            for second in range(101)
        ],
        players=list(map(player, users)),
        user_lists=[list_entry("fraudsters", user, manual_flag=1) for user in users],
        vendor_lines=[export_line("crash", noon, distinct_id=user) for user in users],
        alert_rules=[rule("count", "crash", alert_threshold=0.0)],
        erasure_ledger=[ticket(1, "7", "leaver", analytics_status="pending")],
    )

    def build_tables() -> None:
        upstream_jobs = {
            "export": lambda: ingestion.collect_events(inputs, warehouse, noon, noon),
            "log": lambda: ingestion.store_events(inputs, warehouse, RUN_TIME.date()),
            "users": lambda: ingestion.store_user_tables(inputs, warehouse),
            "rollups": lambda: metrics.refresh_rollups(
                inputs, warehouse, RUN_TIME.date()
            ),
            "summary": lambda: metrics.refresh_event_summary(inputs, warehouse),
            "losses": lambda: metrics.find_state_losses(inputs, warehouse),
            "engagement": lambda: metrics.report_engagement(inputs, warehouse),
            "release": lambda: validate_release(
                inputs, warehouse, 1.0, 2.0, include=["distinct_id"]
            ),
        }
        downstream_jobs = {
            "alerts": lambda: detect_anomalies(inputs, warehouse, noon, noon),
            "fraud": lambda: run_fraud_day(inputs, warehouse, RUN_TIME),
        }
        for job_group in (upstream_jobs, downstream_jobs):
            run_concurrently(inputs.spark, job_group)

    def find_tables_with_user(user: str) -> set[str]:
        files = Path(warehouse.root).rglob("*.parquet")
        matching_files = (
            file
            for file in files
            if user in str(pq.ParquetFile(file).read().to_pylist())
        )
        return {
            file.relative_to(warehouse.root).parts[0] for file in matching_files
        } - set(ERASURE_AUDIT_TABLES)

    build_tables()
    tables_before = find_tables_with_user("leaver")
    assert {
        "marker_outbox",
        "minute_alert_outbox",
        "power_user_days",
        "state_losses",
        "validation_report",
    } < tables_before
    assert (
        jobs.erase_due_users(inputs, warehouse)["rows_deleted_by_table"]["state_losses"]
        == 1
    )
    assert (find_tables_with_user("leaver"), find_tables_with_user("stayer")) == (
        set(),
        tables_before - {"state_losses"},
    )
    (body,) = values(warehouse["marker_outbox"].read(), "body")
    assert [update["$distinct_id"] for update in json.loads(body)] == ["stayer"]
    assert values(warehouse["erasure_ledger"].read(), "warehouse_status") == [
        "completed"
    ]
    build_tables()
    assert not find_tables_with_user("leaver")


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_count_user_references_counts_each_row_once_and_only_given_users(
    spark, can_broadcast
):
    losses = [
        (1, "a", "b"),
        (1, "a", "b"),
        (2, "kept", None),
        (2, None, None),
        (3, "other", "a"),
    ]
    losses_df = create_literal_df(
        spark, losses, "day int, distinct_id_before string, distinct_id_after string"
    )
    users_df = create_literal_df(
        spark, zip(["a", "b", "absent", None]), "distinct_id string"
    )
    summary = count_user_references(
        losses_df, users_df, losses_df["day"], can_broadcast
    ).first()
    assert (summary.rows, summary.users, sorted(summary.partitions)) == (5, 2, [1, 3])
