"""Boundary tests for each rule's thresholds, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from gamesift.plans.index import discover_queries
from gamesift.plans.lists.jobs import refresh_temporary_users
from gamesift.plans.metrics.jobs import refresh_rollups
from tests.builders import (
    at,
    event,
    list_entry,
    player,
    purchase,
    collect_tuples,
    values,
)

NOON = "2025-06-02 12:00"


@pytest.fixture
def result(spark, make_inputs):
    """Return a query runner that collects the given columns. Users not in `players` install the day before NOON."""

    def run_query(
        query: str, events: list[dict], *columns: str, players: tuple[dict, ...] = ()
    ) -> list[tuple]:
        missing_player_ids = {row["distinct_id"] for row in events} - {
            None,
            *(row["distinct_id"] for row in players),
        }
        inputs = make_inputs(
            game_events=events, players=[*players, *map(player, missing_player_ids)]
        )
        return collect_tuples(
            discover_queries()[query](spark, inputs.data_dir), *columns
        )

    return run_query


def test_duplicate_transaction_requires_same_user_and_store_with_distinct_timestamps(
    result,
):
    def make_pair(
        user: str,
        first: dict,
        second: dict | None = None,
        start: str = NOON,
        gap_ms: int = 1,
    ) -> list[dict]:
        return [
            purchase(user, at(start), **first),
            purchase(user, at(start, milliseconds=gap_ms), **(second or first)),
        ]

    apple_fields = {"payment_platform": "apple", "purchase_id": "t"}
    events = [
        *make_pair("reused", apple_fields),
        *make_pair("by os", {"mp_os": "Android", "google_order_number": ""}),
        *make_pair("same time", apple_fields, gap_ms=0),
        *make_pair(
            "two stores",
            apple_fields,
            {"payment_platform": "stash", "checkout_id": "t"},
        ),
        *make_pair("no id", {"payment_platform": "apple", "checkout_id": "t"}),
        *make_pair("test currency", apple_fields, apple_fields | {"currency": "UAH"}),
        *make_pair("studio", apple_fields, apple_fields | {"mp_country_code": "IL"}),
        *make_pair("too early", apple_fields, start="2025-05-14 23:59:59.999"),
    ]
    actual = result(
        "fraud_duplicate_transactions", events, "distinct_id", "reused_ids", "max_uses"
    )
    assert actual == [("by os", 1, 2), ("reused", 1, 2)]


def test_penny_purchase_requires_exact_local_price(result):
    prices = {"once": [0.01, 0.011], "twice": [0.01, 0.01], "never": [0.0, None, 5.0]}
    events = [
        purchase(user, at(NOON), 0.01, price_original=price)
        for user in prices
        for price in prices[user]
    ]
    events.append(purchase("once", at("2025-02-28 23:59"), price_original=0.01))
    actual = result(
        "fraud_penny_purchases", events, "distinct_id", "penny_purchases", "is_repeated"
    )
    assert actual == [("once", 1, False), ("twice", 2, True)]


def test_flags_consecutive_purchases_without_intervening_click(result):
    intervening_events = {"clicked": "purchase_click", "played": "merge"}
    events = [
        purchase(user, at(NOON, hours=hours))
        for user in intervening_events
        for hours in (0, 50)
    ]
    events += [
        event(user, name, at(NOON, hours=1))
        for user, name in intervening_events.items()
    ]
    events += [purchase("tied", at(NOON)) for _ in range(2)]
    assert result("fraud_purchase_flow", events) == [
        ("played", 1, "2025-06-02 12:00:00")
    ]


def test_flags_tutorial_balance_only_above_threshold_for_non_payers(result):
    balances = {
        "at limits": (4990, 4950),
        "first": (4991, 0),
        "last": (0, 4951),
        "paid": (9000, 9000),
    }
    events = [
        event(
            user,
            "merge",
            at(NOON, minutes=minute),
            chapter=3.4,
            credit_balance=float(balance),
        )
        for user in balances
        for minute, balance in enumerate(balances[user])
    ]
    events.append(purchase("paid", at(NOON), chapter=3.0))
    events.append(event("late", "merge", at(NOON), chapter=3.5, credit_balance=9000.0))
    assert result("fraud_tutorial_balance", events) == [
        ("first", 4991, 0, 4991),
        ("last", 0, 4951, 4951),
    ]


def test_flags_recent_install_with_two_first_chapter_purchases(result):
    chapters = {"twice": (0.5, 1.4), "once": (1.0, 1.5), "veteran": (1.0, 1.0)}
    events = [
        purchase(user, at(NOON), 2.5, chapter=chapter)
        for user in chapters
        for chapter in chapters[user]
    ]
    installs = (player("twice", "2025-03-01"), player("veteran", "2025-02-28"))
    assert result("fraud_first_chapter_purchases", events, players=installs) == [
        ("twice", 2, 5.0)
    ]


def test_player_lifetime_uses_unpriced_first_purchase_and_last_non_null_state(result):
    events = [
        purchase("u", at(NOON), None, chapter=2.0),
        purchase("u", at(NOON, days=2), 3.0, chapter=4.5),
        event("u", "merge", at(NOON, days=3)),
    ]
    columns = (
        "active_days",
        "ltv_revenue",
        "first_purchase_time",
        "first_purchase_value",
        "last_chapter",
    )
    retention_columns = ("d0_retention", "d1_retention", "d3_retention")
    assert result(
        "player_lifetime",
        events,
        *columns,
        *retention_columns,
        players=(player("idle"),)
    ) == [
        (0, 0.0, None, None, None, 0, 0, 0),
        (3, 3.0, datetime(2025, 6, 2, 12), None, 5, 0, 1, 1),
    ]


def test_restore_is_attributed_to_latest_preceding_state_loss(result):
    device_history = [
        ("a", 9.0),
        ("b", 1.0),
        ("b", 119.0),
        ("b", 5.0),
        ("c", 2.0),
        (None, None),
        ("c", 5.0),
    ]
    events = [
        event(
            user,
            "merge" if user else "impression_restore_user_state_by_device_id",
            at(NOON, hours=hour),
        )
        | {"device_id": "d", "chapter": chapter}
        for hour, (user, chapter) in enumerate(device_history)
    ]
    columns = (
        "distinct_id_before",
        "prev_chapter",
        "chapter_after_drop",
        "is_restore_user_state",
        "is_permanent",
    )
    assert result("state_loss_run", events * 2, *columns) == [
        ("a", 9, 1, False, True),
        ("b", 5, 2, True, False),
    ]


def test_rollup_refresh_overwrites_only_partitions_with_new_events(
    make_inputs, warehouse, stop_writing
):
    late_event = purchase("u", at(NOON), loaded_at=at("2025-07-01"))
    inputs = make_inputs(
        game_events=[late_event, event("u", "merge", at(NOON, days=1))],
        players=[player("u")],
    )
    refresh_rollups(inputs, warehouse, date(2025, 7, 1), loaded_before=at("2025-07-01"))
    files_before = warehouse["player_daily"].read().inputFiles()
    with stop_writing("player_daily"):
        refresh_rollups(inputs, warehouse, date(2025, 7, 2))
    assert refresh_rollups(inputs, warehouse, date(2025, 7, 2))["dates"] == 1
    assert (
        warehouse["player_daily"].read([date(2025, 6, 3)]).inputFiles() == files_before
    )
    assert collect_tuples(
        warehouse["player_dimension"].read(), "active_days", "ltv_revenue"
    ) == [(2, 5.0)]


def test_temporary_users_refresh_picks_up_new_source_entries(make_inputs, warehouse):
    for users in ("a", "ab"):
        refresh_temporary_users(
            make_inputs(user_lists=[list_entry("temp_users", u) for u in users]),
            warehouse,
            at(NOON),
        )
    assert values(warehouse["temp_users"].read(), "distinct_id") == ["a", "b"]
