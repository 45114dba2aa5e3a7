"""Incrementally refreshed tables must match a full rebuild from the event log."""

import random
from datetime import date
from unittest.mock import patch

from gamesift.operators.cohorts.cube import cohort_cube
from gamesift.operators.liveops.segments import compute_mission_segments
from gamesift.operators.metrics.rollups import player_days, compute_player_lifetimes
from gamesift.plans.metrics.jobs import refresh_rollups
from gamesift.sources.scratch import materialize
from gamesift.sources.tables import Table
from tests.builders import at, event, player, purchase, collect_tuples
from tests.compare import assert_rows_equal, collect_dicts
from tests.scans import changed_partitions, files_by_partition

TODAY, LOAD = date(2025, 8, 1), at("2025-08-01")
AD_REVENUE_EVENT = "rewarded_video_revenue_from_impression_data"


def assert_equals_full_build(inputs, warehouse) -> None:
    daily_df = materialize(player_days(inputs.events), "days")
    expected_tables = {
        "player_daily": daily_df,
        "player_dimension": compute_player_lifetimes(daily_df, inputs.players),
        "player_segments": compute_mission_segments(daily_df, TODAY),
        "cohort_cube": cohort_cube(
            inputs.players, daily_df, inputs.read("marketing_costs")
        ),
    }
    for name, expected_df in expected_tables.items():
        assert_rows_equal(
            collect_dicts(warehouse[name].read().drop("as_of")),
            collect_dicts(expected_df),
        )


def activity(seed: int, users: list[str]) -> list[dict]:
    """Generate purchase, ad and spend events with the same load time, dated before, on and after the install dates."""
    rng, events = random.Random(seed), []
    for _ in range(120):
        user = rng.choice(users)
        time = at(
            "2025-06-01", days=rng.choice([-1, 0, 1, 2, 7, 30]), hours=rng.random()
        )
        attributes = {
            "loaded_at": LOAD,
            "chapter": rng.choice([None, 3.0, 14.0]),
            "mp_os": rng.choice([None, "A", "B"]),
        }
        candidate_events = (
            purchase(user, time, rng.choice([None, 0.99, 7.5]), **attributes),
            event(
                user,
                AD_REVENUE_EVENT,
                time,
                revenue=rng.random(),
                credit_balance=rng.random(),
                **attributes,
            ),
            event(
                user,
                "generation",
                time,
                delta_credits=-1000.0 * rng.randint(1, 6),
                **attributes,
            ),
        )
        events.append(rng.choices(candidate_events, [1, 4, 4])[0])
    return events


def test_refresh_matches_full_rebuild_after_late_events_and_player_and_cost_changes(
    make_inputs, warehouse
):
    install_dates = {
        "steady": "2025-06-01",
        "moved": "2025-05-02",
        "veteran": "2024-01-01",
        "undated": None,
    }
    users = [*install_dates, "dropped", "newcomer", "stranger"]
    spend_events = [
        event("spender", "generation", at("2025-07-01", days=n), delta_credits=-9.0 - n)
        for n in range(16)
    ]
    initial_players = [
        player(user, day)
        for user, day in (install_dates | {"dropped": "2025-03-01"}).items()
    ] + [player("spender")]
    cost = {"cost_id": 1, "cost_date": date(2025, 2, 1), "cost": 5.0}
    events = activity(1, users)[:25] + spend_events
    refresh_rollups(
        make_inputs(
            game_events=events, players=initial_players, marketing_costs=[cost]
        ),
        warehouse,
        TODAY,
    )

    install_dates |= {
        "moved": "2025-06-02",
        "newcomer": "2025-06-01",
        "spender": "2025-06-01",
    }
    refund = event("spender", "bubble_purchase", at("2025-07-16"), bubble_cost=-99)
    inputs = make_inputs(
        game_events=[*events, *activity(2, users), refund],
        players=[player(user, day) for user, day in install_dates.items()],
        marketing_costs=[cost | {"cost": 6.0}],
    )
    refresh_rollups(inputs, warehouse, TODAY)
    assert_equals_full_build(inputs, warehouse)


def test_refresh_reads_only_partitions_affected_by_late_event_and_recovers_from_failure(
    make_inputs, warehouse, stop_writing
):
    players = [player("may", "2025-05-01"), player("june", "2025-06-01")]
    events = activity(3, ["may", "june"])
    refresh_rollups(make_inputs(game_events=events, players=players), warehouse, TODAY)
    derived_tables = [
        warehouse[name]
        for name in ("player_summaries", "player_dimension", "cohort_cube")
    ]
    files_before = list(map(files_by_partition, derived_tables))

    events.append(purchase("june", at("2025-06-02"), loaded_at=LOAD))
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        refresh_rollups(
            make_inputs(game_events=events, players=players), warehouse, TODAY
        )
    rollup_read_args = [
        call.args[1:]
        for call in read_spy.call_args_list
        if call.args[0].path.endswith("/player_daily")
    ]
    assert rollup_read_args == [([date(2025, 6, 2)],)] * 2
    assert (
        list(map(changed_partitions, derived_tables, files_before))
        == [{"2025-06-01"}] * 3
    )

    inputs = make_inputs(
        game_events=[*events, purchase("may", at("2025-05-01"))], players=players
    )
    with stop_writing("cohort_cube"):
        refresh_rollups(inputs, warehouse, TODAY)
    assert [
        refresh_rollups(inputs, warehouse, TODAY).get("player_dimension")
        for _ in range(2)
    ] == [2, None]
    assert_equals_full_build(inputs, warehouse)


def test_first_and_last_values_follow_event_order_for_any_counter_and_id(make_inputs):
    rng, events, expected = random.Random(4), [], []
    counters = [None, -(2**63), -1, 0, 1, 2**35 - 1, 2**35, 2**63 - 1]
    for user in map(str, range(100, 300)):
        ids = rng.sample([-(2**63), -(2**63) + 1, -1, 0, 1, 2**63 - 2, 2**63 - 1], 5)
        sort_keys = [
            (rng.choice([0, 86_399_999]), rng.randrange(len(counters)), id_)
            for id_ in ids
        ]
        for position, (ms, counter_index, id_) in enumerate(sorted(sort_keys)):
            ordering_fields = {
                "event_id": id_,
                "counter_per_session_game_side": counters[counter_index],
            }
            attributes = {
                "credit_balance": None if position == 4 else float(position),
                "mp_os": rng.choice("AB"),
            }
            events.append(
                event(
                    user,
                    "merge",
                    at("2025-06-01", milliseconds=ms),
                    **ordering_fields,
                    **attributes,
                )
            )
        expected.append((user, 0, 3, events[-5]["mp_os"], events[-1]["mp_os"]))
    rng.shuffle(events)
    columns = (
        "distinct_id",
        "first_credit_balance",
        "last_credit_balance",
        "first_platform",
        "last_platform",
    )
    assert (
        collect_tuples(player_days(make_inputs(game_events=events).events), *columns)
        == expected
    )
