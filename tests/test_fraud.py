"""Tests for fraud detection and user lists. Each user ID describes the scenario it covers."""

import json
from dataclasses import replace

import pytest

from gamesift.operators.fraud.policy import DEFAULT_POLICY
from gamesift.operators.markers import build_marker_batches
from gamesift.plans.fraud import jobs, queries
from gamesift.plans.lists.jobs import refresh_temporary_users
from gamesift.plans.lists.queries import cohort_marker_batches
from gamesift.plans.steps import StepsFailed
from tests.builders import (
    at,
    event,
    list_entry,
    player,
    purchase,
    collect_tuples,
    values,
)
from tests.compare import collect_dicts, run_sql

DAY = "2025-06-01"
RUN_TIME = at("2026-01-20 12:00")


@pytest.fixture
def flagged(spark, make_inputs):
    def get_flagged_users(query, events: list[dict], **tables) -> list[str]:
        players = [player(user, DAY) for user in {row["distinct_id"] for row in events}]
        return values(
            query(
                spark,
                make_inputs(game_events=events, players=players, **tables).data_dir,
            ),
            "distinct_id",
        )

    return get_flagged_users


def test_fast_progression_window_ends_at_midnight_after_install(flagged):
    offset_ms_by_user = {"at-midnight": 0, "too-late": 1, "paid": 0, "paid-too-late": 0}
    events = [
        event(
            user,
            "scapes_tasks_new_chapter",
            at(DAY, days=1, milliseconds=ms),
            chapter=20.0,
        )
        for user, ms in offset_ms_by_user.items()
    ]
    events += [
        purchase("paid", at(DAY, days=1)),
        purchase("paid-too-late", at(DAY, days=1, milliseconds=1)),
    ]
    assert flagged(queries.fraud_fast_progression, events) == [
        "at-midnight",
        "paid-too-late",
    ]


def test_excessive_harvests_requires_22_per_day_on_three_days(flagged):
    cases = {"22-on-3": (22, 3), "21-on-3": (21, 3), "22-on-2": (22, 2)}
    events = [
        event(user, "rewards_harvest_collect", at(DAY, days=day))
        for user, (harvests, days) in cases.items()
        for day in list(range(days)) * harvests
    ]
    assert flagged(queries.fraud_excessive_harvests, events) == ["22-on-3"]


def test_rapid_purchases_flags_gaps_of_one_to_seven_whole_seconds_across_hour_boundary(
    flagged,
):
    events = [
        purchase(f"{gap_ms}ms", at(DAY, hours=1, milliseconds=offset_ms), mp_os="Apple")
        for gap_ms in (999, 1000, 7999, 8000)
        for offset_ms in (-1, gap_ms - 1)
    ]
    assert flagged(queries.fraud_rapid_purchases, events) == ["1000ms", "7999ms"]


def test_balance_jump_is_not_flagged_when_reward_follows_within_two_events(flagged):
    def make_history(
        user: str, increase: float, reward_index: int | None, copies: int = 1
    ) -> list[dict]:
        balances = [0.0, increase, increase, increase, increase]
        rows = [
            event(
                user,
                "a_reward" if index == reward_index else "merge",
                at(DAY, hours=index),
                credit_balance=balance,
            )
            for index, balance in enumerate(balances)
        ]
        return rows + [rows[1]] * (copies - 1)

    events = (
        make_history("at-limit", 40_000.4, None)
        + make_history("cleared", 40_001.0, 3)
        + make_history("too-late", 40_001.0, 4)
    )
    events += make_history("pushed-out-by-copies", 40_001.0, 2, copies=50)
    assert flagged(queries.fraud_balance_jumps, events) == [
        "pushed-out-by-copies",
        "too-late",
    ]


def test_refund_abuse_requires_six_orders_and_refund_rate_above_25_percent(flagged):
    events, refunds = [], []
    for refund_count, order_count in ((2, 6), (2, 8), (5, 5)):
        user = f"{refund_count}-of-{order_count}"
        events += [
            purchase(user, at(DAY), mp_os="Android", google_order_number=f"{user}.{n}")
            for n in range(order_count)
        ]
        refund = {"order_charged_date": at(DAY).date(), "financial_status": "Refund"}
        refunds += [
            {"order_number": f"{user}.{n}", **refund} for n in range(refund_count)
        ] * 2
    assert flagged(queries.fraud_refund_abuse, events, store_orders=refunds) == [
        "2-of-6"
    ]


@pytest.fixture
def inputs(make_inputs):
    def make_low_spend_events(user: str) -> list[dict]:
        chapter_events = [
            event(user, "scapes_tasks_new_chapter", at(DAY)) for _ in range(6)
        ]
        return [*chapter_events, event(user, "generation", at(DAY), delta_credits=-1.0)]

    events = [
        *make_low_spend_events("chapters"),
        *make_low_spend_events("privacy+chapters"),
        *(
            event(user, "impression_privacy", at(DAY))
            for user in ("privacy", "privacy+chapters")
        ),
        *(
            event(user, "merge", at(DAY), credit_balance=-1.0)
            for user in ("old", "recent", "excluded")
        ),
        purchase("recent", at("2025-08-13")),
    ]
    user_lists = [
        list_entry("exclusion", "excluded"),
        list_entry("fraudsters", "by-hand", manual_flag=1),
        list_entry("fraudsters", "stale"),
    ]
    players = [player(user, DAY) for user in {row["distinct_id"] for row in events}]
    return make_inputs(game_events=events, players=players, user_lists=user_lists)


def test_daily_run_writes_all_lists_and_preserves_manual_flags_after_write_failure(
    inputs, make_inputs, warehouse, stop_writing
):
    report = jobs.run_fraud_day(inputs, warehouse, RUN_TIME)
    assert all(step["succeeded"] for step in report.values())
    assert collect_tuples(
        warehouse["potential_fraudsters"].read(),
        "distinct_id",
        "negative_balance_extreme_balance",
    ) == [
        ("old", -1),
        ("privacy", None),
        ("privacy+chapters", None),
        ("recent", -1),
    ]
    assert values(warehouse["offerwall_cheaters"].read(), "distinct_id") == [
        "old",
        "privacy+chapters",
        "recent",
    ]
    fraudsters = collect_tuples(warehouse["fraudsters"].read())
    assert [row[:2] for row in fraudsters] == [
        ("by-hand", 1),
        ("old", 0),
        ("privacy", 0),
        ("privacy+chapters", 0),
    ]

    with stop_writing("fraudsters"):
        jobs.run_fraud_day(inputs, warehouse, RUN_TIME)
    jobs.confirm_fraudsters(inputs, warehouse, at("2026-01-21"))
    assert collect_tuples(warehouse["fraudsters"].read()) == fraudsters
    assert warehouse["marker_outbox"].read().count() == 1

    jobs.confirm_fraudsters(make_inputs(), warehouse, RUN_TIME)
    assert values(
        warehouse["fraudsters"].read().where("manual_flag = 1"), "distinct_id"
    ) == ["by-hand"]


def test_failed_step_is_reported_and_stored_list_is_still_published(inputs, warehouse):
    with pytest.raises(StepsFailed) as exc_info:
        jobs.run_fraud_day(
            inputs,
            warehouse,
            RUN_TIME,
            replace(DEFAULT_POLICY, max_credits="not a number"),
        )
    assert [step["succeeded"] for step in exc_info.value.report.values()] == [
        False,
        False,
        True,
    ]


def test_custom_period_start_is_applied_and_recorded(inputs, warehouse):
    assert (
        jobs.rebuild_suspects(inputs, warehouse, RUN_TIME, at(DAY, days=1).date())[
            "suspects"
        ]
        == 0
    )
    assert warehouse["potential_fraudsters"].read().columns[-2:] == [
        "analysis_time",
        "period_start",
    ]


def test_staging_reports_changes_without_modifying_production_lists(inputs, warehouse):
    report = jobs.stage_fraud_lists(inputs, warehouse, RUN_TIME)
    assert report == {
        "fraudsters added": 3,
        "fraudsters kept": 1,
        "fraudsters removed": 1,
        "potential_fraudsters added": 4,
    }
    assert (
        warehouse["staging_fraudsters"].exists()
        and not warehouse["fraudsters"].exists()
    )


def test_temporary_user_refresh_is_idempotent_after_write_failure(
    make_inputs, warehouse, stop_writing
):
    events = []
    for delay_ms in (-1, 0, 120_000, 120_001):
        device = {"mp_os": "Android", "device_id": f"device{delay_ms}"}
        events.append(
            event(f"{delay_ms}ms", "impression_privacy", at("2026-01-19"), **device)
        )
        restored_at = at("2026-01-19", milliseconds=delay_ms)
        events.append(
            event(
                None,
                "impression_restore_user_state_by_device_id",
                restored_at,
                **device,
            )
        )
    inputs = make_inputs(
        game_events=events,
        user_lists=[list_entry("temp_users", user) for user in ("0ms", "old", None)],
    )
    with stop_writing("marker_outbox"):
        refresh_temporary_users(inputs, warehouse, RUN_TIME)
    assert refresh_temporary_users(inputs, warehouse, RUN_TIME) == {
        "inserted": 0,
        "batches": 1,
    }
    assert values(warehouse["temp_users"].read(), "distinct_id") == [
        "0ms",
        "120000ms",
        "old",
    ]


def test_marker_batches_are_full_deterministic_and_within_size_limit(spark):
    users_df = spark.range(25_000).selectExpr("string(id % 21000) AS distinct_id")
    batches = collect_tuples(
        build_marker_batches(users_df, "fraudsters", RUN_TIME),
        "batch_id",
        "distinct_ids",
    )
    assert max(len(ids) for _, ids in batches) == 200
    assert len(batches) <= 21_000 / 200 + 3
    assert sorted(int(id_) for _, ids in batches for id_ in ids) == list(range(21_000))
    assert (
        collect_tuples(
            build_marker_batches(users_df.repartition(3), "fraudsters", RUN_TIME),
            "batch_id",
            "distinct_ids",
        )
        == batches
    )


def test_every_listed_user_gets_one_profile_update(spark, odd_dir):
    updates = collect_dicts(cohort_marker_batches(spark, odd_dir))
    listed_users_sql = "FROM user_lists WHERE list_name IN ('fraudsters', 'temp_users') AND distinct_id IS NOT NULL"
    expected = {
        (row["list_name"], row["distinct_id"])
        for row in run_sql(listed_users_sql, odd_dir)
    }
    assert sorted((row["list_name"], row["distinct_id"]) for row in updates) == sorted(
        expected
    )
    updated_at = "2026-01-20 12:00:00"
    profiles = {
        "fraudsters": {
            "fraudster_cohort_marker": "fraudster_cohort_active_v8",
            "fraudster_last_updated": updated_at,
        },
        "temp_users": {
            "state_loss_temp_user_cohort_marker": "state_loss_temp_user_cohort_v1",
            "state_loss_last_updated": updated_at,
        },
    }
    for row in updates:
        assert json.loads(row["payload"]) == {
            "$distinct_id": row["distinct_id"],
            "$set": profiles[row["list_name"]],
        }
