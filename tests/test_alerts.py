import pytest
from pyspark.sql import functions as F

from gamesift.operators.alerts import rules as alert_rules
from gamesift.operators.alerts import tiers
from gamesift.plans.alerts import jobs
from gamesift.plans.ingestion.jobs import collect_events
from gamesift.plans.steps import StepsFailed
from tests.builders import at, event, export_line, rule, collect_tuples, values

NOON = "2026-01-10 12:00"
DAY_RANGE = (at("2026-01-10"), at("2026-01-11"))


@pytest.mark.parametrize("pushdown_patterns", [100, 1])
def test_prefixes_match_literally_regardless_of_pushdown_limit(
    make_inputs, monkeypatch, pushdown_patterns
):
    monkeypatch.setattr(alert_rules, "PUSHDOWN_PATTERNS", pushdown_patterns)
    patterns = {
        1: ("a_", "prefix"),
        2: ("a_", None),
        3: ("a_b", "exact"),
        4: ("", "prefix"),
    }
    inputs = make_inputs(
        game_events=[event("u", name, at(NOON)) for name in ("a_", "a_b", "axb")],
        alert_rules=[
            rule("users", name, match_type=match_type, rule_id=id_)
            for id_, (name, match_type) in patterns.items()
        ],
    )
    matched_df = alert_rules.match_rules(
        inputs.events, alert_rules.get_active_rules(inputs.read("alert_rules"), "users")
    )
    expected = {"a_": (1, 2, 4), "a_b": (1, 3, 4), "axb": (4,)}
    assert collect_tuples(matched_df, "mp_event_name", "rule_id") == [
        (name, id_) for name in expected for id_ in expected[name]
    ]


def test_count_alerts_fire_only_above_threshold_and_are_sent_once(
    make_inputs, warehouse
):
    lines = [
        export_line("crash", at(NOON, seconds=second))
        for second in (-120, -119, 0, 1, 2)
    ]
    inputs = make_inputs(
        vendor_lines=lines,
        alert_rules=[rule("count", "crash", alert_threshold=2.0, alert_channel="#ops")],
    )
    collect_events(inputs, warehouse, *DAY_RANGE)
    assert [
        jobs.detect_anomalies(inputs, warehouse, *DAY_RANGE)["alerts"] for _ in range(2)
    ] == [1, 0]
    assert [
        jobs.poll_event_counts(inputs, warehouse, at(NOON))["alerts"] for _ in range(2)
    ] == [1, 0]
    for outbox in ("minute_alert_outbox", "trailing_alert_outbox"):
        assert collect_tuples(
            warehouse[outbox].read(), "alert_channel", "event_count"
        ) == [("#ops", 3)]


def test_minute_split_across_runs_is_fully_counted_and_alerts_once(
    make_inputs, warehouse
):
    lines = [export_line("crash", at(NOON, seconds=5 * i)) for i in range(10)]
    inputs = make_inputs(vendor_lines=lines, alert_rules=[rule("count", "crash")])
    alert_counts = []
    split_time = at(NOON, seconds=27)
    for time_range in (
        (DAY_RANGE[0], split_time),
        (split_time, DAY_RANGE[1]),
        (DAY_RANGE[0], split_time),
    ):
        collect_events(inputs, warehouse, *time_range)
        alert_counts.append(
            jobs.detect_anomalies(inputs, warehouse, *time_range)["alerts"]
        )
    assert (
        alert_counts,
        values(warehouse["minute_alert_outbox"].read(), "event_count"),
    ) == ([1, 0, 0], [10])

    poll_times = (at(NOON, minutes=2, seconds=second) for second in (3, 9))
    assert [
        jobs.poll_event_counts(inputs, warehouse, poll_time)["alerts"]
        for poll_time in poll_times
    ] == [1, 0]
    assert [
        f"{time:%T}"
        for time in values(warehouse["trailing_alert_outbox"].read(), "poll_time")
    ] == ["12:02:00"]


def test_open_period_fires_once_when_new_events_reach_threshold(make_inputs, warehouse):
    events = [event("u", "crash", at(NOON, hours=hour)) for hour in range(5)]
    rules = [rule("tiered", "crash", threshold_critical=3)]

    def replay(hours: int) -> int:
        inputs = make_inputs(game_events=events[:hours], alert_rules=rules)
        return jobs.run_tiered_alerts(
            inputs, warehouse, at(NOON, hours=hours), replay=True
        )["sent"]

    assert [replay(hours) for hours in (1, 4, 5)] == [0, 1, 0]
    for table in ("tier_history", "tier_alert_outbox"):
        assert collect_tuples(warehouse[table].read(), "row_count", "outcome") == [
            (5, "sent")
        ]


def test_cooldown_persists_across_restarts_and_is_not_extended(
    make_inputs, warehouse, stop_writing
):
    poll_times = [at(NOON, minutes=minute) for minute in (0, 110, 120)]
    events = [
        event(
            None,
            "other",
            at(f"{poll_time:%F %T}", minutes=-1),
            screen_name="crash",
            device_id="d",
        )
        for poll_time in poll_times
    ]
    inputs = make_inputs(
        game_events=events, alert_rules=[rule("users", "crash", alert_threshold=0.0)]
    )
    columns = {
        "name_column": "screen_name",
        "user_column": "device_id",
        "time_column": "loaded_at",
    }
    with stop_writing("user_alert_outbox"):
        jobs.poll_user_counts(inputs, warehouse, poll_times[0], **columns)
    assert [
        jobs.poll_user_counts(inputs, warehouse, poll_time, **columns)["sent"]
        for poll_time in poll_times
    ] == [1, 0, 1]
    assert [
        sent
        for _, sent in collect_tuples(
            warehouse["user_alert_history"].read(), "poll_time", "sent"
        )
    ] == [True, False, True]


@pytest.fixture
def tiered_inputs(make_inputs):
    hourly_config = {"resolution": "H", "threshold_sandbox": 1, "cap_sandbox": 1}
    return make_inputs(
        game_events=[
            event("u", "crash", at("2026-01-10 22:30", hours=hour)) for hour in range(3)
        ],
        alert_rules=[
            rule("tiered", "crash", rule_id=1, **hourly_config),
            rule("tiered", "crash", rule_id=2, threshold_critical=2),
        ],
    )


def test_daily_cap_includes_alerts_sent_by_previous_runs(tiered_inputs, warehouse):
    for hour in (0, 1, 1, 2):
        jobs.run_tiered_alerts(
            tiered_inputs, warehouse, at("2026-01-10 23:05", hours=hour), ["H"]
        )
    history = collect_tuples(
        warehouse["tier_history"].read(), "period_start", "outcome"
    )
    assert [outcome for _, outcome in history] == ["sent", "capped", "sent"]
    jobs.run_tiered_alerts(tiered_inputs, warehouse, at("2026-01-11 09:00"), ["D"])
    assert collect_tuples(
        warehouse["tier_alert_outbox"].read(), "rule_id", "row_count"
    ) == [(1, 1), (1, 1), (2, 2)]


def test_failing_tiered_rule_does_not_block_other_rules(
    tiered_inputs, warehouse, monkeypatch
):
    original_tier_counts = tiers.tier_counts
    failing_count = F.when(
        F.col("rule_id") == 1, F.raise_error("broken rule")
    ).otherwise(F.col("row_count"))
    monkeypatch.setattr(
        tiers,
        "tier_counts",
        lambda *dfs: original_tier_counts(*dfs).withColumn("row_count", failing_count),
    )
    with pytest.raises(StepsFailed, match="rule 1"):
        jobs.run_tiered_alerts(tiered_inputs, warehouse, at("2026-01-12"), replay=True)
    assert values(warehouse["tier_alert_outbox"].read(), "rule_id") == [2]


def test_sql_rules_ignore_zero_counts_and_record_errors(tiered_inputs, warehouse):
    rules = {
        "rows": "SELECT event_id FROM game_events WHERE mp_event_name RLIKE '^[a-z]{5}$'",
        "no rows": "SELECT * FROM players",
        "all zero": "SELECT count(*) AS Player_COUNT, 0.0 AS other_count FROM players",
        "zero in a later row": "SELECT * FROM VALUES (2, 0), (1, 5) AS t(position, count)",
        "broken": "SELECT no_such_column FROM players",
        "no query": "DROP VIEW players",
    }
    report = jobs.run_sql_rules(tiered_inputs, warehouse, at(NOON), rules)
    assert (report["tiers"], list(report["errors"])) == (18, ["broken", "no query"])
    history_df = warehouse["query_rule_history"].read()
    assert collect_tuples(history_df.where("fired"), "rule_name", "tier") == [
        ("rows", "sandbox"),
        ("zero in a later row", "sandbox"),
    ]
    assert set(values(history_df.dropna(subset="error"), "rule_name")) == {
        "broken",
        "no query",
    }
