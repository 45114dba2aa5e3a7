"""Physical plan checks that guard query performance on large, skewed data."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from gamesift.operators import sequences
from gamesift.operators.fraud import scorecard
from gamesift.operators.metrics import rollups
from gamesift.operators.quality import values
from gamesift.operators.quality.digests import PREFIX_LENGTH, digest_values
from gamesift.operators.quality.rulebook import JSON_PAYLOADS
from gamesift.plans.fraud.jobs import find_suspects
from gamesift.plans.index import discover_queries
from gamesift.sources.inputs import Inputs

QUERIES = discover_queries()
# Queries whose naive implementation would compare rows pairwise.
JOIN_QUERIES = (
    "active_user_trends",
    "audit_timed_task_config",
    "calendar_entry_revenue",
    "cohort_mature_total",
    "match_errors_to_events",
    "purchase_funnel",
    "rerank_matches",
    "similarity_search",
)
# Queries that sort individual events.
ORDERING_QUERIES = (
    "fraud_balance_jumps",
    "fraud_purchase_flow",
    "fraud_rapid_purchases",
    "match_errors_to_events",
    "purchase_funnel",
    "resolve_active_segments",
    "user_journeys",
)


@pytest.fixture
def plan(spark, odd_dir, capsys):
    def explain_query(query: str | DataFrame) -> str:
        (QUERIES[query](spark, odd_dir) if isinstance(query, str) else query).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_plan_avoids_cross_joins_nested_loop_joins_and_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan(name)
    )


@pytest.mark.parametrize("name", ORDERING_QUERIES)
def test_event_windows_are_partitioned_by_time_slice(plan, name):
    windows = re.findall(
        r"windowspecdefinition\(([^()]*?)time_ms#\w+ (?:ASC|DESC)", plan(name)
    )
    assert windows and all("slice" in keys or "time_ms" in keys for keys in windows)


@pytest.mark.parametrize(
    "name", ["audit_race_config", "minute_event_counts", "property_breakdown"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_metric_prunes_unused_rollup_columns(plan):
    plan_text = plan("daily_revenue")
    assert "SortAggregate" not in plan_text and "credit_balance" not in plan_text


@pytest.mark.parametrize("rollup", [rollups.player_days, rollups.player_chapter_days])
def test_rollup_aggregates_events_before_sorting(spark, odd_dir, plan, rollup):
    plan_tree = plan(rollup(Inputs(spark, odd_dir).events)).split("\n\n")[0]
    operators_bottom_up = re.findall(r"\w*Aggregate|Sort|Exchange", plan_tree)[::-1]
    assert operators_bottom_up[:3] == ["HashAggregate", "Exchange", "HashAggregate"]


def test_only_payload_prefix_and_digest_are_shuffled(spark, odd_dir, plan):
    with patch.object(
        values, "materialize", wraps=values.materialize
    ) as materialize_spy:
        digests = digest_values(
            Inputs(spark, odd_dir).events, ["click_on_screen"], JSON_PAYLOADS
        )
    shuffled = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*column_name.*)",
        plan(materialize_spy.call_args.args[0]),
    )
    assert shuffled and not re.search("click_on_screen|cell", " ".join(shuffled))
    prefix_length, full_length = digests.values.selectExpr(
        "max(length(text))", "max(length)"
    ).first()
    assert prefix_length == PREFIX_LENGTH < full_length


def test_fraud_pattern_pushes_down_date_and_event_filters(plan):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan("fraud_excessive_harvests"))
    )
    assert (
        "GreaterThanOrEqual(event_date,2025-03-01)" in pushed_filters
        and "In(mp_event_name" in pushed_filters
    )


def test_fraud_patterns_share_four_event_scans(spark, odd_dir, plan):
    with patch.object(
        scorecard, "materialize", wraps=scorecard.materialize
    ) as materialize_spy:
        with patch.object(sequences, "materialize", materialize_spy):
            suspects_df = find_suspects(Inputs(spark, odd_dir))
    dfs = [suspects_df, *(call.args[0] for call in materialize_spy.call_args_list)]
    assert sum(len(re.findall(r"Location: .*game_events", plan(df))) for df in dfs) == 4


def test_each_export_line_is_parsed_once(plan):
    assert plan("property_breakdown").count("parseJson(concat") == 1


def test_resolve_active_segments_scans_events_twice(spark, odd_dir, plan):
    with patch.object(
        sequences, "materialize", wraps=sequences.materialize
    ) as materialize_spy:
        dfs = [
            QUERIES["resolve_active_segments"](spark, odd_dir),
            materialize_spy.call_args.args[0],
        ]
    assert sum(len(re.findall(r"Location: .*game_events", plan(df))) for df in dfs) == 2


def test_read_all_columns_skips_partitions_outside_date_range(spark, tmp_path):
    events_path = tmp_path / "game_events.parquet"
    spark.range(1).write.parquet(str(events_path / "event_date=2026-01-02"))
    (events_path / "event_date=2026-01-01").mkdir()
    # Intentionally corrupt, so the read fails if it opens this partition.
    (events_path / "event_date=2026-01-01" / "part.parquet").write_text("not Parquet")
    day = date(2026, 1, 2)
    assert Inputs(spark, tmp_path).read_all_columns(
        "game_events", day, day
    ).collect() == [(0, day)]
