from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from gamesift.operators.metrics import engagement, funnels
from gamesift.plans.metrics import jobs
from gamesift.plans.metrics.queries import active_users_approx
from tests.builders import at, event, list_entry, player, purchase, collect_tuples
from tests.compare import assert_estimates_close, collect_dicts, run_sql

EXACT_ACTIVE_USERS_SQL = """
    WITH by_platform AS (
        SELECT *, unnest(['All', if(mp_os IN ('Android', 'Apple'), mp_os, 'Other')]) AS platform FROM game_events)
    SELECT grain, date_trunc(grain, event_date)::DATE, platform, count(*), count(DISTINCT distinct_id)
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM by_platform)
    WHERE distinct_id IS NOT NULL
    GROUP BY ALL"""


@pytest.mark.parametrize("table", ["player_daily", "player_chapter_daily"])
def test_rebuilding_date_range_preserves_other_dates(make_inputs, warehouse, table):
    build_table = getattr(jobs, f"build_{table}")
    build_table(
        make_inputs(
            game_events=[
                purchase("a", at(f"2026-01-0{day}"), 1.0, chapter=1.0) for day in "123"
            ]
        ),
        warehouse,
    )
    corrected_inputs = make_inputs(
        game_events=[
            purchase("a", at(f"2026-01-0{day}"), 2.0, chapter=1.0) for day in "12"
        ]
    )
    build_table(corrected_inputs, warehouse, date(2026, 1, 2), date(2026, 1, 3))
    stored_rows = collect_tuples(
        warehouse[table].read(), "event_date", "purchase_revenue"
    )
    assert stored_rows == [(date(2026, 1, 1), 1), (date(2026, 1, 2), 2)]


def test_incremental_refreshes_match_full_rebuild(make_inputs, warehouse):
    events = [
        event(
            "a",
            "merge",
            at("2026-01-01", days=day, hours=delay),
            loaded_at=at("2026-01-01 23:00", days=day + delay),
        )
        for day in range(2)
        for delay in (0, 3, 4)
    ]
    for run_date in (date(2026, 1, day) for day in (1, 2, 3, 4, 5, 6, 6)):
        loaded_events = [row for row in events if row["loaded_at"].date() <= run_date]
        jobs.refresh_event_summary(
            make_inputs(game_events=loaded_events), warehouse, run_date
        )
    incremental_df = warehouse["event_daily_summary"].read()
    jobs.refresh_event_summary(make_inputs(game_events=events), warehouse)
    assert collect_tuples(incremental_df) == collect_tuples(
        warehouse["event_daily_summary"].read()
    )
    assert collect_tuples(incremental_df, "event_count", "sessions") == [(2, 2), (2, 2)]


def test_rollup_reports_do_not_require_raw_events(make_inputs, warehouse):
    events = [
        event("early", "session_start", at("2026-01-01")),
        *(purchase(user, at("2026-01-31")) for user in ("early", "flagged")),
    ]
    user_tables = {
        "players": [player("early"), player("flagged")],
        "user_lists": [list_entry("fraudsters", "flagged")],
    }
    for build_table in (jobs.build_player_daily, jobs.refresh_event_summary):
        build_table(make_inputs(game_events=events), warehouse)
    jobs.report_from_rollups(
        make_inputs(**user_tables), warehouse, date(2026, 1, 31), date(2026, 2, 1)
    )
    assert collect_tuples(warehouse["daily_revenue"].read(), "dau", "arpdau") == [
        (1, 5)
    ]
    assert [
        mau
        for _, mau in collect_tuples(
            warehouse["active_user_trends"].read(), "as_of", "mau"
        )
    ] == [1, 0]


def test_nightly_metric_requires_successful_list_refresh(
    make_inputs, warehouse, stop_writing
):
    events = [
        purchase(user, at("2026-01-19")) for user in ("honest", "flagged", "stranger")
    ]
    user_lists = [list_entry("fraudsters", "flagged", manual_flag=1)]
    inputs = make_inputs(
        game_events=events,
        players=[player("honest"), player("flagged")],
        user_lists=user_lists,
    )
    with stop_writing("fraudsters"):
        jobs.refresh_nightly(inputs, warehouse, at("2026-01-20"))
    assert not warehouse["cleaning_effect"].exists()
    jobs.refresh_nightly(inputs, warehouse, at("2026-01-20"))
    revenue_df = warehouse["cleaning_effect"].read().where("metric_kind = 'revenue'")
    assert collect_tuples(revenue_df, "bucket", "users", "purchase_revenue") == [
        (bucket, 1, 5) for bucket in ("clean", "fraud", "unknown")
    ]


def test_timed_funnel_matches_any_valid_sequence_across_time_buckets(make_inputs):
    step_minutes_by_user = {
        "slow-but-steady": {"a": [50], "b": [60], "c": [70], "d": [80]},
        "second-try": {"a": [0, 100], "b": [5, 105], "c": [110], "d": [110]},
        "broken-link": {"a": [0], "b": [5, 30], "c": [35], "d": [36]},
        "backwards": {"a": [9], "b": [8], "c": [7], "d": [6]},
    }
    events = [
        event(user, step, at("2026-01-05 02:00", minutes=minute))
        for user, steps in step_minutes_by_user.items()
        for step, minutes in steps.items()
        for minute in minutes
    ]
    funnel_df = funnels.compute_monthly_funnel(
        make_inputs(game_events=events).events, "abcd", timedelta(minutes=10)
    )
    assert [
        users
        for *_, users in collect_tuples(funnel_df, "funnel_mode", "step_no", "users")
    ] == [4, 4, 4, 4, 4, 3, 2, 2]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_active_user_estimates_are_close_to_exact_counts(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact, estimated = (
        {tuple(row.values())[:4]: tuple(row.values())[4] for row in rows}
        for rows in (
            run_sql(EXACT_ACTIVE_USERS_SQL, data_dir),
            collect_dicts(active_users_approx(spark, data_dir)),
        )
    )
    assert_estimates_close(estimated, exact)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    events_df = spark.range(300_000).select(
        F.col("id").cast("string").alias("distinct_id"),
        F.date_add(F.lit(date(2026, 1, 1)), F.log2(F.col("id") + 1).cast("int")).alias(
            "event_date"
        ),
        F.lit("Apple").alias("mp_os"),
    )
    baseline, with_duplicates = (
        collect_tuples(engagement.estimate_active_users(df))
        for df in (events_df, events_df.union(events_df.repartition(3)))
    )
    assert_estimates_close(
        {row[:3]: row[4] for row in baseline}, {row[:3]: row[3] for row in baseline}
    )
    assert [row[4] for row in baseline] == [row[4] for row in with_duplicates]
