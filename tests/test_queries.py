"""Compare each query with its reference SQL on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gamesift.plans.expected import SQL_FILES, load_expected_sql
from gamesift.plans.index import discover_queries
from tests.compare import assert_rows_equal, collect_dicts, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]
# These queries have implementation-defined or approximate results and are covered by dedicated tests.
QUERIES_TESTED_ELSEWHERE = {
    "active_user_ranges_run",
    "active_users_approx",
    "build_cohort_cube",
    "cohort_marker_batches",
    "config_mismatch_summary",
    "embed_documents",
    "profile_columns_approx",
    "rerank_matches",
    "similarity_search_approx",
    "vector_index_run",
}
# The jobs behind these queries read back counts, tables or settings that are missing when the input is empty.
SENSITIVE_TO_EMPTY_INPUT = (
    "backfill_ad_revenue",
    "cohort_report",
    "column_changes",
    "detect_minute_anomalies",
    "erase_user_events",
    "erasure_completion_run",
    "erasure_intake_run",
    "event_export_catch_up",
    "event_store_run",
    "nightly_metrics_refresh",
    "onboarding_report",
    "poll_distinct_user_alerts",
    "poll_trailing_alerts",
    "question_search_run",
    "rollup_refresh_run",
    "similarity_search_approx",
    "stream_alert_cooldown",
    "stream_temporary_users",
    "vector_index_run",
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case's rows. Small queries leave most cores idle, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}

    def run_query(name: str, data: str) -> list[dict]:
        return collect_dicts(QUERIES[name](spark, data_dirs[data]))

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(load_expected_sql(name), request.getfixturevalue(data))
    assert expected, "an empty result would prove nothing"
    assert_rows_equal(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_query_returns_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result() == []
