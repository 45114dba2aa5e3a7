from datetime import date

import pytest

from gamesift.plans.ingestion import jobs
from tests.builders import ad_line, at, export_line, line, rule, collect_tuples, values

NOON = at("2026-01-10 12:00")
JANUARY = (at("2026-01-01"), at("2026-01-31"))


def test_collect_events_deduplicates_and_counts_invalid_lines(make_inputs, warehouse):
    lines = [
        export_line("crash", NOON, at("2026-01-10 12:30"), "first"),
        export_line("crash", NOON, at("2026-01-10 12:15"), "first"),
        export_line("crash", at("2026-01-11"), insert_id="second"),
        export_line("unwatched", NOON),
        # Intentionally malformed JSON.
        line("events", '{"event": "crash", "properties": {"time": 17', NOON),
    ]
    inputs = make_inputs(vendor_lines=lines, alert_rules=[rule("count", "crash")])
    reports = [
        jobs.collect_events(inputs, warehouse, JANUARY[0], end)
        for end in (NOON, JANUARY[1], JANUARY[1])
    ]
    assert [report["loaded"]["total"] for report in reports] == [1, 1, 0]
    assert reports[0] == {"invalid_lines": 1, "loaded": {"crash": 1, "total": 1}}
    stored_rows = collect_tuples(
        warehouse["collected_events"].read(), "event_id", "inserted_at"
    )
    assert [(id_, f"{inserted_at:%d %H:%M}") for id_, inserted_at in stored_rows] == [
        ("first", "10 12:15"),
        ("second", "11 00:00"),
    ]


def test_event_ids_are_deduplicated_across_dates(make_inputs, warehouse):
    for event_time in (NOON, at("2026-01-25")):
        lines = [export_line("crash", event_time, insert_id="reused")]
        jobs.collect_events(
            make_inputs(vendor_lines=lines, alert_rules=[rule("count", "crash")]),
            warehouse,
            *JANUARY,
        )
    assert values(warehouse["collected_events"].read(), "event_date") == [NOON.date()]


@pytest.fixture
def ad_inputs(make_inputs):
    return make_inputs(
        vendor_lines=[
            ad_line("2026-01-01", "2026-01-03", revenue="1"),
            ad_line("2026-01-02", "2026-01-03", revenue="2"),
            ad_line("2026-01-02", "2026-01-03", "android", revenue="3"),
            ad_line("2026-01-03", "2026-01-04", revenue="4"),
            ad_line("2026-01-01", "2026-01-04", revenue="5"),
            line("ads", "cut,short", at("2026-01-04"), "ios"),
            ad_line("2026-01-03", "2026-01-09", revenue="6", feed="ads_backfill"),
        ]
    )


def test_daily_report_overwrites_two_days_for_its_platform_only(ad_inputs, warehouse):
    jobs.collect_ad_reports(ad_inputs, warehouse, date(2026, 1, 3))
    report = jobs.collect_ad_reports(ad_inputs, warehouse, date(2026, 1, 4))
    assert report == {
        "rejected_records": 1,
        "deleted": {"Apple": 1, "total": 1},
        "loaded": {"Apple": 1, "total": 1},
    }
    assert values(warehouse["ad_impressions"].read(), "revenue") == [1, 3, 4]
    for rerun_date in (date(2026, 1, 4), None):
        jobs.collect_ad_reports(ad_inputs, warehouse, rerun_date)
        assert values(warehouse["ad_impressions"].read(), "revenue") == [1, 3, 4]


@pytest.mark.parametrize(
    ("mode", "revenues"), [("replace", [1, 6]), ("append", [1, 3, 4, 6, 6])]
)
def test_backfill_is_idempotent_only_in_replace_mode(
    ad_inputs, warehouse, mode, revenues
):
    jobs.collect_ad_reports(ad_inputs, warehouse)
    for _ in range(2):
        report = jobs.backfill_ad_reports(
            ad_inputs, warehouse, date(2026, 1, 2), date(2026, 1, 3), mode
        )
        assert (
            report["rows_after"]
            == report["rows_before"] - report["rows_deleted"] + report["rows_inserted"]
        )
    assert values(warehouse["ad_impressions"].read(), "revenue") == revenues


def test_failed_or_invalid_backfill_preserves_existing_rows(
    ad_inputs, warehouse, stop_writing
):
    jobs.collect_ad_reports(ad_inputs, warehouse)
    with pytest.raises(ValueError, match="date range"):
        jobs.backfill_ad_reports(
            ad_inputs, warehouse, date(2026, 1, 3), date(2026, 1, 2)
        )
    with stop_writing("ad_impressions"):
        jobs.backfill_ad_reports(
            ad_inputs, warehouse, date(2026, 1, 2), date(2026, 1, 3)
        )
    assert values(warehouse["ad_impressions"].read(), "revenue") == [1, 3, 4]


def test_calendar_import_overwrites_table_and_counts_skipped_records(
    make_inputs, warehouse
):
    dates = [
        '"December 30, 2025 → January 1, 2026"',
        "2025-12-31",
        "2026-02-01",
        "some day",
    ]
    bodies = [f"url,name,{date_text}" + "," * 12 for date_text in dates] + [
        "too,short",
        None,
    ]
    documents = [
        {"document_id": id_, "kind": "calendar_csv", "body": body}
        for id_, body in enumerate(bodies)
    ]
    inputs = make_inputs(workspace_docs=documents)
    report = jobs.import_calendar(
        inputs, warehouse, date(2026, 1, 1), date(2026, 2, 1), NOON
    )
    assert report == {"unreadable": 2, "undated": 1, "imported": 2}
    jobs.import_calendar(inputs, warehouse, date(2026, 1, 2), date(2026, 2, 1), NOON)
    assert collect_tuples(
        warehouse["liveops_calendar"].read(), "document_id", "imported_at"
    ) == [(2, NOON.replace(tzinfo=None))]
