"""Boundary tests for the fraud, calendar, acquisition and catalog reports, with hand-computed expected results."""

import json
from datetime import date

import pytest

from gamesift.operators.frames import create_literal_df
from gamesift.operators.fraud.policy import FLAGS
from gamesift.operators.fraud.reports import (
    build_dashboard_panels,
    get_latest_fraudsters,
)
from tests.builders import at, event, list_entry, player, purchase, collect_tuples

TODAY = date(2026, 1, 20)


@pytest.fixture
def fraud_lists(spark):
    """Return the fraudster, suspect and player DataFrames. The manual-only fraudster is absent from the last two."""
    flagged_users = [
        ("hand", at("2025-10-21 23:59:59"), 1, ()),
        ("both", at("2025-10-22"), 1, FLAGS[:1]),
        ("fast", at("2026-01-20"), 0, FLAGS[:2]),
        ("farm", at("2026-01-20"), 0, FLAGS[1:2]),
    ]
    flag_schema = ", ".join(f"{flag} int" for flag in ("manual_flag", *FLAGS))
    fraudsters = [
        (*fields, *(int(flag in user_flags) for flag in FLAGS))
        for *fields, user_flags in flagged_users
    ]
    suspects = [
        ("both", "US", True),
        ("fast", "DE", False),
        ("farm", None, False),
        ("other", "FR", True),
    ]
    players = [("both", "Apple", TODAY), ("fast", "Apple", TODAY), ("farm", None, None)]
    return (
        create_literal_df(
            spark,
            fraudsters,
            f"distinct_id string, inserted_at timestamp, {flag_schema}",
        ),
        create_literal_df(
            spark,
            suspects,
            "distinct_id string, first_country string, is_offerwall_cheater boolean",
        ),
        create_literal_df(
            spark,
            players,
            "distinct_id string, first_platform string, install_date date",
        ),
    )


def test_dashboard_uses_90_day_lookback_and_counts_fraudsters_by_first_flag(
    fraud_lists,
):
    assert collect_tuples(
        build_dashboard_panels(*fraud_lists, TODAY, top_countries=2)
    ) == [
        ("country", "DE", 1),
        ("country", "Unknown", 2),
        ("day", "2025-10-22", 1),
        ("day", "2026-01-20", 2),
        ("detection", "automated", 2),
        ("detection", "manual", 2),
        ("list", "fraudsters", 4),
        ("list", "offerwall_cheaters", 2),
        ("list", "potential_fraudsters", 4),
        ("platform", "Apple", 2),
        ("platform", "Unknown", 2),
        ("primary_flag", "excessive_harvests_flag", 1),
        ("primary_flag", "fast_progression_flag", 1),
        ("primary_flag", "manual_flag", 2),
    ]


def test_latest_fraudsters_are_sorted_newest_first_with_id_tiebreaker(fraud_lists):
    columns = (
        "list_position",
        "distinct_id",
        "platform",
        "country",
        "install_date",
        "total_flags",
    )
    expected = [
        (1, "farm", "Unknown", "Unknown", None, 1),
        (2, "fast", "Apple", "DE", TODAY, 2),
        (3, "both", "Apple", "US", TODAY, 1),
        (4, "hand", "Unknown", "Unknown", None, 0),
    ]
    assert collect_tuples(get_latest_fraudsters(*fraud_lists), *columns) == expected
    assert (
        collect_tuples(get_latest_fraudsters(*fraud_lists, count=1), *columns)
        == expected[:1]
    )


def test_engagement_is_grouped_by_install_platform_not_event_platform(result):
    noon = at("2025-06-02 12:00")
    events = [
        event(user, "session_start", noon, mp_os="Android")
        for user in ("a", "c", "stranger", "temporary")
    ]
    events += [event("b", "merge", noon) for _ in range(101)]
    tables = {
        "game_events": events,
        "players": [
            player("a"),
            player("b"),
            player("c", first_platform="Android"),
            player("temporary"),
        ],
        "user_lists": [list_entry("temp_users", "temporary")],
    }
    columns = (
        "first_platform",
        "users",
        "dau",
        "event_count",
        "events_per_user",
        "power_users",
    )
    assert result("engagement_by_platform", *columns, **tables) == [
        (None, 1, 1, 1, 1.0, 0),
        ("Android", 1, 1, 1, 1.0, 0),
        ("Apple", 2, 1, 102, 51.0, 1),
    ]


def test_calendar_revenue_attributes_purchases_to_all_active_entries_and_counts_distinct_payers(
    result,
):
    periods = [
        "2025-12-31 → 2026-01-02",
        "2026-01-02",
        "2026-01-03 → 2026-01-01",
        "2026-02-28",
        "2026-03-01",
    ]
    entries = [
        {
            "document_id": id_,
            "kind": "calendar_csv",
            "body": f"url,name,{period}" + "," * 12,
        }
        for id_, period in enumerate(periods)
    ]
    events = [
        purchase("a", at("2025-12-30"), 64.0),
        purchase("a", at("2025-12-31"), 1.0),
        purchase("a", at("2026-01-02"), 2.0),
        purchase(None, at("2026-01-02"), 4.0),
        purchase("b", at("2026-01-02"), None),
        purchase("tester", at("2026-01-02"), 32.0, currency="UAH"),
        purchase("b", at("2026-01-03"), 8.0),
    ]
    assert result(
        "calendar_entry_revenue", workspace_docs=entries, game_events=events
    ) == [
        (0, date(2025, 12, 31), date(2026, 1, 2), 4, 2, 7.0),
        (1, date(2026, 1, 2), date(2026, 1, 2), 3, 2, 6.0),
        (2, date(2026, 1, 3), date(2026, 1, 3), 1, 1, 8.0),
        (3, date(2026, 2, 28), date(2026, 2, 28), 0, 0, 0.0),
    ]


def test_calendar_import_keeps_pages_whose_local_dates_overlap_range(result):
    def make_page(start: str | None, end: str | None = None, **properties: dict) -> str:
        return json.dumps(
            {
                "properties": {
                    "Date": {"date": {"start": start, "end": end}},
                    **properties,
                }
            }
        )

    extra_properties = {
        "Name": {"title": [{"plain_text": " first "}, {"plain_text": "second"}]},
        "Ready for production": {"checkbox": True},
        "Config File": {
            "files": [{"external": {"url": "outside"}}, {"file": {"url": "later"}}]
        },
    }
    bodies = [
        make_page("2026-02-28T23:30:00-05:00", "2026-02-30", **extra_properties),
        make_page("2025-12-01", "2026-01-01"),
        make_page("2025-12-01", "2025-12-31"),
        make_page("2026-03-01"),
        make_page(None),
        make_page("2026-01-05")[:-1],  # Intentionally truncated JSON.
    ]
    pages = [
        {"document_id": id_, "kind": "calendar_page", "body": body}
        for id_, body in enumerate(bodies)
    ]
    columns = (
        "document_id",
        "name",
        "date_start",
        "date_end",
        "ready_for_production",
        "config_file",
    )
    assert result("import_calendar_pages", *columns, workspace_docs=pages) == [
        (0, " first ", date(2026, 2, 28), None, True, "outside"),
        (1, "", date(2025, 12, 1), date(2026, 1, 1), False, None),
    ]


def test_filter_options_include_spend_only_sources_and_exclude_sources_first_seen_today(
    result,
):
    players = [player(user, "2026-01-19", first_mediasource="search") for user in "ab"]
    players += [player("new", "2026-01-20", first_mediasource="video")]
    players += [player("web", first_mediasource="banner", first_platform="none")]
    costs = [
        {
            "cost_id": 1,
            "cost_date": date(2026, 1, 19),
            "platform": "Apple",
            "mediasource": "radio",
            "cost": 9.0,
        }
    ]
    options = result(
        "cohort_filter_options",
        "dimension",
        "label",
        "installs",
        players=players,
        marketing_costs=costs,
    )
    assert [option for dimension, *option in options if dimension == "mediasource"] == [
        ["radio", 0],
        ["search", 2],
    ]


def test_table_document_lists_keys_from_latest_entry_per_column(result):
    entries = [
        ("day", {"is_cluster": True}),
        ("day", {"is_partition": True}),
        ("user", {"is_cluster": True}),
        ("app", {"is_cluster": True}),
        ("uncurated", {"origin": "live", "is_partition": True}),
    ]
    common = {
        "origin": "stored",
        "index_space": "game",
        "related_table": "raw.ad-views",
    }
    catalog = [
        {**common, "catalog_id": n, "column_name": name, **fields}
        for n, (name, fields) in enumerate(entries)
    ]
    ((vector_id, content),) = result(
        "table_index_build", "vector_id", "content", column_catalog=catalog
    )
    assert vector_id == "table_raw_ad_views"
    assert content.splitlines() == [
        "# Table: raw.ad-views",
        "**Columns:** 3",
        "**Partitioned by:** day",
        "**Clustered by:** app, user",
        "**Primary key:** None",
    ]
