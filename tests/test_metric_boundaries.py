"""Boundary tests for metrics and version comparisons, using hand-calculated expected values."""

from datetime import date

from gamesift.operators.events import AD_REVENUE
from tests.builders import (
    ad_line,
    at,
    event,
    export_line,
    list_entry,
    player,
    purchase,
    rule,
)

NOON = at("2025-06-02 12:00")


def test_retention_counts_exact_day_only_after_it_is_complete(result):
    players = [
        *(player(user, "2026-01-12") for user in "abc"),
        player("young", "2026-01-13"),
    ]
    players += [
        player("studio", "2026-01-12", first_country="IL"),
        player("temporary", "2026-01-12"),
    ]
    events = [
        event("a", "onboarding_completed", at("2026-01-12 23:59")),
        event("b", "onboarding_completed", at("2026-01-13 00:00")),
        *[event("a", "merge", at("2026-01-13"))] * 2,
        event("a", "merge", at("2026-01-18")),
        event("b", "merge", at("2026-01-19")),
        event("young", "merge", at("2026-01-20")),
    ]
    columns = (
        "installs",
        "activated",
        "d1_retained",
        "d1_retention_pct",
        "d7_retained",
        "d30_retained",
    )
    user_lists = [list_entry("temp_users", "temporary"), list_entry("temp_users", None)]
    assert result(
        "install_cohort_retention",
        *columns,
        game_events=events,
        players=players,
        user_lists=user_lists,
    ) == [
        (1, 0, 0, 0.0, None, None),
        (3, 1, 2, 66.67, 1, None),
    ]


def test_retention_matrix_offsets_are_relative_to_cohort_month_start(result):
    events = [
        event("a", "session_start", at("2025-05-31")),
        *[event("a", "session_start", at("2025-06-20"))] * 2,
        event("b", "merge", at("2025-06-20")),
        event("stranger", "session_start", at("2025-06-20")),
    ]
    players = [
        player("a", "2025-06-20"),
        player("b", "2025-06-30"),
        player("undated", None),
    ]
    cohort_month = date(2025, 6, 1)
    columns = ("cohort_month", "day_offset", "active_users", "cohort_size")
    matrix = result("retention_matrix", *columns, game_events=events, players=players)
    assert matrix == [(cohort_month, -1, 1, 2), (cohort_month, 19, 1, 2)]


def test_paying_users_exclude_test_purchases_and_fully_refunded_players(result):
    events = [
        *[purchase("payer", NOON, 6.0)] * 2,
        purchase("even", NOON, 2.0),
        purchase("even", NOON, -2.0),
        purchase("tester", NOON, price_original=0.01),
        purchase("tester", NOON, currency="UAH"),
        purchase("tester", NOON, currency=None),
    ]
    players = [
        *(player(user, media_type="paid") for user in ("payer", "even", "idle")),
        player("tester"),
    ]
    columns = ("media_type", "users", "paying_users", "total_revenue", "arpu", "arppu")
    assert result(
        "revenue_per_user", *columns, game_events=events, players=players
    ) == [
        ("Unknown", 1, 0, 0.0, 0.0, None),
        ("paid", 3, 1, 12.0, 4.0, 12.0),
    ]


def test_audience_distribution_uses_30_day_lookback_and_top_20_countries(result):
    players = [
        player("a"),
        player("b"),
        *(player(f"u{n}", first_country=f"C{n:02d}") for n in range(20)),
    ]
    events = [
        purchase("a", at("2025-12-20 23:59"), 11.0),
        *[event("b", "merge", at("2025-12-21"))] * 2,
    ]
    columns = ("label", "users", "active_users", "recent_events", "avg_ltv")
    assert result(
        "audience_distribution", *columns, game_events=events, players=players
    ) == [
        ("Apple", 22, 1, 2, 0.5),
        *((f"C{n:02d}", 1, 0, 0, 0.0) for n in range(19)),
        ("US", 2, 1, 2, 5.5),
    ]


def test_power_user_requires_more_than_100_events(result):
    events = [
        *[event("power", "merge", NOON)] * 100,
        event("power", "session_start", NOON),
        *[event("nearly", "merge", NOON, end_of_content=1)] * 100,
        *[event("finished", "scapes_tasks_new_chapter", NOON, end_of_content=1)] * 3,
        event("suspect", "session_start", NOON),
        event("nowhere", "session_start", NOON, mp_country_code=None),
        event(None, "session_start", NOON),
    ]
    tables = {
        "game_events": events,
        "user_lists": [list_entry("potential_fraudsters", "suspect")],
    }
    columns = (
        "users",
        "dau",
        "event_count",
        "events_per_user",
        "power_users",
        "end_of_content_users",
    )
    assert result("daily_engagement", *columns, **tables) == [(3, 1, 204, 68.0, 1, 1)]
    assert result("power_user_days", "distinct_id", **tables) == [("power",)]


def test_reward_cancels_dropoff_only_for_same_user_milestone_and_day(result):
    def make_attempt(
        user: str | None, reward_offset_hours: int = 1, milestone: int = 1
    ) -> list[dict]:
        start = event(user, "click_recipes_go_board", NOON, recipes_milestone_id=1)
        reward = event(
            user,
            "rewards_recipes",
            at("2025-06-02 12:00", hours=reward_offset_hours),
            recipes_milestone_id=milestone,
        )
        return [start, start, reward]

    events = [
        *make_attempt("done"),
        *make_attempt("before", -12),
        *make_attempt("late", 12),
        *make_attempt("other", 1, 2),
        *make_attempt(None),
    ]
    assert result("funnel_dropoffs", "distinct_id", game_events=events) == [
        (None,),
        ("late",),
        ("other",),
    ]


def test_store_charges_use_latest_exchange_rate_for_charge_date(result):
    def make_charge(order_number: str, day: int = 2, status: str = "Charged") -> dict:
        sale = {
            "order_number": order_number,
            "order_charged_date": date(2025, 6, day),
            "financial_status": status,
        }
        return sale | {"charged_amount": 4.0, "currency_of_sale": "EUR"}

    def make_rate_row(row_id: int, rate: str) -> dict:
        cells = [{"header": "EUR", "cell": rate}]
        return {
            "row_id": row_id,
            "sheet": "currency_rates",
            "row_key": "2025-06-02",
            "cells": cells,
        }

    tables = {
        "game_events": [
            purchase("a", NOON, google_order_number=order_number)
            for order_number in ("both", "refunded")
        ]
        * 2,
        "store_orders": [
            make_charge("both"),
            make_charge("both"),
            make_charge("refunded", status="Refund"),
            make_charge("unrated", 3),
        ],
        "config_sheets": [make_rate_row(2, "1.5"), make_rate_row(1, "9")],
    }
    columns = (
        "order_number",
        "status",
        "client_events",
        "client_usd",
        "store_usd",
        "difference_usd",
    )
    assert result("reconcile_purchases", *columns, **tables) == [
        ("both", "matched", 1, 5.0, 6.0, 1.0),
        ("refunded", "client_only", 1, 5.0, None, None),
        ("unrated", "store_only", 0, None, None, None),
    ]


def test_value_drift_is_case_and_whitespace_sensitive_but_ignores_number_format(result):
    events = [
        event(
            "a", "merge", NOON, version_float=0.377, screen_name="board", chapter=5.0
        ),
        event(
            "a", "merge", NOON, version_float=0.378, screen_name="Board", chapter=5.0
        ),
        event(
            "a", "merge", NOON, version_float=0.378, screen_name="board ", chapter=10.0
        ),
        event(
            "a",
            "merge",
            NOON,
            version_float=0.378,
            screen_name="debug",
            mp_country_code="UA",
        ),
        event("a", "merge", NOON, version_float=0.379, screen_name="future"),
    ]
    assert result(
        "new_value_drift",
        "column_name",
        "unseen_count",
        "new_distinct",
        game_events=events,
    ) == [
        ("chapter", 1, 2),
        ("screen_name", 2, 2),
        ("version_float", 1, 1),
    ]


def test_placeholder_values_leave_column_change_unconfirmed(result):
    events = [
        event(
            "a",
            "merge",
            NOON,
            version_float=0.377,
            screen_name=" 0.0 ",
            chapter=3.0,
            mode_status=1,
        ),
        *[
            event(
                "a",
                "merge",
                NOON,
                version_float=0.378,
                screen_name="board",
                mode_status=2,
                bubble_cost=0,
            )
        ]
        * 2,
    ]
    assert result(
        "column_changes",
        "column_name",
        "change",
        "real_rows",
        "confirmed",
        game_events=events,
    ) == [
        ("chapter", "vanished", 1, True),
        ("screen_name", "appeared", 2, False),
    ]


def test_ad_revenue_reconciles_without_floating_point_error(result):
    events = [
        event(user, AD_REVENUE, NOON, revenue=usd)
        for user in ("user", "alone", "", None)
        for usd in (0.1, 0.2)
    ]
    lines = [
        ad_line(day, "2025-06-03 06:00", revenue="0.3")
        for day in ("2025-06-01", "2025-06-02")
    ]
    columns = (
        "distinct_id",
        "status",
        "client_impressions",
        "network_impressions",
        "difference",
    )
    assert result(
        "reconcile_ad_revenue", *columns, game_events=events, vendor_lines=lines
    ) == [
        ("alone", "client_only", 2, 0, -0.3),
        ("user", "both", 2, 1, 0.0),
        ("user", "network_only", 0, 1, 0.3),
    ]


def test_detailed_ad_breakdown_covers_only_last_week(result):
    impressions = (("2026-01-12", "1"), ("2026-01-13", "2"), ("2026-01-13", "x"))
    lines = [ad_line(day, "2026-01-14 06:00", revenue=usd) for day, usd in impressions]
    assert result(
        "ad_revenue_breakdown",
        "breakdown",
        "country",
        "impressions",
        "revenue",
        vendor_lines=lines,
    ) == [
        ("day", "All", 1, 1.0),
        ("day", "All", 2, 2.0),
        ("detail", "US", 2, 2.0),
    ]


def test_property_breakdown_deduplicates_events_and_breaks_ties_by_ascending_value(
    result,
):
    def make_purchase_line(sku: object, price: object) -> dict:
        return export_line(
            "purchase_successful",
            at("2026-01-20 11:00"),
            sku=sku,
            price_usd=price,
            distinct_id="a",
        )

    lines = [
        make_purchase_line("gems", 1.5),
        make_purchase_line("gems", "2"),
        *[make_purchase_line("Gems", "free")] * 3,
        make_purchase_line(7, 4),
    ]
    tables = {
        "vendor_lines": lines,
        "alert_rules": [rule("count", "purchase_successful")],
    }
    assert result(
        "property_breakdown",
        "value_rank",
        "property_value",
        "event_count",
        "revenue_usd",
        **tables,
    ) == [
        (1, "gems", 2, 3.5),
        (2, "Gems", 1, 0.0),
        (3, "Unknown", 1, 4.0),
    ]


def test_affected_user_share_is_relative_to_hourly_active_users(result):
    events = [
        *[event("hit", "impression_error_load", at("2025-06-02 12:59:59.999"))] * 2,
        event("miscased", "Impression_error_load", NOON),
        event("lookalike", "impressionXerrorXload", NOON),
        event("fine", "merge", NOON),
        event("later", "merge", at("2025-06-02 13:00")),
        event(None, "impression_error_load", NOON),
    ]
    columns = ("affected_users", "active_users", "affected_pct")
    assert result("affected_user_share", *columns, game_events=events) == [(1, 4, 25.0)]


def test_spend_is_projected_from_days_with_cost_or_installs(result):
    def make_cost_row(day: int, usd: float) -> dict:
        return {
            "cost_id": day,
            "cost_date": date(2026, 1, day),
            "platform": "Apple",
            "cost": usd,
            "rt_cost": 50.0,
        }

    costs = [make_cost_row(1, 12.0), make_cost_row(19, -2.0), make_cost_row(20, 99.0)]
    tables = {"marketing_costs": costs, "players": [player("a", "2026-01-05")]}
    columns = ("platform", "months_ago", "cost", "days_with_data", "projected_cost")
    assert result("monthly_spend_projection", *columns, **tables) == [
        ("All", 0, 10.0, 3, 103.33),
        ("Apple", 0, 10.0, 3, 103.33),
    ]


def test_chapter_progression_excludes_suspects_from_activity_and_fraudsters_from_revenue(
    result,
):
    spends = [
        ("a", 1, 10),
        ("a", 1, 20),
        ("a", 118, 7),
        ("a", 119, 1),
        ("a", 0, 1),
        ("b", 1, 0),
        ("fraudster", 1, 4),
    ]
    spends += [
        (user, 1, 1000) for user in ("suspect", "temporary", "studio", "stranger")
    ]
    events = [
        event(
            user,
            "generation",
            at("2025-06-02", days=day),
            chapter=float(chapter),
            delta_credits=-float(credits),
        )
        for day, (user, chapter, credits) in enumerate(spends)
    ]
    events += [event("c", "bubble_purchase", NOON, chapter=1.0, bubble_cost=-3)]
    events += [
        purchase(user, NOON, usd, chapter=2.0)
        for user, usd in (("suspect", 2.0), ("fraudster", 50.0))
    ]
    players = [
        *map(player, ("a", "b", "c", "suspect", "fraudster", "temporary")),
        player("studio", first_country="AM"),
    ]
    user_by_list = {
        "potential_fraudsters": "suspect",
        "fraudsters": "fraudster",
        "temp_users": "temporary",
    }
    user_lists = [list_entry(*entry) for entry in user_by_list.items()]
    assert result(
        "chapter_progression",
        game_events=events,
        players=players,
        user_lists=user_lists,
    ) == [
        (1, 4, 5, 2, 31, 2, 0, 0, 0),
        (2, 1, 1, 1, 0, 0, 1, 2, 0),
        (118, 1, 1, 1, 7, 7, 0, 0, 0),
    ]


def test_store_net_revenue_uses_same_day_exchange_rate_and_deduplicates_orders(result):
    def make_order(
        status: str, amount: float | None, currency: str = "EUR", day: int = 1
    ) -> dict:
        sale = {
            "financial_status": status,
            "charged_amount": amount,
            "currency_of_sale": currency,
        }
        return {"order_number": "o", "order_charged_date": date(2025, 6, day), **sale}

    def make_rate_row(row_id: int, **rates: str) -> dict:
        cells = [{"header": currency, "cell": rate} for currency, rate in rates.items()]
        return {
            "row_id": row_id,
            "sheet": "currency_rates",
            "row_key": "2025-06-01",
            "cells": cells,
        }

    orders = [make_order("Charged", 10.0)] * 2 + [
        make_order("Partial refund", -0.5),
        make_order("charged", 99.0),
    ]
    orders += [
        make_order("Charged", None),
        make_order("Charged", 1.0, "USD"),
        make_order("Refund", -10.0, day=2),
    ]
    rate_rows = [
        make_rate_row(1, EUR="9", USD="1"),
        make_rate_row(2, EUR=" 1.100001 ", USD="n/a"),
    ]
    assert result(
        "store_net_revenue", store_orders=orders, config_sheets=rate_rows
    ) == [
        (
            date(2025, 6, 1),
            "Unknown",
            "Unknown",
            3,
            1,
            2,
            11.00001,
            -0.550001,
            10.450009,
        ),
        (date(2025, 6, 2), "Unknown", "Unknown", 0, 1, 1, 0, 0, 0),
    ]
