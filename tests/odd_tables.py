"""Generate small raw tables that cover edge cases: values on both sides of every threshold, ties, nulls and duplicates.

All data is synthetic, including the chat messages and the intentionally malformed JSON and CSV.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from tests.builders import at, event, line, list_entry, rule

DAYS = """
    2025-02-28 2025-03-01 2025-03-02 2025-04-17 2025-05-14 2025-05-15 2025-08-12 2025-08-13
    2025-10-20 2025-12-06 2025-12-20 2025-12-21 2025-12-31 2026-01-01 2026-01-06 2026-01-07
    2026-01-12 2026-01-13 2026-01-17 2026-01-18 2026-01-19 2026-01-20 2026-01-21
""".split()
GAPS_MS = (
    0,
    0,
    0,
    1,
    999,
    1000,
    7999,
    8000,
    60_000,
    120_000,
    120_001,
    300_000,
    600_000,
    600_001,
    1_800_000,
    1_800_001,
)
DELAYS_S = (0, 0, 0, 1, 60, 300, 300.001, 600, -1, 48 * 3600, 48 * 3600 + 1, 4 * 86_400)
USERS = (*(f"{i:024x}" for i in range(1, 56)), "", "Ünïcode", "a-b_c")
COUNTRIES = ("US",) * 12 + ("GB", "UA", "IL", "AM", "us ", "XX", "ıt", "", None)
SEGMENTS = (
    "default",
    "default",
    "default",
    " Default\t",
    "keen",
    "keen",
    "above_chapter_12",
    "mission_2",
    "",
    None,
)
AD_IDS = (
    None,
    None,
    "",
    " ",
    "junk",
    "0" * 8 + "-0000" * 3 + "-" + "0" * 12,
    " " + "a-" * 4 + "b" * 28 + "\n",
    "-" * 36,
)
BURSTS = (
    (
        "purchase_successful",
        "purchase_successful",
        "purchase_click",
        "impression_store",
    ),
    (
        "purchase_successful",
        "purchase_click",
        "impression_store",
        "purchase_failed",
        "Purchase_Successful",
    ),
    ("scapes_tasks_new_chapter", "scapes_tasks_new_chapter", "generation"),
    (
        "generation",
        "bubble_purchase",
        "merge",
        "session_start",
        "rewarded_video_revenue_from_impression_data",
    ),
    (
        "impression_privacy",
        "impression_restore_user_state_by_device_id",
        "session_start",
        "screen_viewed",
    ),
    (
        "click_privacy_popup_agree",
        "tutorial_started",
        "tutorial_completed",
        "onboarding_completed",
        "screen_viewed",
    ),
    (
        "dynamic_configuration_loaded",
        "timed_board_task_started",
        "impression_missions_popup",
        "impression_race_popup",
    ),
    (
        "impression_error_a",
        "impression_error_b",
        "impressionXerror_a",
        "click_recipes_go_board",
        "rewards_recipes",
    ),
)
PARAMETERS = {
    "device_id": ("d" * 32,) * 9 + ("e" * 36, "😀" * 32, "short"),
    "counter_per_session_game_side": (0, 1, 1, 2, 100_000, 100_001),
    "version_float": (0.377, 0.377, 0.377, 0.378, 0.378, 0.378, 0.38, 1.0),
    "mp_os": ("Android", "Apple") * 5 + (" Apple", "android", ""),
    "chapter": (
        0.49,
        0.5,
        1.0,
        1.0,
        1.49,
        2.5,
        3.0,
        3.5,
        11.5,
        19.5,
        20.0,
        25.5,
        118.0,
        118.5,
    ),
    "end_of_content": (0, 1, 2),
    "mode_status": (0, 2, 3),
    "is_turbo_tip_jar": (0, 0, 0, 0, 2, 1),
    "delta_credits": (-400.5, -400.0, -1500.0, -1.25, 0.0, 3.0),
    "bubble_cost": (-1, 0, 1750, 3500, 100_001),
    "credit_balance": (10.0, 4950.0, 4951.0, 4990.5) * 20
    + (-0.5, -0.49, 40_000.4, 40_000.5, 245_000.5),
    "metapoint_balance": (0.0, 5.0) * 60
    + (-1.0, 100_000.0, 100_006.0, 850_000.49, 850_001.0),
    "revenue": (0.0000004, 0.0000006, 0.1, 0.2, -0.3, 0.0004),
    "price_usd": (0.0, 0.99, 4.99, -4.99, 12_345_678.9),
    "price_original": (0.99, 4.99, 0.010001) * 4 + (0.01,),
    "currency": ("USD", "USD", "EUR", "UAH", " GBP\n", "usd"),
    "payment_platform": ("apple", "stash", "googleplay", "Apple"),
    "purchase_id": ("", "p_1.a", "p_1.a\n", "abcd"),
    "checkout_id": ("", "c1", "p_1.a", "c 1"),
    "google_order_number": (*(f"GPA.{i}" for i in range(200)), "", "a_b"),
    "purchase_funnel_id": (
        "ABCDEF01-0000-1111-2222-333344445555",
        "abcdef01000011112222333344445555",
    ),
    "live_ops_id": (1, 1, 2, -1),
    "race_live_ops_id": (1, 2),
    "recipes_milestone_id": (1, 2, 3),
    "race_board_level": (1, 1, 1, 11),
    "task_cycle": (1, 1, 1, 0),
    "goal_item_id_1": (5.0, 5.0, 7.0, 7.5),
    "server_segments": ("new", "new, payer ,new", "new,", "", "New"),
    "screen_name": ("board", "shop", " \t", "\xa0", "😀", "\uffff"),
    "mp_os_version": (
        "17.1",
        " 17.1.2\n",
        "17",
        "1.2.3.4",
        "Android OS 9\nx",
        "Android OS ",
        "١.٢",
    ),
    "version_hash": ("a" * 32, "A" * 32, "a" * 32 + "\n"),
    "stickers_state": (
        "3/9",
        " 009/9 ",
        "10/9",
        "0/0",
        "0/01",
        "-1/5",
        "1/2/3",
        "1 /2",
        "",
    ),
    "reward_center": (
        "[]",
        "[1, 4.0, 1e2]",
        "[0]",
        "[1.5]",
        '["1"]',
        "[true]",
        "[null]",
        "1",
        "[1] x",
        "[1",
        " [2] ",
    ),
    "click_on_screen": (
        '[{"tap_count": 2}]',
        '[{"tap_count": 2.0}]',
        '[{"tap_count": null, "threshold": 1}]',
        '[{"threshold": 0.5}]',
        '[{"target_path": "a", "timestamp": 1, "x": 1.5, "y": -2}]',
        '[{"x": 1, "threshold": "1"}]',
        "[[]]",
        "{}",
        '[{"target_path": 1, "timestamp": 1, "x": 1, "y": 1, "threshold": 1}]',
    ),
    "presented_offers_string": tuple(
        json.dumps(
            [
                {
                    "sku": "a.b_1",
                    "original_price": None,
                    "currency": None,
                    "type": "Free",
                }
                | overrides
            ]
        )
        for overrides in (
            {},
            {"original_price": " 4.99"},
            {"original_price": 2},
            {"original_price": "x"},
            {"original_price": True},
            {"currency": "EUR"},
            {"currency": "JPY"},
            {"sku": ""},
            {"sku": 5},
            {"type": None},
        )
    ),
    "received_stickers_list": (
        '["slot_1: 8, 2, True"]',
        '[" slot_12 :08,0, regular ,False "]',
        '["slot_1: 0, 2, True"]',
        "[]",
        "[1]",
        '["slot_1: 8, 2, true"]',
        '["slot_1: 8: 2, True"]',
        '["slot_: 8, 2, True"]',
        '["slot_1: 8, 2, True", ""]',
    ),
    "pack_rarities_weights": (
        '["slot_1_rarity_2: 1"]',
        '["slot_rarity_: 5e-1"]',
        '["slot_1_missing_probability :0"]',
        '["slot_1_rarity_2: 1.01"]',
        '["slot_1: 0.5"]',
        '["x_rarity_1: 0.5"]',
        '["slot_1_rarity_2: NaN"]',
    ),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _TableGenerator(seed)
    events = generator.events()
    return {
        "game_events": events,
        "players": generator.players(),
        "user_lists": generator.user_lists(),
        "vendor_lines": generator.export_lines(events) + generator.ad_lines(),
        "store_orders": generator.store_orders(),
        "marketing_costs": generator.costs(),
        "alert_rules": generator.rules(),
        "config_sheets": generator.numbered("row_id", generator.sheets()),
        "erasure_messages": generator.messages(),
        "erasure_ledger": generator.numbered("ledger_id", generator.ledger()),
        "column_catalog": generator.numbered("catalog_id", generator.catalog()),
        "workspace_docs": generator.numbered(
            "document_id",
            generator.calendar() + generator.manuals() + generator.questions(),
        ),
        "documents": generator.numbered(
            "doc_id",
            [
                {"text": text}
                for text in (None, " \n", "a b", "a b", "...", "\xa0", "語")
            ],
        ),
    }


class _TableGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value, probability: float = 0.85):
        return value if self.random() < probability else None

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        return [
            {id_column: row_id, **row}
            for row_id, row in zip(self.sample(range(9999), len(rows)), rows)
        ]

    def damaged(self, value) -> str | None:
        text = json.dumps(value)
        return self.pick(
            *[text] * 20, text[:-3], text + "}", f"[{text}]", "null", "", None
        )

    def csv_record(self, fields: list[str]) -> str | None:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            self.pick(*[fields] * 15, fields[:-1], [*fields, ""])
        )
        text = buffer.getvalue().removesuffix("\r\n")
        return self.pick(*[text] * 20, text + ',"open', text + "\n" + text, None)

    def events(self) -> list[dict]:
        rows = []
        for i in range(330):
            user = self.pick(
                USERS[0], self.choice(USERS), self.maybe(self.choice(USERS))
            )
            event_names = self.choice(BURSTS)
            gaps_ms = GAPS_MS
            burst_size = self.randint(1, 16)
            if i < 16:
                user = USERS[i % 3]
                event_names = ("rewards_harvest_collect",)
                gaps_ms = (1,)
                burst_size = self.randint(23, 29)
            event_time = at(
                self.choice(DAYS[-self.pick(4, 12, len(DAYS)) :]),
                minutes=self.pick(0, 0, 715, 1430, 1439),
            )
            for _ in range(burst_size):
                rows += [
                    self.event(user, self.choice(event_names), event_time)
                ] * self.pick(*[1] * 12, 2, 3)
                event_time += timedelta(milliseconds=self.choice(gaps_ms))
        rows += self.restores()
        self.shuffle(rows)
        return rows

    def restores(self) -> list[dict]:
        rows = []
        for i in range(60):
            device = {"mp_os": "Android", "device_id": f"device-{i % 20}"}
            shown_at = at(self.choice(DAYS[-6:]), seconds=self.randrange(240))
            restored_at = shown_at + timedelta(
                milliseconds=self.pick(-1, 0, 60_000, 120_000, 120_001)
            )
            rows.append(
                self.event(self.choice(USERS[45:]), "impression_privacy", shown_at)
                | device
            )
            rows.append(
                self.event(
                    None, "impression_restore_user_state_by_device_id", restored_at
                )
                | device
            )
        return rows + rows[:10]

    def event(self, user: str | None, name: str, time: datetime) -> dict:
        fields = {
            column: self.maybe(self.choice(options))
            for column, options in PARAMETERS.items()
        }
        if fields["version_float"] == 0.377:
            fields |= {"mode_status": self.pick(0, None), "stickers_state": None}
        elif fields["version_float"] == 0.378:
            fields["version_hash"] = self.pick(" 0.0", None)
        loaded_at = time + timedelta(seconds=self.choice(DELAYS_S))
        client_time = loaded_at + timedelta(
            days=self.pick(0, -5, 1, -2500, 600), milliseconds=self.pick(-1, 0, 1)
        )
        timestamp_strings = (
            client_time.isoformat(),
            f"{client_time:%Y-%m-%d %H:%M:%S}",
            f"{client_time:%Y-%m-%dT%H:%M:%S}-0130",
            f"{client_time:%Y-%m-%d}",
            f"{client_time.timestamp():.3f}",
            f" {client_time.timestamp() * 1000:.0f}.250\n",
            f"{client_time.timestamp() * 1000:.0f}.125",
            "1.7e9",
            "2026-02-30T00:00:00Z",
            "2026-01-01T24:00:00",
            "NaN",
            "",
        )
        fields |= {
            "loaded_at": loaded_at,
            "mp_country_code": self.choice(COUNTRIES),
            "timestamp_client": self.choice(timestamp_strings),
        }
        return event(user, name, time, **fields, **self.snapshots())

    def snapshots(self) -> dict:
        def make_numeric_fields(*keys: str) -> dict:
            return {
                key: self.pick(*[5] * 12, 5.0, 7, 0, "5", None)
                for key in keys
                if self.random() < 0.97
            }

        mission_tasks = [
            {
                "position": position,
                "mission_type": self.pick("Serve", "Serve", " serve", "5.0", "", 5),
            }
            | make_numeric_fields("item_id_1", "item_quantity_1", "target_amount")
            for position in self.pick([1], [1], [1, 1], [2, 1, 9, "1", None], [])
        ]
        place_rewards = [
            {"place": place} | make_numeric_fields("item_id_1", "item_quantity_1")
            for place in self.pick([1], [1, 1], [3])
        ]
        active_segments = [
            {
                "config_id": self.pick(1, 1, 1, 1.0),
                "config_segment": "x",
                "liveops_id": self.pick(1, 1, 2, "1"),
            }
            | {
                "config_type": self.pick("TimedBoardTaskFeatureConfigData", "Other"),
                "liveops_segment": self.choice(SEGMENTS),
            }
            for _ in range(self.randint(0, 4))
        ]
        segment = {"config_segment": self.pick(*SEGMENTS, 5)}
        timed_task = {
            "liveops_id": self.pick(1, 1, 2, "1", None)
        } | make_numeric_fields("task_id", "item_id_1", "item_id_3", "item_quantity_1")
        return {
            "missions_snapshot": self.damaged(
                segment | {"mission_tasks": self.maybe(mission_tasks, 0.95)}
            ),
            "race_snapshot": self.damaged(
                segment
                | make_numeric_fields("target_points")
                | {"place_rewards": place_rewards}
            ),
            "tbt_snapshot": self.damaged(segment | timed_task),
            "active_segments": self.damaged(active_segments),
        }

    def campaign(self) -> dict:
        return {
            "media_type": self.pick("Offerwalls", "Offerwalls", "Unknown", None),
            "campaign_name": self.pick("a_test", None),
        }

    def players(self) -> list[dict]:
        return [
            {
                "distinct_id": user,
                "install_date": self.maybe(at(self.choice(DAYS)).date(), 0.93),
                "first_platform": self.pick(
                    *["Apple", "Android"] * 5, "None", "All", None
                ),
                "first_country": self.pick(
                    self.choice(COUNTRIES), f"C{self.randrange(60)}"
                ),
                "is_low_payers_country": self.pick(True, False, None),
                "first_app_version": self.pick(0.377, 1.0, None),
                **{
                    f"{prefix}_mediasource": self.pick(
                        "coinquay", "perk reef", "", None
                    )
                    for prefix in ("first", "last")
                },
                **{
                    f"{prefix}_{id_type}": self.choice(AD_IDS)
                    for prefix in ("first", "last")
                    for id_type in ("idfa", "gaid", "device_id")
                },
                **self.campaign(),
            }
            for user in (*USERS[:50], *USERS[-3:], "no-events-at-all")
        ]

    def user_lists(self) -> list[dict]:
        sizes = {
            "exclusion": 4,
            "fraudsters": 14,
            "potential_fraudsters": 6,
            "temp_users": 4,
        }
        return [
            list_entry(
                name,
                self.maybe(self.pick(*USERS[3:], "stranger")),
                manual_flag=self.pick(1, 0, 2, None),
                segment=self.choice(SEGMENTS),
                inserted_at=self.maybe(
                    at(self.pick("2025-10-22", "2026-01-02"), seconds=self.pick(-1, 0))
                ),
            )
            for name, size in (
                sizes | {"race_segments": 150, "timed_task_segments": 150}
            ).items()
            for _ in range(size)
        ]

    def export_lines(self, events: list[dict]) -> list[dict]:
        lines = []
        for source in self.sample(events, 700):
            epoch_seconds = int(source["res_timestamp"] // 1000) + self.pick(
                0, 0, 0, -300, 300, 30
            )
            properties = {
                "time": self.pick(
                    *[epoch_seconds] * 20,
                    str(epoch_seconds),
                    float(epoch_seconds),
                    None,
                    1_735_689_599,
                ),
                "distinct_id": self.pick(*[source["distinct_id"]] * 8, 5),
                "$insert_id": self.pick(*[f"i{self.randrange(900)}"] * 6, "", None, 7),
                "price_usd": self.pick(1.5, " 2e0 ", "free", True, None),
                **{
                    key: self.pick(f"v{self.randrange(30)}", "é\n", "Unknown", 5)
                    for key in ("error_code", "sku", "screen_name")
                },
            }
            name = self.pick(
                *["impression_error_a"] * 4,
                source["mp_event_name"],
                source["mp_event_name"],
                None,
            )
            text = self.damaged({"event": name, "properties": properties})
            for delay in self.sample(
                (0, 1, 1, 300, 330, 360, 900, 901, -1), self.randint(1, 3)
            ):
                lines.append(
                    line(
                        "events", text, at("1970-01-01", seconds=epoch_seconds + delay)
                    )
                )
        return lines

    def ad_lines(self) -> list[dict]:
        lines = []
        for _ in range(300):
            run_time = at(
                self.pick("2025-12-10", "2025-12-24", "2026-01-13"),
                days=self.pick(0, 1, 2, 2, 4),
                hours=self.pick(0, 23),
            )
            day = f"{run_time - timedelta(days=self.pick(0, 1, 1, 2, 2, 3)):%Y-%m-%d}"
            timestamp_string = day + self.pick(
                "", " 23:59:59", " 01:02:03.1234567", "T10:00:00", " 25:00:00", " 1:2:3"
            )
            revenue = self.pick("0.1", "0.2", " 4E-7 ", "", "n/a", "NaN", "-1.")
            fields = [
                self.pick(*[timestamp_string] * 9, "2025-02-30", ""),
                "u",
                'a, "b"',
                " w ",
                self.pick("", "All", "REWARD"),
                "p\nq",
            ]
            fields += [
                self.pick("us", "US", ""),
                "",
                "",
                "",
                self.choice(USERS[:3] + USERS[-3:]),
                revenue,
                self.pick("", "x"),
            ]
            lines.append(
                line(
                    self.pick("ads", "ads", "ads_backfill"),
                    self.csv_record(fields),
                    run_time,
                    self.pick("iOS", "x", None),
                )
            )
        return [
            *lines,
            line("ads", "a report without one whole record", at("2025-12-13"), "ios"),
        ]

    def store_orders(self) -> list[dict]:
        rows = [
            {
                "order_number": f"GPA.{self.randrange(220)}",
                "order_charged_date": at(
                    self.pick("2025-05-31", "2025-06-01", "2025-06-01", "2025-06-02")
                ).date(),
                "financial_status": self.pick(
                    "Charged", "Charged", "Refund", "Refund", "Partial refund", None
                ),
                "charged_amount": self.maybe(self.pick(1.5, 2.25), 0.95),
                "currency_of_sale": self.pick("USD", "USD", "EUR", "JPY", None),
                "sku_id": self.pick("a", "b"),
            }
            for _ in range(400)
        ]
        return rows + rows[:50]

    def costs(self) -> list[dict]:
        rows = [
            {
                "cost_date": at(self.choice(DAYS)).date(),
                "platform": self.pick("Apple", "Android", None),
                "country": self.pick("US", "US", None),
                "mediasource": self.pick("coinquay", None),
                "net_share": self.pick("actual", "fixed_15", None),
                "cost": self.pick(0.0, 0.005, 1.1, -1.1, 20.0, None),
                "rt_cost": self.pick(0.5, None),
                **self.campaign(),
            }
            for _ in range(400)
        ]
        return self.numbered("cost_id", rows)

    def rules(self) -> list[dict]:
        tier_config = {
            "threshold_sandbox": 0,
            "threshold_non_critical": 4,
            "cap_sandbox": 1,
            "cap_non_critical": 0,
        }
        return [
            rule("count", "impression_error_a"),
            rule(
                "count",
                "impression_error_a",
                alert_threshold=1.0,
                time_window_minutes=4,
                match_type="prefix",
            ),
            rule(
                "count",
                "purchase_successful",
                alert_threshold=-1.0,
                time_window_minutes=0,
            ),
            rule("count", "screen_viewed", alert_threshold=0.5, time_window_minutes=-1),
            rule(
                "count",
                "onboarding_completed",
                alert_threshold=0.0,
                time_window_minutes=-5,
            ),
            rule("count", "merge", enabled=False),
            rule("users", "impression_error_", match_type="other", alert_threshold=0.0),
            rule("users", "purchase_successful", alert_threshold=1.0),
            rule("users", "purchase", alert_threshold=0.0),
            rule("users", "", match_type="prefix"),
            rule(
                "tiered",
                "impression_",
                match_type="prefix",
                resolution="H",
                threshold_critical=9,
                cap_critical=2,
                **tier_config,
            ),
            rule("tiered", "generation", resolution="h", **tier_config),
            rule("tiered", "merge", **tier_config),
        ]

    def sheets(self) -> list[dict]:
        def make_row(
            sheet: str,
            key: str | None,
            live_ops_id: int | None,
            cell_options: dict[str, tuple],
        ) -> dict:
            cells = [
                {"header": header, "cell": self.choice(options)}
                for header, options in cell_options.items()
            ]
            cells += [
                {"header": cells[0]["header"], "cell": "99"},
                {"header": None, "cell": "5"},
                None,
            ]
            return {
                "sheet": sheet,
                "row_key": key,
                "live_ops_id": live_ops_id,
                "cells": self.maybe(cells, 0.95),
            }

        numeric_values = ("5", "5", "5.0", " 5e0 ") * 5 + ("n/a", "", None)
        unset_values = ("", "", "", " ", None, "0")
        sheets = {
            "missions": {
                f"SubConfig1{suffix}": numeric_values
                for suffix in ("Reward1Id", "Reward1Count", "Amount")
            }
            | {
                "SubConfig1Type": ("SERVE ", "Serve", "5"),
                "SubConfig2Amount": unset_values,
            },
            "race": {
                f"SubConfig1{suffix}": numeric_values
                for suffix in ("TargetPoints", "Place1Reward1Id", "Place1Reward1Count")
            }
            | {"SubConfig1Place2Reward2Id": (*unset_values, "x")},
            "timed_tasks": {
                "Reward1Id": numeric_values,
                "Reward5Id": ("7", "x"),
                "Reward2Count": numeric_values,
                "Reward6Id": ("0",),
            },
        }
        keys = (
            "default",
            "default",
            "keen",
            "above_chapter_12",
            "5",
            "5",
            "7.0",
            "7.5",
            None,
        )
        rates = {"USD": ("1",), "EUR": ("1.25", " 1.5", "n/a")}
        return [
            *(
                make_row(sheet, key, self.pick(1, 2), cell_options)
                for sheet, cell_options in sheets.items()
                for key in keys * 2
            ),
            *(
                make_row("currency_rates", day, self.pick(1, None), rates)
                for day in ("2025-06-01", "2025-05-31", "2025-6-2") * 2
            ),
        ]

    def messages(self) -> list[dict]:
        def make_message_text() -> str:
            user = self.pick(*USERS[:25], "a-b_c", "no-events-at-all")
            ticket = self.randrange(30)
            parts = [
                self.pick(
                    "Please DELETE this user",
                    "Please DELETE this user",
                    "keep this user",
                ),
                self.pick(
                    f"user_id: {user}",
                    f"Distinct ID={user}",
                    f"id {user}",
                    f"é{user}é",
                    "who?",
                ),
                self.pick(
                    f"ticket number {ticket}",
                    f"Ticket\n{ticket}",
                    f"ticket_id={ticket}",
                    f"#{ticket} ticket",
                    "ticket number",
                ),
                self.pick(
                    "",
                    "2026-01-05",
                    "2026-02-30 or 01/06/2026",
                    "13/01/2026 01-07-2026",
                    "2026-13-01",
                ),
                self.pick("", "", "", "", ":computer:", ":Computer:", "✅"),
            ]
            self.shuffle(parts)
            return ", ".join(parts)

        reactions = (
            None,
            [],
            [None],
            [{"name": "eyes"}],
            [{"name": None}, {"name": "white_check_mark"}],
        )
        timestamps = [
            "soon",
            *(f"{1_767_225_599 + i * 43_200}.999999" for i in range(90)),
        ]
        return [
            {
                "message_ts": ts,
                "message_text": self.maybe(make_message_text(), 0.95),
                "reactions": self.choice(reactions),
            }
            for ts in timestamps
        ]

    def ledger(self) -> list[dict]:
        systems = ("analytics", "attribution", "ad_network", "warehouse", "game_state")
        return [
            {
                "ticket_id": self.pick(
                    *[str(self.randrange(35))] * 5, "number", "Number", None
                ),
                "distinct_id": self.maybe(
                    self.pick(*USERS[:30], USERS[52], "no-events-at-all", "stranger")
                ),
                "is_request_completed": self.pick(True, False, False, None),
                "install_date": self.maybe(at("2025-01-01").date(), 0.6),
                "last_activity_date": self.maybe(at("2025-01-02").date(), 0.6),
                "inserted_at": at(self.pick("2026-01-01", "2026-01-02")),
                **{
                    f"{system}_status": self.pick(
                        *["completed"] * 3, "pending", "not started", None
                    )
                    for system in systems
                },
                **{
                    f"{vendor}_request_id": self.pick("r", "r", "", None)
                    for vendor in systems[:2]
                },
                **{
                    f"{vendor}_reply": self.pick(
                        "done", "DONE", "fulfilled", " done", "", None
                    )
                    for vendor in systems[:2]
                },
            }
            for _ in range(110)
        ]

    def vector(self) -> list[float | None] | None:
        cluster_rng = random.Random(self.randrange(3))
        centroid = [cluster_rng.gauss(0, 1) for _ in range(32)]
        noisy_vector = [value + self.gauss(0, 0.5) for value in centroid]
        return self.pick(
            *[noisy_vector] * 8,
            centroid,
            centroid,
            [2 * value for value in centroid],
            [0.0] * 32,
            noisy_vector[:31],
            [None, *noisy_vector[1:]],
            None,
        )

    def catalog(self) -> list[dict]:
        return [
            {
                "origin": self.pick("stored", "stored", "live", "Stored"),
                "index_space": self.pick("big", "big", "big", "small", None),
                "related_table": self.pick("a.b", "a-b", "A.b", "é%s"),
                "column_name": f"c.{self.randrange(30)}",
                "column_type": self.pick(*["INT64"] * 5, "STRING"),
                **{
                    flag: self.pick(*[False] * 6, True, None)
                    for flag in ("is_partition", "is_cluster", "is_primary_key")
                },
                "column_description": self.pick(
                    "the user's id", "100% of\nrevenue ", "", " \n", None
                ),
                "updated_at": self.maybe(at("2025-07-01")),
                "embedding": self.vector(),
            }
            for _ in range(330)
        ]

    def questions(self) -> list[dict]:
        index_spaces = ("big", "small", "unknown", None)
        bodies = ("Which column of table é has 100% of the revenue?", "", None)
        return [
            {
                "kind": "question",
                "index_space": self.choice(index_spaces),
                "embedding": self.vector(),
                "body": self.choice(bodies),
            }
            for _ in range(40)
        ]

    def manuals(self) -> list[dict]:
        fragments = (
            "\n# Title\n",
            "\r\n##  Sub #\r\n",
            "\n#\n",
            "\n # no\n",
            "\n\n",
            ". ",
            "😀" * 98,
            "x" * 99,
            "y" * 100,
            " " * 500,
        )
        bodies = [
            None,
            "",
            " \n",
            "\n\n#a",
            " #a",
            "x" * 1000,
            "x" * 800 + "\n\n" + "y" * 199,
            "x" * 799 + ". " + "y" * 200,
        ]
        bodies += [
            "".join(self.choices(fragments, k=self.randint(1, 60))) for _ in range(30)
        ]
        return [
            {
                "kind": "manual",
                "file_name": self.pick("a.md", "a.md.mdx", None),
                "body": body,
            }
            for body in bodies
        ]

    def calendar(self) -> list[dict]:
        days = (
            "2025-12-20",
            "2025-12-31",
            "2026-01-01",
            "2026-01-19",
            "2026-02-28",
            "2026-03-01",
            "2026-02-30",
            "2026-1-2",
            "",
        )
        date_strings = (
            *days,
            "January 6, 2026",
            "January 18, 2026",
            "February 30, 2026",
            "soon",
        )
        rows = []
        for _ in range(70):
            date_ranges = [
                self.pick("{} → {}", " {}→{} ", "{}", "{} → {} → x").format(
                    *self.choices(date_strings, k=2)
                )
                for _ in "ab"
            ]
            fields = [
                "url",
                ' say "hi"\n',
                *date_ranges,
                *self.choices(("", " x ", "a,b"), k=8),
                self.pick("YES", "✓", "no", ""),
            ]
            fields += ["", self.pick("http://a , http://b", "draft", "")]
            rows.append({"kind": "calendar_csv", "body": self.csv_record(fields)})

            rich_text = self.pick(
                [{"plain_text": " a "}, {"plain_text": "b"}],
                [],
                [{"plain_text": 5}],
                "a",
                None,
            )
            start, end = (
                self.choice(days) + self.pick("", "T23:30:00-05:00") for _ in "ab"
            )
            properties = {
                **{
                    name: {"date": {"start": start, "end": self.maybe(end)}}
                    for name in ("Date", "Due Date")
                },
                **{
                    "Name": {"title": rich_text},
                    "Item ID": {"rich_text": rich_text},
                    "Badge": {"url": self.pick("u", 5, None)},
                },
                "Liveop Type": {
                    "select": self.pick({"name": ""}, {"name": "Sale"}, None)
                },
                "Ready for production": {"checkbox": self.pick(True, False, "true", 1)},
                "Config File": {
                    "files": self.pick(
                        [],
                        [{"file": {"url": "f"}}],
                        [{"file": None, "external": {"url": "e"}}],
                    )
                },
            }
            rows.append(
                {
                    "kind": "calendar_page",
                    "body": self.damaged(
                        {"url": self.pick("u", None), "properties": properties}
                    ),
                }
            )
        return rows
