"""Explicit validation rules for the game's event parameters. Audits take rules as arguments; these are the defaults."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.json_values import as_number, as_string, is_integer
from gamesift.functions.numbers import parse_number
from gamesift.functions.text import PADDING_PATTERN, fits, trimmed
from gamesift.operators.quality import checks
from gamesift.operators.quality.checks import (
    Check,
    after,
    between,
    either,
    every,
    json_array,
    json_number,
    json_object,
    json_string,
    full_match,
    one_of,
    whole_number,
)

OPERATING_SYSTEMS = ("Android", "iOS", "MacOSX", "Windows", "Linux", "WebGL", "Apple")
PAYMENT_PLATFORMS = ("apple", "stash", "googleplay")
CURRENCIES = ("USD", "GBP", "EUR", "CAD", "BRL", "INR", "AUD", "JPY", "UAH", "ILS")
OFFER_CURRENCIES = ("USD", "GBP", "EUR")
SERVER_SEGMENTS = ("new", "payer", "lapsed", "tester")

# Plausible range for client timestamps.
EARLIEST_TIME = datetime(2020, 1, 1, tzinfo=UTC)
LATEST_TIME = datetime(2027, 5, 17, 15, 59, 59, tzinfo=UTC)


def country_code(text: Column) -> Column:
    """Check `text` against the JVM's list of officially assigned ISO 3166-1 alpha-2 codes, ignoring case."""
    locale = SparkSession.active()._jvm.java.util.Locale
    codes = re.findall(
        "[A-Z]{2}",
        locale.getISOCountries(locale.IsoCountryCode.PART1_ALPHA2).toString(),
    )
    return fits(text, "[A-Za-z]{2}") & F.upper(text).isin(codes)


RANGES: dict[str, Check] = {
    "chapter": between(1, 118),
    "counter_per_session_game_side": between(1, 100_000),
    "delta_credits": between(-400, 0),
    "bubble_cost": between(0, 100_000),
    "task_cycle": between(1, 100),
    "race_board_level": between(1, 10),
    "metapoint_balance": between(0),
    "price_usd": between(0),
    "price_original": between(0),
    "revenue": between(0),
    "live_ops_id": every(whole_number, between(0)),
    "goal_item_id_1": every(whole_number, between(0, 100_000)),
}

VALUE_SETS: dict[str, Check] = {
    "mp_os": after(trimmed, one_of(OPERATING_SYSTEMS)),
    "payment_platform": after(trimmed, one_of(PAYMENT_PLATFORMS)),
    "currency": after(trimmed, one_of(CURRENCIES)),
    "mp_country_code": after(trimmed, country_code),
    "is_turbo_tip_jar": one_of((0, 1)),
    "end_of_content": one_of((0, 1)),
    "mode_status": one_of((0, 1, 2)),
    "server_segments": checks.comma_list(one_of(SERVER_SEGMENTS)),
}

FORMATS: dict[str, Check] = {
    "distinct_id": after(F.length, one_of((24,))),
    "device_id": after(F.length, one_of((32, 36))),
    "purchase_id": full_match(checks.TRANSACTION_ID),
    "checkout_id": full_match("[A-Za-z0-9._-]+"),
    "google_order_number": full_match("[A-Za-z0-9.-]+"),
    "version_hash": full_match(checks.MD5_HASH),
    "purchase_funnel_id": full_match(checks.UUID),
    "mp_os_version": after(trimmed, full_match(checks.OS_VERSION)),
    "screen_name": checks.not_blank,
}

FRESHNESS = {
    "arrival": "loaded_at",
    "behind": timedelta(days=5),
    "ahead": timedelta(days=1),
}

# Clients send timestamps in several formats, so each column has one named check per format.
TIMESTAMPS: dict[str, dict[str, Check]] = {
    "timestamp_client": {
        "iso": after(trimmed, checks.iso_time(LATEST_TIME)),
        "epoch_seconds": after(
            trimmed, checks.epoch_time(timedelta(seconds=1), EARLIEST_TIME, LATEST_TIME)
        ),
        "epoch_millis": after(
            trimmed,
            checks.epoch_time(
                timedelta(milliseconds=1), EARLIEST_TIME, LATEST_TIME, max_decimals=2
            ),
        ),
        "fresh": after(trimmed, checks.fresh(**FRESHNESS)),
    },
    "res_timestamp": {"fresh": checks.fresh_epoch(**FRESHNESS)},
}

JSON_PAYLOADS: dict[str, Check] = {
    "active_segments": json_array(
        json_object(
            config_id=is_integer,
            liveops_id=is_integer,
            config_segment=json_string,
            config_type=json_string,
            liveops_segment=json_string,
        )
    ),
    "reward_center": json_array(after(as_number, every(whole_number, between(1)))),
    "click_on_screen": json_array(
        checks.first_matching_shape(
            {"tap_count": is_integer},
            {
                "target_path": json_string,
                "timestamp": json_number,
                "x": json_number,
                "y": json_number,
            },
            {"threshold": json_number},
        )
    ),
    "presented_offers_string": json_array(
        json_object(
            sku=after(as_string, full_match("[A-Za-z0-9._]+")),
            original_price=either(
                F.is_variant_null,
                json_number,
                after(as_string, after(parse_number, F.isnotnull)),
            ),
            currency=either(
                F.is_variant_null, after(as_string, one_of(OFFER_CURRENCIES))
            ),
            type=after(as_string, one_of(("Paid", "Free"))),
        )
    ),
}

COMMA = f"{PADDING_PATTERN},{PADDING_PATTERN}"
STICKER = checks.labelled(
    full_match("slot_[0-9]+"),
    full_match(f"0*[1-9][0-9]*{COMMA}[0-9]+{COMMA}(?:regular{COMMA})?(?:True|False)"),
)
RARITY_WEIGHT = checks.labelled(
    full_match("(?s)(?=slot_).*(?:_rarity_|_missing_probability).*"),
    after(parse_number, between(0, 1)),
)

PACKED_FIELDS: dict[str, Check] = {
    "stickers_state": after(trimmed, checks.progress_fraction),
    "received_stickers_list": json_array(after(as_string, STICKER)),
    "pack_rarities_weights": json_array(after(as_string, RARITY_WEIGHT)),
}

# Rules that override learned rules during release validation, and tickets for known failures.
EXPLICIT_RULES = RANGES | VALUE_SETS | FORMATS | JSON_PAYLOADS | PACKED_FIELDS
KNOWN_TICKETS = {"mp_os": "QA-101", "chapter": "QA-102"}
