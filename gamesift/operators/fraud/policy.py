"""Thresholds and cutoff dates for fraud detection."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

PATTERNS = (
    "fast_progression",
    "excessive_harvests",
    "suspicious_purchase",
    "rapid_purchases",
    "purchase_flow_anomaly",
    "high_balance",
    "negative_balance",
    "large_jump",
    "privacy_abandonment",
    "rapid_chapter_progression",
    "refund_abuse",
    "high_tutorial_balance",
    "multiple_chapter1_purchases",
    "duplicate_transaction",
    "penny_purchase",
)
FLAGS = tuple(f"{pattern}_flag" for pattern in PATTERNS)

# Maps each media source to the offer-wall network name used in partner reports.
NETWORK_NAMES = {
    "coinquay": "CoinQuay",
    "taskfern": "TaskFern",
    "perk reef": "PerkReef",
}


@dataclass(frozen=True)
class PlatformPolicy:
    """Platform-specific fraud rules.

    Players who installed or paid on or after `cutoff` count as recent. `ignored` patterns do not confirm fraud.
    """

    platform: str
    cutoff: date
    ignored: tuple[str, ...] = ()


@dataclass(frozen=True)
class FraudPolicy:
    """Fraud detection settings. Each `max_` field is an inclusive upper bound; higher values are suspicious."""

    period_start: date = date(2025, 3, 1)
    transaction_ids_start: date = date(2025, 5, 15)
    refunds_start: date = date(2025, 6, 1)

    fast_chapter: int = 20
    max_daily_harvest_excess: int = 21
    max_harvest_days: int = 2
    max_daily_chapters: int = 5
    cheap_chapter_credits: float = 500

    max_credits: int = 245_000
    max_metapoints: int = 850_000
    max_credit_rise: int = 40_000
    max_metapoint_rise: int = 100_000
    last_tutorial_chapter: int = 3
    max_tutorial_opening_credits: float = 4_990
    max_tutorial_closing_credits: float = 4_950

    rapid_purchase_seconds: tuple[int, int] = (1, 7)
    max_first_chapter_purchases: int = 1
    min_orders_for_refund_check: int = 6
    max_refund_percent: float = 25

    # Patterns that add to the score but are not enough on their own to mark a player as a suspect or fraudster.
    supporting_patterns: tuple[str, ...] = ("rapid_chapter_progression",)
    # The only patterns that confirm fraud for recent players.
    conclusive_patterns: tuple[str, ...] = ("duplicate_transaction", "penny_purchase")
    platforms: tuple[PlatformPolicy, ...] = (
        PlatformPolicy("Apple", date(2025, 8, 13)),
        PlatformPolicy(
            "Android",
            date(2025, 4, 17),
            ("suspicious_purchase", "rapid_purchases", "purchase_flow_anomaly"),
        ),
    )
    network_names: Mapping[str, str] = field(default_factory=NETWORK_NAMES.copy)


DEFAULT_POLICY = FraudPolicy()
