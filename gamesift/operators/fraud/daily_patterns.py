"""Fraud patterns based on aggregates per player and day.

Each pattern is declared as a two-stage aggregation, so any number of them can share one scan of the event log.
Events are pre-aggregated by player and day before the first shuffle, which prevents skew from device farms.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import any_of, alias_columns, build_struct
from gamesift.functions.numbers import (
    round_half_away_from_zero,
    null_to_zero,
    ratio,
    to_integer,
)
from gamesift.operators import events as log
from gamesift.operators.events import event_millis, is_event
from gamesift.operators.filters import STUDIO_COUNTRIES, is_country_not_in
from gamesift.operators.fraud.policy import DEFAULT_POLICY, FraudPolicy

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class DailyPattern:
    """A fraud pattern defined by aggregate expressions.

    `reads` selects the required events. The scan is shared, so `per_day` must not assume other events are filtered out.
    `evidence` and `flagged` aggregate a player's daily rows and may also use `event_date` and `install_date`.
    """

    name: str
    reads: Column
    per_day: Mapping[str, Column]
    evidence: Mapping[str, Column]
    flagged: Column


PatternFactory = Callable[[FraudPolicy], DailyPattern]


def evaluate_patterns(
    events: DataFrame,
    population: DataFrame,
    factories: Sequence[PatternFactory],
    policy: FraudPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return players who match any pattern, with one evidence struct per pattern (null if unmatched)."""
    patterns = [factory(policy) for factory in factories]
    daily_aggregates = {
        name: expr for pattern in patterns for name, expr in pattern.per_day.items()
    }
    evidence_structs = {
        pattern.name: F.when(pattern.flagged, build_struct(**pattern.evidence))
        for pattern in patterns
    }
    return (
        events.where(F.col("event_date") >= policy.period_start)
        .where(any_of(pattern.reads for pattern in patterns))
        .groupBy("distinct_id", "event_date")
        .agg(*alias_columns(daily_aggregates))
        .join(population.select("distinct_id", "install_date"), "distinct_id")
        .groupBy("distinct_id")
        .agg(*alias_columns(evidence_structs))
        .dropna(how="all", subset=list(evidence_structs))
    )


def evaluate_pattern(
    events: DataFrame,
    population: DataFrame,
    factory: PatternFactory,
    policy: FraudPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return players who match a single pattern, with its evidence flattened into columns."""
    matches = evaluate_patterns(events, population, [factory], policy).toDF(
        "distinct_id", "evidence"
    )
    return matches.select("distinct_id", "evidence.*")


def filter_events_by_hint(
    events: DataFrame, matches: DataFrame, hint_column: str
) -> DataFrame:
    """Filter events to the player-days listed in `hint_column` of `matches`.

    Including the date in the join key reduces skew from high-volume players.
    """
    player_days = matches.select(
        "distinct_id", F.explode(F.col(hint_column)["days"]).alias("event_date")
    )
    return events.join(player_days, ["distinct_id", "event_date"], "left_semi")


def fast_progression(policy: FraudPolicy) -> DailyPattern:
    """Flag players who reached a late chapter by midnight at the end of their install day, without paying that day."""
    is_late_chapter = is_event(log.NEW_CHAPTER) & (
        F.col("chapter") >= policy.fast_chapter
    )
    late_chapter = F.when(is_late_chapter, F.col("chapter"))
    install_day_start_ms = F.unix_date("install_date").cast("bigint") * DAY_MS
    days_since_install = F.datediff("event_date", "install_date")
    chapter_by_cutoff = F.when(days_since_install <= 0, F.col("late_chapter")).when(
        days_since_install == 1, F.col("midnight_chapter")
    )
    elapsed_ms = F.min(F.col("late_chapter_ms") - install_day_start_ms)
    paying_days = F.count_if(
        (F.col("first_purchase_ms") - install_day_start_ms).between(0, DAY_MS)
    )
    return DailyPattern(
        name="fast_progression",
        reads=is_late_chapter | is_event(log.PURCHASE),
        per_day={
            "late_chapter": F.max(late_chapter),
            "midnight_chapter": F.max(
                F.when(event_millis() % DAY_MS == 0, late_chapter)
            ),
            "late_chapter_ms": F.min(F.when(is_late_chapter, event_millis())),
            "first_purchase_ms": F.min(F.when(is_event(log.PURCHASE), event_millis())),
        },
        evidence={
            "max_chapter": to_integer(F.max(chapter_by_cutoff)),
            f"hours_to_chapter_{policy.fast_chapter}": (elapsed_ms / HOUR_MS).cast(
                "bigint"
            ),
        },
        flagged=(elapsed_ms <= DAY_MS) & (paying_days == 0),
    )


def excessive_harvests(policy: FraudPolicy) -> DailyPattern:
    """Flag players who, on several days, collected more harvests than the timer and that day's new chapters allow."""
    is_timed_harvest = is_event(log.HARVEST) & ~F.col("is_turbo_tip_jar").eqNullSafe(1)
    is_suspicious = F.col("harvest_excess") > policy.max_daily_harvest_excess
    return DailyPattern(
        name="excessive_harvests",
        reads=is_event(log.HARVEST, log.NEW_CHAPTER),
        per_day={
            "harvest_excess": F.count_if(is_timed_harvest)
            - F.count_if(is_event(log.NEW_CHAPTER))
        },
        evidence={
            "suspicious_days": F.count_if(is_suspicious),
            "max_harvest_date": F.max(F.when(is_suspicious, F.col("event_date"))),
            "max_excess": F.max("harvest_excess"),
        },
        flagged=F.count_if(is_suspicious) > policy.max_harvest_days,
    )


def rapid_chapters(policy: FraudPolicy) -> DailyPattern:
    """Flag players who finished many chapters in one day while spending few credits per chapter."""
    chapter_count = F.col("new_chapters")
    credits_per_chapter = ratio(F.col("generation_spend"), chapter_count)
    is_low_spend = credits_per_chapter <= policy.cheap_chapter_credits
    is_suspicious = (chapter_count > policy.max_daily_chapters) & is_low_spend
    return DailyPattern(
        name="rapid_chapter_progression",
        reads=is_event(log.NEW_CHAPTER, log.GENERATION),
        per_day={
            "new_chapters": F.count_if(is_event(log.NEW_CHAPTER)),
            "generation_spend": F.sum(
                F.when(is_event(log.GENERATION), -F.col("delta_credits"))
            ),
        },
        evidence={
            "suspicious_days": F.count_if(is_suspicious),
            "max_chapters_per_day": F.max(F.when(is_suspicious, chapter_count)),
            "min_credits_per_chapter": F.min(
                F.when(is_suspicious, credits_per_chapter)
            ),
        },
        flagged=F.count_if(is_suspicious) > 0,
    )


def privacy_abandonment(policy: FraudPolicy) -> DailyPattern:
    """Flag players who saw the privacy screen but never agreed, typical of installs made only for an offer-wall reward."""
    is_impression = is_event(log.PRIVACY_SHOWN) & is_country_not_in(STUDIO_COUNTRIES)
    is_agreement = is_event(log.PRIVACY_AGREED) & is_country_not_in(STUDIO_COUNTRIES)
    return DailyPattern(
        name="privacy_abandonment",
        reads=is_event(log.PRIVACY_SHOWN, log.PRIVACY_AGREED),
        per_day={
            "privacy_screens": F.count_if(is_impression),
            "privacy_agreements": F.count_if(is_agreement),
            "privacy_screen_ms": F.min(F.when(is_impression, event_millis())),
        },
        evidence={
            "impressions": F.sum("privacy_screens"),
            "first_impression_time": F.timestamp_millis(F.min("privacy_screen_ms")),
        },
        flagged=(F.sum("privacy_screens") > 0) & (F.sum("privacy_agreements") == 0),
    )


def penny_purchases(policy: FraudPolicy) -> DailyPattern:
    """Flag players with a purchase of 0.01 currency units, which is not a valid price for any product."""
    is_penny = is_event(log.PURCHASE) & (F.col("price_original") == log.PENNY_PRICE)
    purchase_count = F.sum("pennies")
    return DailyPattern(
        name="suspicious_purchase",
        reads=is_penny,
        per_day={
            "pennies": F.count_if(is_penny),
            "penny_ms": F.max(F.when(is_penny, event_millis())),
        },
        evidence={
            "penny_purchases": purchase_count,
            "last_penny_time": F.timestamp_millis(F.max("penny_ms")),
            "is_repeated": purchase_count > 1,
        },
        flagged=purchase_count > 0,
    )


def high_balance(policy: FraudPolicy) -> DailyPattern:
    """Flag players who held more credits or metapoints than can be earned."""
    is_high = (rounded_credit_balance() > policy.max_credits) | (
        rounded_metapoint_balance() > policy.max_metapoints
    )
    return _build_balance_violation_pattern(
        "high_balance",
        is_high,
        F.greatest(rounded_credit_balance(), rounded_metapoint_balance()),
        F.max,
    )


def negative_balance(policy: FraudPolicy) -> DailyPattern:
    """Flag players with a negative balance, which an unmodified client never reports."""
    lower_balance = F.least(rounded_credit_balance(), rounded_metapoint_balance())
    return _build_balance_violation_pattern(
        "negative_balance", lower_balance < 0, lower_balance, F.min
    )


def balance_swing(policy: FraudPolicy) -> DailyPattern:
    """Collect the `days` of players whose balance range is wide enough to contain a jump.

    This is a pre-filter hint, not a fraud flag.
    """
    credit_range = F.max("most_credits") - F.min("least_credits")
    metapoint_range = F.max("most_metapoints") - F.min("least_metapoints")
    return DailyPattern(
        name="balance_swing",
        reads=has_balance(),
        per_day={
            "most_credits": F.max(rounded_credit_balance()),
            "least_credits": F.min(
                F.when(has_balance(), null_to_zero(rounded_credit_balance()))
            ),
            "most_metapoints": F.max(rounded_metapoint_balance()),
            "least_metapoints": F.min(
                F.when(has_balance(), null_to_zero(rounded_metapoint_balance()))
            ),
        },
        evidence={"days": F.collect_list("event_date")},
        flagged=(credit_range > policy.max_credit_rise)
        | (metapoint_range > policy.max_metapoint_rise),
    )


def tutorial_peak(policy: FraudPolicy) -> DailyPattern:
    """Collect the `days` on which a tutorial credit balance exceeds the opening or closing threshold.

    This is a pre-filter hint, not a fraud flag.
    """
    threshold = min(
        policy.max_tutorial_opening_credits, policy.max_tutorial_closing_credits
    )
    exceeds_threshold = (F.col("credit_balance") > threshold) & in_tutorial(policy)
    return DailyPattern(
        name="tutorial_peak",
        reads=exceeds_threshold,
        per_day={"tutorial_peaks": F.count_if(exceeds_threshold)},
        evidence={
            "days": F.collect_list(
                F.when(F.col("tutorial_peaks") > 0, F.col("event_date"))
            )
        },
        flagged=F.sum("tutorial_peaks") > 0,
    )


def in_tutorial(policy: FraudPolicy) -> Column:
    """Return whether the rounded chapter number is within the tutorial."""
    return (F.col("chapter") >= 0.5) & (
        F.col("chapter") < policy.last_tutorial_chapter + 0.5
    )


def rounded_credit_balance() -> Column:
    return round_half_away_from_zero(F.col("credit_balance"))


def rounded_metapoint_balance() -> Column:
    return round_half_away_from_zero(F.col("metapoint_balance"))


def has_balance() -> Column:
    return F.col("credit_balance").isNotNull() | F.col("metapoint_balance").isNotNull()


def _build_balance_violation_pattern(
    name: str,
    is_violation: Column,
    balance: Column,
    agg_func: Callable[[Column | str], Column],
) -> DailyPattern:
    return DailyPattern(
        name=name,
        reads=is_violation,
        per_day={
            f"{name}_events": F.count_if(is_violation),
            f"{name}_ms": F.min(F.when(is_violation, event_millis())),
            f"{name}_extreme": agg_func(F.when(is_violation, balance)),
        },
        evidence={
            "violations": F.sum(f"{name}_events"),
            "first_time": F.timestamp_millis(F.min(f"{name}_ms")),
            "extreme_balance": agg_func(f"{name}_extreme").try_cast("bigint"),
        },
        flagged=F.sum(f"{name}_events") > 0,
    )
