"""Combine fraud pattern results into one row per suspect."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.functions.logic import first_matching_label, alias_columns
from gamesift.functions.text import null_to_unknown
from gamesift.operators.filters import exclude_users
from gamesift.operators.frames import union_all
from gamesift.operators.fraud import balance_patterns, daily_patterns, purchase_patterns
from gamesift.operators.fraud.daily_patterns import filter_events_by_hint
from gamesift.operators.fraud.policy import DEFAULT_POLICY, FLAGS, PATTERNS, FraudPolicy
from gamesift.parallel import run_concurrently
from gamesift.sources.scratch import materialize

PLAYER_COLUMNS = (
    "distinct_id",
    "device_id",
    "idfa",
    "gaid",
    "mediasource",
    "source_network",
    "first_country",
    "first_platform",
    "install_date",
)
SCORE_COLUMNS = (*PLAYER_COLUMNS, *FLAGS, "total_fraud_flags", "is_offerwall_cheater")

DAILY_PATTERNS = (
    daily_patterns.fast_progression,
    daily_patterns.excessive_harvests,
    daily_patterns.rapid_chapters,
    daily_patterns.privacy_abandonment,
    daily_patterns.penny_purchases,
    daily_patterns.high_balance,
    daily_patterns.negative_balance,
    daily_patterns.balance_swing,
    daily_patterns.tutorial_peak,
)


def select_scoring_population(
    players: DataFrame, exclusions: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the players to check for fraud, with the identifiers used by ad partners."""
    media_source = F.coalesce("first_mediasource", "last_mediasource")
    network_conditions = {
        network: media_source == raw_name
        for raw_name, network in policy.network_names.items()
    }
    return (
        exclude_users(players, exclusions)
        .withColumns(
            {
                id_column: F.coalesce(f"last_{id_column}", f"first_{id_column}")
                for id_column in ("device_id", "idfa", "gaid")
            }
        )
        .withColumns(
            {
                "mediasource": media_source,
                "source_network": first_matching_label(
                    network_conditions, null_to_unknown(media_source)
                ),
            }
        )
        .select(*PLAYER_COLUMNS)
    )


def gather_evidence(
    events: DataFrame,
    population: DataFrame,
    store_orders: DataFrame,
    policy: FraudPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return `FLAGS`, their total and `<pattern>_<field>` evidence for each user who matches any pattern or hint.

    The event log is scanned four times rather than once per pattern: once for daily patterns, once for purchases,
    and twice for the few players selected by the balance hints. The full log is never shuffled.
    """
    branches = {
        "play": lambda: _detect_gameplay_patterns(events, population, policy),
        "purchases": lambda: _detect_purchase_patterns(
            events, population, store_orders, policy
        ),
    }
    matches = union_all(run_concurrently(events.sparkSession, branches).values())
    matches = matches.withColumn(
        "penny_purchase_flag", F.col("suspicious_purchase_is_repeated").cast("int")
    )
    flag_exprs = {flag: F.expr(f"coalesce(max({flag}), 0)") for flag in FLAGS}
    evidence_exprs = (
        F.expr(f"max({column}) AS {column}")
        for column in matches.columns[1:]
        if column not in FLAGS
    )
    return matches.groupBy("distinct_id").agg(
        *alias_columns(flag_exprs),
        sum(flag_exprs.values()).alias("total_fraud_flags"),
        *evidence_exprs,
    )


def score_suspects(
    evidence: DataFrame, population: DataFrame, policy: FraudPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return suspects with `SCORE_COLUMNS` followed by all evidence columns.

    Privacy screen abandonment alone does not count as offer-wall cheating.
    """
    supporting_flag_count = sum(
        F.col(f"{pattern}_flag") for pattern in policy.supporting_patterns
    )
    score = F.col("total_fraud_flags")
    return (
        population.join(evidence, "distinct_id")
        .where(score > supporting_flag_count)
        .withColumn("is_offerwall_cheater", score > F.col("privacy_abandonment_flag"))
        .select(
            *SCORE_COLUMNS,
            *(column for column in evidence.columns if column not in SCORE_COLUMNS),
        )
    )


def total_flag_count() -> Column:
    """Return the number of automated fraud flags that are set."""
    return F.expr(" + ".join(FLAGS))


def _detect_gameplay_patterns(
    events: DataFrame, population: DataFrame, policy: FraudPolicy
) -> DataFrame:
    daily_matches = materialize(
        daily_patterns.evaluate_patterns(events, population, DAILY_PATTERNS, policy),
        "daily",
    )
    balance_swing_events = filter_events_by_hint(events, daily_matches, "balance_swing")
    tutorial_peak_events = filter_events_by_hint(events, daily_matches, "tutorial_peak")
    patterns = {
        "large_jump": lambda: balance_patterns.detect_balance_jumps(
            balance_swing_events, policy
        ),
        "high_tutorial_balance": lambda: balance_patterns.high_tutorial_balance(
            tutorial_peak_events, policy
        ),
    }
    return union_all(
        [
            _flatten_daily_evidence(daily_matches),
            _run_patterns(events.sparkSession, patterns),
        ]
    )


def _detect_purchase_patterns(
    events: DataFrame,
    population: DataFrame,
    store_orders: DataFrame,
    policy: FraudPolicy,
) -> DataFrame:
    purchases = materialize(
        purchase_patterns.filter_purchase_events(events), "purchases"
    )
    patterns = {
        "rapid_purchases": lambda: purchase_patterns.rapid_purchases(purchases, policy),
        "purchase_flow_anomaly": lambda: purchase_patterns.detect_purchase_flow_anomalies(
            purchases, policy
        ),
        "refund_abuse": lambda: purchase_patterns.refund_abuse(
            purchases, store_orders, policy
        ),
        "multiple_chapter1_purchases": lambda: purchase_patterns.detect_first_chapter_purchases(
            purchases, population, policy
        ),
        "duplicate_transaction": lambda: purchase_patterns.detect_duplicate_transactions(
            purchases, policy
        ),
    }
    return _run_patterns(events.sparkSession, patterns)


def _run_patterns(
    spark: SparkSession, patterns: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run the patterns concurrently and union the results, with a flag and prefixed evidence columns for each."""

    def run_pattern(pattern: str) -> DataFrame:
        matches = materialize(patterns[pattern](), pattern)
        evidence_exprs = (
            f"{column} AS {pattern}_{column}"
            for column in matches.columns
            if column != "distinct_id"
        )
        return matches.selectExpr(
            "distinct_id", f"1 AS {pattern}_flag", *evidence_exprs
        )

    return union_all(
        run_concurrently(
            spark, {pattern: partial(run_pattern, pattern) for pattern in patterns}
        ).values()
    )


def _flatten_daily_evidence(daily_matches: DataFrame) -> DataFrame:
    pattern_fields = [field for field in daily_matches.schema if field.name in PATTERNS]
    flag_exprs = (
        f"int({pattern.name} IS NOT NULL) AS {pattern.name}_flag"
        for pattern in pattern_fields
    )
    evidence_exprs = (
        f"{p.name}.{field} AS {p.name}_{field}"
        for p in pattern_fields
        for field in p.dataType.names
    )
    return daily_matches.selectExpr("distinct_id", *flag_exprs, *evidence_exprs)
