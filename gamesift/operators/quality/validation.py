"""Learn validation rules from a baseline app version and validate a new version against them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import first_matching_label, is_true
from gamesift.functions.numbers import null_to_zero, ratio, total
from gamesift.functions.text import empty_to_null
from gamesift.operators.frames import join_null_safe, union_all
from gamesift.operators.quality import profiles
from gamesift.operators.quality.audits import COUNT_COLUMNS
from gamesift.operators.quality.checks import Check
from gamesift.operators.quality.digests import DIGEST_KEY, ValueDigests
from gamesift.sources.scratch import materialize


def learn_rules(baseline: ValueDigests) -> DataFrame:
    """Infer one rule per column: the first applicable of 'value_set', 'timestamp', 'pattern', 'range' and 'length'."""
    number = F.col("number")
    distinct_count = F.col("distinct_count")
    rule_kind = F.col("rule_kind")
    has_one_class = (F.count("text_class") == F.count("occurrences")) & (
        F.min("text_class") == F.max("text_class")
    )
    stats_df = baseline.with_columns(
        text_class=empty_to_null(F.substring_index("patterns", ",", 1))
    ).per_column(
        epoch_format=profiles.epoch_format(),
        only_class=F.when(has_one_class, F.min("text_class")),
        is_number=F.count(number) > 0,
        least=F.min(F.coalesce(number, "length")),
        most=F.max(F.coalesce(number, "length")),
    )
    is_low_cardinality = (
        distinct_count * 100 <= F.col("row_count") * profiles.FIXED_SET_PERCENT
    )
    rule_conditions = {
        "value_set": (distinct_count < profiles.FIXED_SET_VALUES) | is_low_cardinality,
        "timestamp": F.col("epoch_format").isNotNull(),
        "pattern": F.col("only_class").isNotNull(),
        "range": F.col("is_number"),
    }

    def build_bound(epoch_seconds: int, stat_col: str) -> Column:
        epoch_bound = (
            F.when(F.col("epoch_format") == "unix_ms", 1000.0).otherwise(1.0)
            * epoch_seconds
        )
        return F.when(rule_kind == "timestamp", epoch_bound).when(
            rule_kind.isin("range", "length"), F.col(stat_col)
        )

    return stats_df.withColumn(
        "rule_kind", first_matching_label(rule_conditions, "length")
    ).select(
        "column_name",
        "rule_kind",
        "distinct_count",
        build_bound(profiles.EPOCH_RANGE[0], "least").alias("lower_bound"),
        build_bound(profiles.EPOCH_RANGE[1], "most").alias("upper_bound"),
        F.when(rule_kind == "pattern", F.col("only_class")).alias("text_pattern"),
    )


def learned_value_sets(baseline: ValueDigests, rules_df: DataFrame) -> DataFrame:
    """Return the allowed values of every 'value_set' rule.

    The values stay in a DataFrame because a set can be as large as 1% of the row count.
    """
    value_set_rules_df = rules_df.where(F.col("rule_kind") == "value_set")
    return baseline.join_columns(value_set_rules_df, "left_semi").select(*DIGEST_KEY)


def apply_explicit_overrides(
    rules_df: DataFrame, explicit_checks: Mapping[str, Check]
) -> DataFrame:
    """Override the learned rule of each column that has an explicit check."""
    is_explicit = F.col("column_name").isin(list(explicit_checks))
    learned_cols = ("lower_bound", "upper_bound", "text_pattern")
    return rules_df.withColumns(
        {
            "rule_kind": F.when(is_explicit, "explicit").otherwise(F.col("rule_kind")),
            **{column: F.when(~is_explicit, F.col(column)) for column in learned_cols},
        }
    )


def validate(
    candidate: ValueDigests,
    rules_df: DataFrame,
    value_sets_df: DataFrame,
    explicit_checks: Mapping[str, Check],
    known_tickets: Mapping[str, str],
    max_examples: int = 5,
) -> DataFrame:
    """Report valid and invalid row counts and the smallest invalid values for each candidate column.

    The candidate digests must have been computed with `explicit_checks`. Columns that did not exist when the rules
    were learned are excluded.
    """
    rules_df = apply_explicit_overrides(rules_df, explicit_checks).drop(
        "distinct_count"
    )
    allowed_df = value_sets_df.withColumn("is_in_set", F.lit(True))
    joined_df = join_null_safe(
        candidate.join_columns(rules_df), allowed_df, DIGEST_KEY, "left"
    )
    invalid_df = joined_df.where(~is_true(_satisfies_rule())).select(
        *DIGEST_KEY, "occurrences"
    )
    invalid_df = materialize(invalid_df, "invalid-values")

    invalid_count = null_to_zero("invalid")
    row_count = F.col("row_count")
    tickets = (
        F.when(F.col("column_name") == column, ticket)
        for column, ticket in known_tickets.items()
    )
    return (
        candidate.per_column()
        .join(rules_df, "column_name")
        .join(
            invalid_df.groupBy("column_name").agg(
                F.sum("occurrences").alias("invalid")
            ),
            "column_name",
            "left",
        )
        .join(
            candidate.smallest(invalid_df, max_examples, "shown"), "column_name", "left"
        )
        .select(
            "column_name",
            "rule_kind",
            row_count.alias("tested"),
            "null_count",
            (row_count - invalid_count).alias("valid_count"),
            invalid_count.alias("invalid_count"),
            ratio(row_count - invalid_count, row_count).alias("valid_ratio"),
            F.coalesce("shown", F.array()).alias("invalid_examples"),
            F.coalesce(*tickets, F.lit(None).cast("string")).alias("known_ticket"),
        )
    )


def summarize_failures(report_df: DataFrame) -> DataFrame:
    """Return the failing columns of a `validate` report, plus a totals row flagged `is_total`."""
    failures_df = report_df.where(F.col("invalid_count") > 0)
    sums = [total(column).alias(column) for column in COUNT_COLUMNS]
    totals_df = failures_df.agg(
        *sums, ratio(F.sum("valid_count"), F.sum("tested")).alias("valid_ratio")
    )
    return union_all([failures_df, totals_df]).withColumn(
        "is_total", F.col("column_name").isNull()
    )


def _satisfies_rule() -> Column:
    rule_kind = F.col("rule_kind")
    length_or_value = F.when(rule_kind == "length", F.col("length")).otherwise(
        F.col("number")
    )
    return (
        F.when(rule_kind == "explicit", F.col("passes"))
        .when(rule_kind == "value_set", F.col("is_in_set"))
        .when(rule_kind == "pattern", F.find_in_set("text_pattern", "patterns") > 0)
        .otherwise(length_or_value.between(F.col("lower_bound"), F.col("upper_bound")))
    )
