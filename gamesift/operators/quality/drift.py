"""Detect column and value drift between two app versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import exact_column
from gamesift.functions.numbers import total
from gamesift.operators.frames import union_all
from gamesift.operators.quality.digests import (
    DIGEST_KEY,
    ValueDigests,
    is_real_number,
    is_real_text,
)
from gamesift.operators.quality.values import is_numeric
from gamesift.sources.scratch import materialize

MAX_EXAMPLE_VALUES = 3


def unseen_values(
    baseline: DataFrame,
    new_digests: ValueDigests,
    ignored_columns: Sequence[str] = (),
    max_examples: int = 20,
) -> DataFrame:
    """Return columns with values absent from the baseline, with distinct counts and the smallest unseen values."""
    value_counts = _align_value_counts(baseline, new_digests).where(
        ~F.col("column_name").isin(list(ignored_columns))
    )
    presence_flags = (
        F.bool_or(F.isnotnull(name)).alias(name) for name in ("old_rows", "new_rows")
    )
    comparison = materialize(
        value_counts.groupBy(*DIGEST_KEY).agg(*presence_flags), "value-comparison"
    )
    is_unseen = ~F.col("old_rows")
    distinct_counts = comparison.groupBy("column_name").agg(
        F.count_if(is_unseen).alias("unseen_count"),
        F.count_if("old_rows").alias("old_distinct"),
        F.count_if("new_rows").alias("new_distinct"),
    )
    return distinct_counts.join(
        new_digests.smallest(
            comparison.where(is_unseen), max_examples, "unseen_values"
        ),
        "column_name",
    )


def get_non_placeholder_examples(digests: ValueDigests) -> DataFrame:
    """Return each column's smallest non-placeholder values, to report if a later version stops populating it."""
    return digests.smallest(
        digests.values.where("is_real"), MAX_EXAMPLE_VALUES, "examples"
    )


def detect_column_drift(
    baseline: DataFrame, old_examples: DataFrame, new_digests: ValueDigests
) -> DataFrame:
    """Return columns that have non-placeholder values (not zeros or blanks) in only one of the two versions.

    A change is `confirmed` if the other version sends no values at all, including placeholders.
    """
    old_count, new_count = (
        total(F.when(F.col("is_real"), F.col(name)))
        for name in ("old_rows", "new_rows")
    )
    drift_aggs = (
        F.when(old_count == 0, "appeared")
        .when(new_count == 0, "vanished")
        .alias("change"),
        (old_count + new_count).alias("real_rows"),
        (F.least(total("old_rows"), total("new_rows")) == 0).alias("confirmed"),
    )
    changes = (
        _align_value_counts(baseline, new_digests)
        .groupBy("column_name")
        .agg(*drift_aggs)
        .dropna(subset="change")
    )
    changes = materialize(changes, "column-changes")
    new_examples = new_digests.smallest(
        new_digests.join_columns(changes, "left_semi").where("is_real"),
        MAX_EXAMPLE_VALUES,
        "examples",
    )
    changes_with_examples = changes.join(
        new_examples.unionByName(old_examples), "column_name"
    )
    return changes_with_examples.select(
        "column_name", "change", "real_rows", "examples", "confirmed"
    )


def find_drifted_columns(
    df: DataFrame, columns: Sequence[str], is_old: Column, is_new: Column
) -> list[str]:
    """Return the columns that `detect_column_drift` would report, without shuffling any values."""

    def has_drifted(column: str) -> Column:
        is_populated = (
            is_real_number if is_numeric(df.schema[column]) else is_real_text
        )(exact_column(column))
        return (F.count_if(is_old & is_populated) == 0) != (
            F.count_if(is_new & is_populated) == 0
        )

    drift_flags = df.where(is_old | is_new).agg(*map(has_drifted, columns)).first()
    return [column for column, drifted in zip(columns, drift_flags) if drifted]


def _align_value_counts(baseline: DataFrame, new_digests: ValueDigests) -> DataFrame:
    """Union both versions' value counts, as `old_rows` and `new_rows`, for the columns in `new_digests`."""
    old_values = baseline.where(
        F.col("column_name").isin([field.name for field in new_digests.fields])
    )
    counts_by_version = {"old_rows": old_values, "new_rows": new_digests.values}
    return union_all(
        counts.withColumnRenamed("occurrences", name)
        for name, counts in counts_by_version.items()
    )
