"""Column profiling: summary statistics and format inference."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import exact_column, first_matching_label
from gamesift.functions.numbers import total
from gamesift.functions.text import fits
from gamesift.operators.frames import union_all
from gamesift.operators.medians import compute_weighted_medians
from gamesift.operators.quality.values import (
    ValueCounts,
    unpivot_non_null,
    is_numeric,
    column_name_at_position,
    value_text,
)

FIXED_SET_VALUES = 20
FIXED_SET_PERCENT = 1

# Epoch seconds from 2020 to 2030, and the threshold above which a timestamp column is treated as milliseconds.
EPOCH_RANGE = (1_577_836_800, 1_893_456_000)
MAX_INFERRED_EPOCH_SECONDS = 2e10

# Order matters: a string is classified by the first pattern it fully matches.
ID_FORMATS = {
    "numeric": "[0-9]++",
    "alphanumeric": "[A-Za-z0-9]++",
    "uuid_like": "[0-9A-Fa-f-]++",
    "base64_like": "[A-Za-z0-9+/=]++",
}
ID_FORMAT_MIN_PERCENT = 90
TEXT_PATTERNS = {
    "digits": "[0-9]++",
    "letters": "[A-Za-z]++",
    "alphanumeric": "[A-Za-z0-9]++",
    "hyphenated": "[A-Za-z0-9]++(?:-[A-Za-z0-9]++)++",
    "dotted": r"[A-Za-z0-9]++(?:\.[A-Za-z0-9]++)++",
}


def compute_exact_profile(counts: ValueCounts) -> DataFrame:
    """Compute null counts, distinct counts, lengths and numeric statistics per column. Scans `counts` several times."""
    number = F.col("number")
    weight = F.col("occurrences")
    numeric_df = counts.values.dropna(subset="number")
    medians_df = compute_weighted_medians(
        numeric_df.select("column_name", number, weight).toDF("key", "value", "weight")
    )
    basic_stats_df = counts.per_column(
        is_unique=F.count_if(weight > 1) == 0,
        min_length=F.min(F.when(number.isNull(), F.length("text"))),
        max_length=F.max(F.when(number.isNull(), F.length("text"))),
        min_value=F.min(number),
        max_value=F.max(number),
        is_integer=F.bool_and(number == F.rint(number)),
    )
    distinct_count = F.col("distinct_count")
    is_fixed_set = (distinct_count < FIXED_SET_VALUES) | (
        distinct_count * 100 < F.col("row_count") * FIXED_SET_PERCENT
    )
    return (
        basic_stats_df.join(_compute_mean_and_stddev(counts), "column_name", "left")
        .join(medians_df.toDF("column_name", "median_value"), "column_name", "left")
        .select(
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            "is_unique",
            "min_length",
            "max_length",
            "min_value",
            "max_value",
            "mean_value",
            "median_value",
            "stddev_value",
            "is_integer",
            is_fixed_set.alias("is_fixed_set"),
        )
    )


def fixed_set_values(counts: ValueCounts, profile_df: DataFrame) -> DataFrame:
    """Return the value counts of the low-cardinality columns flagged `is_fixed_set` in the profile."""
    fixed_set_df = counts.join_columns(profile_df.where("is_fixed_set"), "left_semi")
    return fixed_set_df.select(
        "column_name", value_text().alias("value"), "occurrences"
    )


def compute_approx_profile(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Compute exact null counts and approximate distinct counts and medians per group and column.

    Only sketches are shuffled. Distinct counts have about 2% relative error, and medians at most 0.1% rank error.
    """
    numeric_cols = [column for column in columns if is_numeric(df.schema[column])]
    # Hash the values so that columns of different types fit in one array.
    hashes = [
        F.when(value.isNotNull(), F.xxhash64(value))
        for value in map(exact_column, columns)
    ]
    counts_df = (
        unpivot_non_null(df, hashes, group_col)
        .groupBy(group_col, "position")
        .agg(
            F.count("*").alias("filled"),
            F.approx_count_distinct("cell", 0.02).alias("approx_distinct"),
        )
        .withColumn("column_name", column_name_at_position(columns))
    )
    medians_df = (
        unpivot_non_null(
            df,
            [*map(exact_column, numeric_cols), F.lit(None).cast("double")],
            group_col,
        )
        .groupBy(group_col, "position")
        .agg(F.percentile_approx("cell", 0.5, 1000).alias("approx_median"))
        .withColumn("column_name", column_name_at_position(numeric_cols))
    )
    column_names = F.explode(F.lit(list(columns)))
    row_counts_df = (
        df.groupBy(group_col)
        .agg(F.count("*").alias("row_count"))
        .withColumn("column_name", column_names)
    )
    return (
        union_all([row_counts_df, counts_df, medians_df])
        .groupBy(group_col, "column_name")
        .agg(
            total("row_count").alias("row_count"),
            (total("row_count") - total("filled")).alias("null_count"),
            total("approx_distinct").alias("approx_distinct"),
            F.max("approx_median").alias("approx_median"),
        )
    )


def infer_formats(counts: ValueCounts) -> DataFrame:
    """Infer each column's `time_format`, its dominant `id_shape`, and its `text_pattern` if only one occurs."""
    weight = F.col("occurrences")
    classified = counts.with_columns(
        shape=_classify_text(ID_FORMATS), pattern=text_class()
    )
    is_dominant = {
        shape: F.sum(F.when(F.col("shape") == shape, weight)) * 100
        > F.sum(weight) * ID_FORMAT_MIN_PERCENT
        for shape in ID_FORMATS
    }
    has_iso_date = F.bool_or(F.col("text").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    formats_df = classified.per_column(
        time_format=F.coalesce(epoch_format(), F.when(has_iso_date, "iso")),
        id_shape=first_matching_label(is_dominant),
        text_pattern=F.when(F.min("pattern") == F.max("pattern"), F.min("pattern")),
    )
    return formats_df.select("column_name", "time_format", "id_shape", "text_pattern")


def epoch_format() -> Column:
    """Return an aggregate that is 'unix_s' or 'unix_ms' if any number is a timestamp in `EPOCH_RANGE`, else null."""
    number, (start, end) = F.col("number"), EPOCH_RANGE
    has_timestamp = F.bool_or(
        number.between(start, end) | number.between(start * 1000, end * 1000)
    )
    return F.when(
        has_timestamp,
        F.when(F.max(number) > MAX_INFERRED_EPOCH_SECONDS, "unix_ms").otherwise(
            "unix_s"
        ),
    )


def text_class() -> Column:
    """Return the name of the first matching `TEXT_PATTERNS` entry, or null for numbers and unmatched strings."""
    return _classify_text(TEXT_PATTERNS)


def _compute_mean_and_stddev(counts: ValueCounts) -> DataFrame:
    """Compute the mean and sample standard deviation per column.

    Uses two passes, since a raw sum of squares would lose all precision on values as large as epoch timestamps.
    """
    number = F.col("number")
    weight = F.col("occurrences")
    numeric_df = counts.values.dropna(subset="number")
    initial_means_df = numeric_df.groupBy("column_name").agg(
        (F.sum(number * weight) / F.sum(weight)).alias("rough_mean")
    )
    deviation = number - F.col("rough_mean")
    return (
        counts.join_columns(initial_means_df)
        .groupBy("column_name")
        .agg(
            (F.max("rough_mean") + F.sum(weight * deviation) / F.sum(weight)).alias(
                "mean_value"
            ),
            F.sqrt(
                F.try_divide(F.sum(weight * deviation * deviation), F.sum(weight) - 1)
            ).alias("stddev_value"),
        )
    )


def _classify_text(patterns: Mapping[str, str]) -> Column:
    label = first_matching_label(
        {name: fits(F.col("text"), pattern) for name, pattern in patterns.items()}
    )
    return F.when(F.col("number").isNull(), label)
