"""Count values without shuffling long strings such as JSON payloads.

Long strings are validated map-side and then replaced with a prefix and a hash digest. This makes the counts for a
trusted app version small enough to store as a baseline for all later releases. Only the few strings shown in a report
are fetched in full, with a second scan of their columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamesift.functions.logic import any_of, exact_column, is_true, alias_columns
from gamesift.functions.text import fits, trimmed
from gamesift.operators.frames import broadcast_if_small, count_rows_by_value
from gamesift.operators.quality.checks import Check
from gamesift.operators.quality.profiles import TEXT_PATTERNS
from gamesift.operators.quality.values import (
    VALUE_KEY,
    ValueCounts,
    count_values,
    unpivot_non_null,
    is_numeric,
    column_name_at_position,
    value_text,
)
from gamesift.operators.ranking import collect_smallest_values
from gamesift.sources.scratch import materialize

PREFIX_LENGTH = 40
DIGEST_KEY = (*VALUE_KEY, "digest")
# Default values that clients send for unused parameters.
PLACEHOLDERS = ("", "0", "0.0", "0.00")
MAX_BROADCAST_DIGESTS = 1_000_000


@dataclass(frozen=True)
class ValueDigests(ValueCounts):
    """`ValueCounts` in which strings longer than `PREFIX_LENGTH` are truncated to that length and given a `digest`.

    Each value also has its `length`, the `patterns` it matches, an `is_real` flag (not a placeholder) and a `passes`
    flag (satisfies its column's check). `source` is the DataFrame the counts were computed from.
    """

    source: DataFrame

    def smallest(
        self, selected_values: DataFrame, k: int, output_column: str
    ) -> DataFrame:
        """Return the k smallest selected values per column as a sorted array of untruncated strings."""
        prefixes = selected_values.select(
            "column_name", value_text().alias("shown"), "digest"
        )
        smallest_prefixes = collect_smallest_values(
            prefixes.drop("digest").distinct(),
            ["column_name"],
            F.col("shown"),
            k,
            "first",
        )
        candidates = prefixes.join(F.broadcast(smallest_prefixes), "column_name").where(
            F.array_contains("first", prefixes.shown)
        )
        candidates = materialize(candidates.drop("first"), "contenders")
        full_values = candidates.where(F.isnull("digest")).select(
            "column_name", "shown"
        )
        truncated = candidates.dropna(subset="digest").select("column_name", "digest")
        if columns := list(count_rows_by_value(truncated, "column_name")):
            full_values = full_values.union(
                self._whole_texts(
                    broadcast_if_small(truncated, MAX_BROADCAST_DIGESTS), columns, k
                )
            )
        return collect_smallest_values(
            full_values, ["column_name"], F.col("shown"), k, output_column
        )

    def _whole_texts(
        self, digests: DataFrame, columns: Sequence[str], k: int
    ) -> DataFrame:
        """Fetch the k smallest distinct strings matching `digests` per column and partition. Duplicates share a rank."""
        value = F.col("cell")
        unpivoted = unpivot_non_null(
            self.source, [exact_column(name).cast("string") for name in columns]
        )
        long_values = unpivoted.where(_is_long(value)).select(
            column_name_at_position(columns), _digest(value).alias("digest"), value
        )
        matched = long_values.join(
            digests, ["column_name", "digest"], "left_semi"
        ).withColumn("task", F.spark_partition_id())
        rank = F.dense_rank().over(
            Window.partitionBy("column_name", "task").orderBy(value)
        )
        return (
            matched.withColumn("rank", rank)
            .where(F.col("rank") <= k)
            .select("column_name", value)
            .distinct()
        )


def digest_values(
    rows: DataFrame, columns: Sequence[str], checks: Mapping[str, Check] | None = None
) -> ValueDigests:
    """Count the values in each column and apply its check. The result is materialized eagerly."""
    column_checks = {
        name: check for name, check in (checks or {}).items() if name in columns
    }
    number_checks = {
        name: check
        for name, check in column_checks.items()
        if is_numeric(rows.schema[name])
    }
    text_checks = {
        name: check
        for name, check in column_checks.items()
        if name not in number_checks
    }
    counts = count_values(rows, columns, partial(_truncated_text_columns, text_checks))

    # Validate numbers and short strings after aggregation, once per distinct value.
    number = F.col("number")
    text_features = {
        name: F.coalesce(name, expr)
        for name, expr in _text_features(F.col("text"), text_checks).items()
    }
    number_features = {
        "is_real": is_real_number(number),
        "passes": _passes_check(number, number_checks),
    }
    features = {
        name: F.when(number.isNull(), expr).otherwise(number_features.get(name))
        for name, expr in text_features.items()
    }
    return (
        ValueDigests(counts.frame, counts.fields, rows)
        .with_columns(**features)
        .materialized()
    )


def is_real_number(number: Column) -> Column:
    return number != 0


def is_real_text(text: Column) -> Column:
    return ~trimmed(text.cast("string")).isin(*PLACEHOLDERS)


def _truncated_text_columns(checks: Mapping[str, Check], text: Column) -> list[Column]:
    long_text_features = {"digest": _digest(text), **_text_features(text, checks)}
    prefix = F.left(text, F.lit(PREFIX_LENGTH)).alias("text")
    return [
        prefix,
        *alias_columns(
            {
                name: F.when(_is_long(text), expr)
                for name, expr in long_text_features.items()
            }
        ),
    ]


def _text_features(text: Column, checks: Mapping[str, Check]) -> dict[str, Column]:
    return {
        "length": F.length(text),
        "patterns": F.concat_ws(
            ",",
            *(
                F.when(fits(text, pattern), name)
                for name, pattern in TEXT_PATTERNS.items()
            ),
        ),
        "is_real": is_real_text(text),
        "passes": _passes_check(text, checks),
    }


def _passes_check(value: Column, checks: Mapping[str, Check]) -> Column:
    return is_true(
        any_of(
            (F.col("column_name") == name) & check(value)
            for name, check in checks.items()
        )
    )


def _is_long(text: Column) -> Column:
    return F.length(text) > PREFIX_LENGTH


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))
