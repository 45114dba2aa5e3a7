"""Audit entire tables against data quality checks in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import exact_column, is_true, build_struct
from gamesift.functions.numbers import number_text
from gamesift.functions.text import null_to_unknown
from gamesift.operators.quality.checks import Check

COUNT_COLUMNS = ("tested", "null_count", "valid_count", "invalid_count")


def audit_columns(
    df: DataFrame, rules: Mapping[str, Mapping[str, Check]], *group_by: str
) -> DataFrame:
    """Compute `COUNT_COLUMNS` per group, `column_name` and `rule_name`. Nulls are counted and treated as valid."""

    def build_result(column: str, rule_name: str, check: Check) -> Column:
        value = exact_column(column)
        row_count = F.count("*")
        invalid_count = F.count(
            F.when(value.isNotNull() & ~is_true(check(value)), True)
        )
        counts = (
            row_count,
            row_count - F.count(value),
            row_count - invalid_count,
            invalid_count,
        )
        return build_struct(
            column_name=column, rule_name=rule_name, **dict(zip(COUNT_COLUMNS, counts))
        )

    results = [
        build_result(column, name, check)
        for column in rules
        for name, check in rules[column].items()
    ]
    grouped_results = df.groupBy(*group_by).agg(F.array(*results).alias("outcomes"))
    return grouped_results.select(*group_by, F.inline("outcomes"))


def audit_by_version(events: DataFrame, rules: Mapping[str, Check]) -> DataFrame:
    """Audit each column against its check, grouped by `app_version`."""
    results = audit_columns(
        events,
        {column: {column: check} for column, check in rules.items()},
        "version_float",
    )
    version = null_to_unknown(number_text(F.col("version_float")))
    return results.select("column_name", version.alias("app_version"), *COUNT_COLUMNS)
