"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamesift.functions.logic import all_of

MAX_BROADCAST_ROWS = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated only once per row.

    With a plain `withColumn`, Catalyst inlines the expression into every downstream filter on the column.
    A generator acts as an optimization barrier, and exploding a single-element array preserves the row count.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if the lookup table has at most `max_rows` rows. Triggers a count action.

    Intended for joins on heavily skewed keys, such as event names, where a shuffle should be the last resort.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small config DataFrame via Arrow, so the planner knows its size and no Python worker is needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def count_rows_by_value(df: DataFrame, column: Column | str) -> dict:
    """Collect row counts per value of a low-cardinality column, for use in job reports."""
    return dict(sorted(df.groupBy(column).count().collect()))
