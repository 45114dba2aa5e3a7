"""Top-k selection and deduplication by key.

For k up to 1,000, Spark applies a `row_number() <= k` filter both before and after the shuffle, so each task
shuffles at most k rows per group regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAP_SIDE_LIMIT = 1000
SALT_BUCKETS = 256


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first k rows of each group in the given order, with their 1-based rank in `rank_col`."""
    if k > MAP_SIDE_LIMIT:
        salted_df = df.withColumn("_salt", F.pmod(F.xxhash64("*"), F.lit(SALT_BUCKETS)))
        df = _rank_and_limit(salted_df, [*keys, "_salt"], order_by, k, rank_col).drop(
            "_salt", rank_col
        )
    return _rank_and_limit(df, keys, order_by, k, rank_col)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_k_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the `order_by` columns, treating nulls as oldest."""
    return first_per_key(df, keys, [F.desc(column) for column in order_by])


def collect_smallest_values(
    df: DataFrame, keys: Sequence[str], value: Column, k: int, output_col: str
) -> DataFrame:
    """Collect the k smallest values for each key into the ascending array `output_col`."""
    smallest_df = top_k_per_group(
        df.select(*keys, value.alias(output_col)), keys, [output_col], k
    )
    return smallest_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(output_col)).alias(output_col)
    )


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
