"""Exact nearest-neighbor search for batches of questions.

Questions have a `question_id` and entries an `entry_id`; both have an `embedding`. Results have one row per
match, with `match_rank` and `score`. A higher score is better, so 'euclidean' scores are negated distances.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamesift.operators.frames import broadcast_if_small, union_all
from gamesift.operators.ranking import top_k_per_group
from gamesift.operators.retrieval import kernels
from gamesift.sources.scratch import materialize

METRICS = ("cosine", "dot", "euclidean")
TILE_ROWS = 8192
VALUES_PER_TILE = 1 << 21


def is_valid_embedding(size: int) -> Column:
    """Check that `embedding` has exactly `size` values, contains no nulls and is not all zeros."""
    is_complete = (F.array_size("embedding") == size) & F.get(
        F.sort_array("embedding"), 0
    ).isNotNull()
    return is_complete & (
        (F.array_min("embedding") != 0) | (F.array_max("embedding") != 0)
    )


def vector_norm() -> Column:
    return F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )


def rows_per_tile(size: int) -> int:
    """Return the row limit for each side of a tile, given vectors of dimension `size`."""
    return min(VALUES_PER_TILE // size + 1, TILE_ROWS)


def exact_search(
    questions: DataFrame,
    entries: DataFrame,
    k: int = 8,
    min_score: float = -math.inf,
    metric: str = "cosine",
    namespace: str | None = "index_space",
    where: Column | None = None,
    tile_rows: int = TILE_ROWS,
    rounded: bool = False,
    packed: bool = False,
) -> DataFrame:
    """Return each question's top k entries in its namespace that satisfy `where`, breaking ties by lowest id.

    If `namespace` is None, all entries are candidates for all questions. With `rounded`, scores are rounded to six
    decimal places before ranking. With `packed`, vectors are read once and shuffled in sparse form, which gives the
    same scores and is more efficient for high-dimensional sparse vectors such as word counts.

    Each namespace's questions and entries are hashed into blocks of about `tile_rows`, and each pair of blocks forms
    a tile scored by one matrix multiplication. This distributes a large namespace across many tasks without
    broadcasting vectors, and each tile emits at most k rows per question instead of its full cross product.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {METRICS}")
    if k < 1:
        raise ValueError("k must be at least 1")
    dfs_by_side = {
        "question": questions,
        "entry": entries if where is None else entries.where(where),
    }
    if packed:
        dfs_by_side = {
            side: _materialize_packed_vectors(df, f"{side}_id", namespace)
            for side, df in dfs_by_side.items()
        }
    dfs_by_side = _with_block_counts(dfs_by_side, namespace, tile_rows)

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        block_id = F.pmod(F.xxhash64(f"{side}_id"), f"{side}_blocks")
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        )
        return (
            dfs_by_side[side]
            .select("space", block_id, other_block_ids, f"{side}_id", "embedding")
            .toDF(
                "space",
                f"{side}_block",
                f"{other_side}_block",
                f"{side}_id",
                "embedding",
            )
            .groupBy("space", "question_block", "entry_block")
        )

    schema = StructType(
        [questions.schema["question_id"], entries.schema["entry_id"]]
    ).add("score", "double")
    empty_result = to_arrow_schema(schema.toNullable()).empty_table()

    def search_tile(question_block: pa.Table, entry_block: pa.Table) -> pa.Table:
        if len(question_block) == 0 or len(entry_block) == 0:
            return empty_result
        if packed:
            question_block = kernels.unpack_vectors(question_block)
            entry_block = kernels.unpack_vectors(entry_block)
        return kernels.top_k_in_tile(
            question_block, entry_block, k, metric, min_score, rounded
        )

    tile_matches = (
        group_by_tile("question", "entry")
        .cogroup(group_by_tile("entry", "question"))
        .applyInArrow(search_tile, schema)
    )
    top_matches = top_k_per_group(
        tile_matches, ["question_id"], [F.desc("score"), "entry_id"], k, "match_rank"
    )
    return top_matches.select("question_id", "entry_id", "match_rank", "score")


def _materialize_packed_vectors(
    df: DataFrame, id_column: str, namespace: str | None
) -> DataFrame:
    pack_udf = F.arrow_udf(
        kernels.pack_vectors, "struct<filled: array<tinyint>, values: array<double>>"
    )
    keys = [id_column] if namespace is None else [id_column, namespace]
    return materialize(
        df.select(*keys, pack_udf("embedding").alias("embedding")), "packed-vectors"
    )


def _with_block_counts(
    dfs_by_side: dict[str, DataFrame], namespace: str | None, tile_rows: int
) -> dict[str, DataFrame]:
    """Add the namespace column `space` and each side's block count for that namespace to both DataFrames."""
    if namespace is None:
        block_counts = {
            f"{side}_blocks": F.lit(df.count() // tile_rows + 1).cast("bigint")
            for side, df in dfs_by_side.items()
        }
        return {
            side: df.withColumns({"space": F.lit(0), **block_counts})
            for side, df in dfs_by_side.items()
        }
    block_counts = (
        union_all(
            df.select(namespace, F.lit(1).alias(side))
            for side, df in dfs_by_side.items()
        )
        .groupBy(namespace)
        .agg(
            *(
                F.ceil(F.sum(side) / tile_rows).alias(f"{side}_blocks")
                for side in dfs_by_side
            )
        )
        .dropna()
    )
    block_counts = broadcast_if_small(materialize(block_counts, "blocks"))
    return {
        side: df.join(block_counts, namespace).withColumn("space", F.col(namespace))
        for side, df in dfs_by_side.items()
    }
