"""Approximate nearest neighbor search by inner product, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. A sample of the queries is answered
by brute force, and the number of leaves visited per query, best first, is increased until that sample reaches the
target recall. Adjacent leaves share a shard (the `shelf` column), and queries are streamed against the shards they
visit, so the indexed vectors are never replicated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import Ragged, changes, concat_ranges
from gamesift.llm.kmeans_tree import Node, build_tree
from gamesift.llm.tasks import (
    Batches,
    Columns,
    bounded_sample,
    map_batches,
    map_partitions,
    cogroup_streamed,
    workspace,
)
from gamesift.operators.frames import create_literal_df
from gamesift.operators.ranking import top_k_per_group
from gamesift.sources.scratch import materialize

VECTORS_PER_MATMUL = 1024
ROUTING_BATCH_SIZE = 64
# Matmul rounding varies with an element's position, by less than this fraction of the product of the vector norms.
ROUNDING_TOLERANCE = 1e-12

_VECTOR_SCHEMA = "vec_id long, embedding array<double>"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"


@dataclass(frozen=True)
class SearchSettings:
    """Index and search parameters.

    The tree is fitted on `sample_values` // dimension vectors, with about `leaf_size` of them per leaf.
    """

    target_recall: float = 0.95
    calibration_queries: int = 400
    sample_values: int = 1 << 21
    branching: int = 32
    leaf_size: int = 32
    shelf_size: int = 8192
    queries_per_block: int = 512
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """`neighbors` has `query_id`, `rank`, `vec_id` and `score`. `recall` is measured on the calibration queries."""

    neighbors: DataFrame
    leaves: int
    visited_leaves: int
    recall: float


def nearest_neighbors(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find the approximate top k other rows by inner product for each row matching `is_query`, a `vec_id` predicate.

    Scores are exact, in double precision, and ties are broken by the smaller id. Each query gets k neighbors if that
    many exist. Rows are dropped if `vec_id` is null, or if `embedding` is null, empty, all zeros or contains a null or
    non-finite value. Duplicate ids keep their lexicographically smallest vector. Shorter vectors are zero-padded, so
    each costs as much as the longest. Other columns are not read, and empty input yields no neighbors.
    """
    spark = vectors.sparkSession
    with workspace(spark, "neighbors") as scratch:
        valid_vectors = scratch.keep(_clean_vectors(vectors), "vectors")
        n_vectors, n_queries, width = valid_vectors.agg(
            F.count("*"), F.count_if(is_query), F.max(F.size("embedding"))
        ).first()
        if n_vectors < 2 or not n_queries:
            return SearchResult(
                _rank_neighbors(create_literal_df(spark, [], _CANDIDATE_SCHEMA), k),
                0,
                0,
                1.0,
            )
        sample = bounded_sample(
            valid_vectors, ["vec_id"], max(settings.sample_values // width, 1)
        ).toArrow()
        tree, n_leaves = build_tree(
            _to_embedding_matrix(sample, width),
            settings.branching,
            settings.leaf_size,
            settings.seed,
        )
        indexed_vectors = scratch.keep(
            map_batches(
                valid_vectors,
                partial(_assign_leaves, tree, width),
                f"{_VECTOR_SCHEMA}, leaf int",
            ),
            "filed",
        )
        leaf_sizes = np.zeros(n_leaves, np.int64)
        for leaf, size in indexed_vectors.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        index = _Index(
            tree,
            width,
            leaf_sizes,
            *_assign_leaf_shards(leaf_sizes, settings.shelf_size),
        )

        query_sample = bounded_sample(
            valid_vectors.where(is_query), ["vec_id"], settings.calibration_queries
        ).toArrow()
        visits, recall = _calibrate(
            index, indexed_vectors, query_sample, k, settings.target_recall
        )
        candidates = _search_shards(
            index,
            indexed_vectors,
            valid_vectors.where(is_query),
            visits,
            k,
            settings.queries_per_block,
        )
        return SearchResult(
            materialize(_rank_neighbors(candidates, k), "neighbors"),
            n_leaves,
            visits,
            recall,
        )


@dataclass(frozen=True)
class _Index:
    """The k-means tree with each leaf's vector count, first shard and shard count."""

    tree: Node
    width: int
    sizes: np.ndarray
    first_shelves: np.ndarray
    shelf_counts: np.ndarray

    def visited(self, query: np.ndarray, visits: int, k: int) -> np.ndarray:
        """Return the query's best `visits` leaves, adding more until they hold k vectors besides the query itself."""
        leaves, n_vectors = [], 0
        for leaf in self.tree.best_bins_first(query):
            leaves.append(leaf)
            n_vectors += self.sizes[leaf]
            if len(leaves) >= visits and n_vectors > k:
                break
        return np.sort(leaves)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    vectors = Ragged.of_lists(rows["embedding"])
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _assign_leaves(tree: Node, width: int, batch: pa.RecordBatch) -> Columns:
    return {
        "vec_id": batch["vec_id"],
        "embedding": batch["embedding"],
        "leaf": tree.leaves_of(_to_embedding_matrix(batch, width)),
    }


def _assign_leaf_shards(
    leaf_sizes: np.ndarray, shard_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count. Small leaves share a shard; large leaves span several."""
    return (np.cumsum(leaf_sizes) - leaf_sizes) // shard_size, np.maximum(
        leaf_sizes // shard_size, 1
    )


def _calibrate(
    index: _Index,
    indexed_vectors: DataFrame,
    query_sample: pa.Table,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the fewest leaf visits that reach the target recall on the query sample, and the recall achieved."""
    query_ids = np.asarray(query_sample["vec_id"])
    queries = _to_embedding_matrix(query_sample, index.width)

    def brute_force_search(batch: pa.RecordBatch) -> Columns:
        return _score_top_k(
            query_ids,
            queries,
            batch,
            [(np.arange(len(query_ids)), np.arange(len(batch)))],
            k,
        )

    ground_truth = top_k_per_group(
        map_batches(indexed_vectors, brute_force_search, _CANDIDATE_SCHEMA),
        ["query_id"],
        _neighbor_sort_order(),
        k,
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    hits_per_visit = np.zeros(len(index.sizes))
    for query_id, query in zip(query_ids.tolist(), queries):
        leaf_ranks = np.argsort(list(index.tree.best_bins_first(query)))
        np.add.at(hits_per_visit, leaf_ranks[true_leaves[query_id]], 1)
    recalls = np.cumsum(hits_per_visit) / hits_per_visit.sum()
    last_visit = int(np.searchsorted(recalls, min(target_recall, 1.0)))
    return last_visit + 1, float(recalls[last_visit])


def _search_shards(
    index: _Index,
    indexed_vectors: DataFrame,
    queries: DataFrame,
    visits: int,
    k: int,
    block_size: int,
) -> DataFrame:
    """Return each query's top k candidates from every shard it visits."""
    routed_queries = map_partitions(
        queries,
        partial(_route_queries, index, visits, k),
        f"{_VECTOR_SCHEMA}, shelf long, leaves array<int>",
    )
    # Safe to broadcast: the layout has one row per leaf, and the sample size bounds the number of leaves.
    layout_rows = zip(
        range(len(index.sizes)),
        index.first_shelves.tolist(),
        index.shelf_counts.tolist(),
    )
    layout = F.broadcast(
        create_literal_df(
            indexed_vectors.sparkSession,
            layout_rows,
            "leaf int, first long, shelves long",
        )
    )
    shard_id = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("shelves"))
    sharded_vectors = indexed_vectors.join(layout, "leaf").select(
        *indexed_vectors.columns, shard_id.alias("shelf")
    )
    width = index.width

    def score_shard(shard: pa.RecordBatch, batches: Batches) -> Iterator[Columns]:
        shard = shard.sort_by("leaf")
        for query_block in (
            batch.slice(start, block_size)
            for batch in batches
            for start in range(0, len(batch), block_size)
        ):
            leaf_groups = _group_by_leaf(
                Ragged.of_lists(query_block["leaves"]), np.asarray(shard["leaf"])
            )
            yield _score_top_k(
                np.asarray(query_block["vec_id"]),
                _to_embedding_matrix(query_block, width),
                shard,
                leaf_groups,
                k,
            )

    return cogroup_streamed(
        sharded_vectors, routed_queries, ["shelf"], score_shard, _CANDIDATE_SCHEMA
    )


def _route_queries(
    index: _Index, visits: int, k: int, batches: Batches
) -> Iterator[Columns]:
    """Emit one row per query and shard, listing the leaves to search in that shard."""
    batch_size = ROUTING_BATCH_SIZE
    for queries in (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        query_leaves = [
            index.visited(query, visits, k)
            for query in _to_embedding_matrix(queries, index.width)
        ]
        leaves = Ragged.of_lengths(
            np.concatenate(query_leaves), list(map(len, query_leaves))
        )
        shard_counts = index.shelf_counts[leaves.values]
        query_idx = np.repeat(leaves.owners(), shard_counts)
        shard_ids = concat_ranges(index.first_shelves[leaves.values], shard_counts)
        group_starts = np.flatnonzero(changes(query_idx, shard_ids))
        yield {
            "vec_id": queries["vec_id"].take(query_idx[group_starts]),
            "embedding": queries["embedding"].take(query_idx[group_starts]),
            "shelf": shard_ids[group_starts],
            "leaves": Ragged(
                np.repeat(leaves.values, shard_counts),
                np.append(group_starts, len(shard_ids)),
            ).to_lists(),
        }


def _group_by_leaf(
    query_leaves: Ragged, shard_leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and shard row indices for each visited leaf. `shard_leaves` must be sorted."""
    order = np.argsort(query_leaves.values)
    leaves, counts = np.unique(query_leaves.values, return_counts=True)
    for leaf, query_idx in zip(
        leaves, Ragged.of_lengths(query_leaves.owners()[order], counts)
    ):
        yield query_idx, np.arange(*np.searchsorted(shard_leaves, [leaf, leaf + 1]))


def _score_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> Columns:
    """Return each query's top k among the candidate rows it is paired with in `groups`.

    Matrix multiplication produces a shortlist, which is rescored term by term so equal vectors tie exactly in any task.
    """
    vec_ids = np.asarray(candidates["vec_id"])
    vectors = _to_embedding_matrix(candidates, queries.shape[1])
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    top_scores = np.full((len(queries), k), np.finfo(float).min / 2)
    shortlist = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for group_queries, group_rows in groups:
        for start in range(0, len(group_rows), VECTORS_PER_MATMUL):
            rows = group_rows[start : start + VECTORS_PER_MATMUL]
            scores = queries[group_queries] @ vectors[rows].T
            scores[query_ids[group_queries, None] == vec_ids[rows]] = -np.inf
            top_scores[group_queries] = np.partition(
                np.hstack([top_scores[group_queries], scores]), -k
            )[:, -k:]
            hit_idx = np.nonzero(
                scores
                >= (top_scores[group_queries, 0] - tolerance[group_queries])[:, None]
            )
            shortlist.append(
                (group_queries[hit_idx[0]], rows[hit_idx[1]], scores[hit_idx])
            )
    query_idx, row_idx, approx_scores = map(np.concatenate, zip(*shortlist))
    meets_cutoff = approx_scores >= (top_scores[:, 0] - tolerance)[query_idx]
    query_idx, row_idx = query_idx[meets_cutoff], row_idx[meets_cutoff]
    exact_scores = sum(
        left[query_idx] * right[row_idx] for left, right in zip(queries.T, vectors.T)
    )
    order = np.lexsort((vec_ids[row_idx], -exact_scores, query_idx))
    top = order[concat_ranges(0, np.bincount(query_idx)) < k]
    leaves = np.asarray(candidates["leaf"])
    return {
        "query_id": query_ids[query_idx[top]],
        "vec_id": vec_ids[row_idx[top]],
        "score": exact_scores[top],
        "leaf": leaves[row_idx[top]],
    }


def _neighbor_sort_order() -> list[Column]:
    return [F.desc("score"), F.asc("vec_id")]


def _rank_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["query_id"], _neighbor_sort_order(), k).select(
        "query_id", "rank", "vec_id", "score"
    )
