import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamesift.llm.kmeans_tree import build_tree
from gamesift.llm.neighbors import SearchSettings, nearest_neighbors
from gamesift.operators.frames import create_literal_df

SMALL_SEARCH_SETTINGS = SearchSettings(
    calibration_queries=60,
    sample_values=16_000,
    branching=6,
    leaf_size=12,
    shelf_size=200,
    queries_per_block=40,
)


def search(spark, rows, k: int):
    vectors_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)
    conflicting_columns_df = vectors_df.withColumns(
        {name: F.lit(name) for name in ("leaf", "score", "rank", "query_id")}
    )
    result = nearest_neighbors(
        conflicting_columns_df, F.col("vec_id") % 20 == 0, k, SMALL_SEARCH_SETTINGS
    )
    neighbors_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.neighbors.collect()):
        neighbors_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbors_by_query[query_id])
    return result, neighbors_by_query


def test_traversal_visits_every_leaf_once():
    sample = np.random.default_rng(0).normal(size=(500, 8))
    tree, num_leaves = build_tree(sample, branching=4, leaf_size=10, seed=0)
    assert (
        sorted(tree.best_bins_first(sample[0]))
        == np.unique(tree.leaves_of(sample)).tolist()
        == list(range(num_leaves))
    )


@pytest.mark.parametrize(
    "shape", ["clustered", "scattered", "uneven lengths", "a third equal"]
)
def test_recall_against_brute_force(spark, fine_grained, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16))
    if shape == "clustered":
        vectors += 4 * rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    elif shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
    elif shape == "a third equal":
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    result, neighbors_by_query = search(spark, enumerate(vectors.tolist()), k=10)

    recalls = []
    for query_id in range(0, 3000, 20):
        scores = sum(vectors[:, dim] * vectors[query_id, dim] for dim in range(16))
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:10]
        actual_ids = [vec_id for vec_id, _ in neighbors_by_query[query_id]]
        assert len(set(actual_ids)) == 10 and query_id not in actual_ids
        assert neighbors_by_query[query_id] == [
            (i, scores[i]) for i in sorted(actual_ids, key=lambda i: (-scores[i], i))
        ]
        recalls.append(len(set(actual_ids) & set(expected_ids)) / 10)
    assert (
        np.mean(recalls) >= 0.9 and result.recall >= SMALL_SEARCH_SETTINGS.target_recall
    )
    assert result.visited_leaves < result.leaves * (
        0.2 if shape == "clustered" else 0.6
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [1.0, 1.0]),
        (2, [3.0]),
        (1, [-1.0, 0.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [
        (None, [5.0, 5.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    assert search(spark, rows, k=20)[1] == {0: [(2, 3.0), (3, 3.0), (1, -1.0)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_neighbors_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, k=5)[1] == {}
