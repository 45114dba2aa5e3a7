"""Test the persisted vector index against exact search."""

from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamesift.operators.frames import create_literal_df
from gamesift.operators.retrieval.index import (
    CELL_OVERFLOW_FACTOR,
    IndexSettings,
    VectorIndex,
)
from gamesift.operators.retrieval.search import exact_search
from gamesift.plans.expected import load_expected_sql
from gamesift.plans.retrieval.queries import vector_index_run
from tests.builders import collect_tuples, values
from tests.compare import collect_dicts, run_sql
from tests.scans import changed_partitions, files_by_partition

SCHEMA = "entry_id long, index_space string, embedding array<float>, kind int"
ENTRIES_PER_CELL = 25


def make_clustered_vectors(
    seed: int, count: int, size: int = 16, topics: int = 60
) -> np.ndarray:
    """Generate vectors with varying norms, clustered around topic centroids that do not depend on the seed."""
    centroids = np.random.default_rng(0).normal(size=(topics, size))
    rng = np.random.default_rng(seed)
    noisy_vectors = centroids[rng.integers(topics, size=count)] + 0.3 * rng.normal(
        size=(count, size)
    )
    return noisy_vectors * rng.lognormal(sigma=0.2, size=(count, 1))


@pytest.fixture
def entries(spark):
    def create_entries_df(vectors: dict[int, np.ndarray], *extra_rows: tuple):
        rows = [
            (id_, "main" if id_ % 100 else "small", vector.tolist(), id_ % 7)
            for id_, vector in vectors.items()
        ]
        return create_literal_df(spark, [*rows, *extra_rows], SCHEMA)

    return create_entries_df


@pytest.fixture
def questions(entries):
    return lambda vectors: entries(dict(enumerate(vectors))).withColumnRenamed(
        "entry_id", "question_id"
    )


@pytest.fixture
def index(spark, tmp_path) -> VectorIndex:
    return VectorIndex(spark, tmp_path / "index")


def assert_recall(index: VectorIndex, queries_df, entries, **options) -> None:
    approx_scores, exact_scores = (
        {
            (query_id, entry_id): score
            for query_id, entry_id, _, score in collect_tuples(matches_df)
        }
        for matches_df in (
            index.search(queries_df, **options),
            exact_search(queries_df, entries, metric=index.settings.metric, **options),
        )
    )
    assert (
        len(approx_scores) <= len(exact_scores)
        and sum(approx_scores.get(pair) == exact_scores[pair] for pair in exact_scores)
        >= 0.95 * len(exact_scores)
        > 0
    )


def test_search_has_high_recall_and_single_query_probes_few_cells(
    index, entries, questions
):
    invalid_rows = [
        (-1, None, [1.0] * 16, 0),
        (-2, "main", None, 0),
        (-3, "main", [0.0] * 16, 0),
        (-4, "main", [1.0], 0),
    ]
    vectors = dict(enumerate(make_clustered_vectors(1, 3000)))
    queries_df = questions(make_clustered_vectors(2, 101))
    assert (
        index.build(
            entries(vectors, *invalid_rows),
            IndexSettings(16, cell_entries=ENTRIES_PER_CELL),
        )["added"]
        == 3000
    )
    assert_recall(index, queries_df, entries(vectors), min_score=0.7)
    assert_recall(index, queries_df, entries(vectors), where=F.col("kind") == 3)

    with patch.object(index, "entries", wraps=index.entries) as entries_spy:
        assert (
            index.search(queries_df.where("question_id = 1"), min_score=0.7).count()
            == 8
        )
    assert (
        index.entries(
            [
                partition
                for call in entries_spy.call_args_list
                for partition in call.args[0]
            ]
        ).count()
        < 300
    )


def test_sync_writes_only_changed_cells_recovers_from_failure_and_splits_oversized_cells(
    index, entries, questions, stop_writing
):
    vectors = dict(enumerate(make_clustered_vectors(1, 600)))
    index.build(entries(vectors), IndexSettings(16, cell_entries=ENTRIES_PER_CELL))
    files_before = files_by_partition(index.table)
    vectors |= {1001: vectors.pop(1), 2: -vectors[2]}
    with stop_writing("index"):
        index.sync(entries(vectors))
    assert index.sync(entries(vectors)) == {"added": 1, "updated": 1, "deleted": 1}
    assert index.sync(entries(vectors)) == {"added": 0, "updated": 0, "deleted": 0}
    assert (
        len(changed_partitions(index.table, files_before)) <= 3 < len(files_before) / 5
    )

    new_topic_vectors = make_clustered_vectors(3, 320, topics=3) + 4
    vectors |= dict(enumerate(new_topic_vectors[20:], 2000))
    index.sync(entries(vectors))
    assert values(index.entries(), "entry_id") == sorted(vectors)
    assert (
        max(Counter(values(index.entries(), "cell")).values())
        <= CELL_OVERFLOW_FACTOR * ENTRIES_PER_CELL
    )
    assert_recall(
        index,
        questions([*new_topic_vectors[:20], *make_clustered_vectors(4, 20)]),
        entries(vectors),
    )


@pytest.mark.parametrize(("metric", "size"), [("dot", 40), ("euclidean", 3)])
def test_recall_across_metrics_and_dimensions_with_duplicates_and_new_high_norm_vector(
    index, entries, questions, metric, size
):
    vectors = make_clustered_vectors(1, 450, size)
    vectors[::3] = vectors[0]
    index.build(
        entries(dict(enumerate(vectors))), IndexSettings(size, metric, ENTRIES_PER_CELL)
    )
    updated_df = entries(dict(enumerate([*vectors, 30 * vectors[1]])))
    assert index.sync(updated_df)["added"] == 1
    assert_recall(
        index, questions(make_clustered_vectors(2, 40, size)), updated_df, k=5
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_catalog_index_returns_valid_candidates_with_high_recall(request, spark, data):
    data_dir = request.getfixturevalue(data)
    results, candidates = (
        {tuple(row.values())[:3]: row for row in rows}
        for rows in (
            collect_dicts(vector_index_run(spark, data_dir)),
            run_sql(load_expected_sql("true_index_matches"), data_dir),
        )
    )
    assert all(
        row["score"] == pytest.approx(candidates[key]["score"], abs=1e-12)
        for key, row in results.items()
    )
    true_matches = [key for key, row in candidates.items() if row["match_rank"] <= 8]
    expected_counts, hit_counts = (
        Counter(key[0] for key in keys)
        for keys in (true_matches, results.keys() & true_matches)
    )
    assert 0 < len(results) <= len(true_matches) and all(
        hit_counts[name] >= 0.9 * count for name, count in expected_counts.items()
    )
