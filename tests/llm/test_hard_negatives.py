import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from gamesift.llm.hard_negatives import MiningSettings, mine_hard_negatives
from gamesift.llm.length_buckets import Anchor, Bucket, LengthBucketIndex
from gamesift.operators.frames import create_literal_df
from tests.llm.corpus import to_multiset

CONFLICTING_COLUMNS = (
    "vector",
    "length",
    "is_anchor",
    "pool",
    "tag",
    "score",
    "rank",
    "a.b",
)


def embeddings(spark, rows: list[tuple], label_type: str = "int"):
    df = create_literal_df(
        spark, rows, f"vec_id long, embedding array<double>, label {label_type}"
    ).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def brute_force_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = {
        id_: (
            np.array([math.floor(256 * value) for value in vector], dtype=object),
            label,
        )
        for id_, vector, label in rows
        if None not in (id_, vector, label)
        and all(value is not None and abs(value) < 1e6 for value in vector)
    }
    triplets = []
    for anchor in (id_ for id_ in valid_rows if id_ % anchor_stride == 0):
        vector, label = valid_rows[anchor]
        candidates = (
            (id_, other)
            for id_, (other, _) in valid_rows.items()
            if id_ != anchor and len(other) == len(vector)
        )
        ranked = [
            (id_, -negated_score)
            for negated_score, id_ in sorted(
                (-sum(vector * other), id_) for id_, other in candidates
            )
        ]
        for positive, positive_score in [
            row for row in ranked if valid_rows[row[0]][1] == label
        ][:5]:
            hard_negatives = [
                row
                for row in ranked
                if valid_rows[row[0]][1] != label
                and 80 * positive_score <= 100 * row[1] <= 100 * positive_score
            ]
            triplets += [
                (anchor, positive, rank, id_, positive_score, score)
                for rank, (id_, score) in enumerate(hard_negatives[:5], 1)
            ]
    return triplets


@pytest.mark.parametrize("values_per_shelf", [1 << 21, 100])
def test_triplets_match_brute_force_with_skewed_norms_duplicates_and_edge_cases(
    spark, fine_grained, values_per_shelf
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 4)) * rng.lognormal(size=(600, 1))
    vectors[::3] = vectors[1]
    rows = [
        (id_ - 50, vector.tolist(), int(rng.integers(4)))
        for id_, vector in enumerate(vectors)
    ]
    invalid_vectors = [
        None,
        *([value, 9.0, 9.0, 9.0] for value in (None, math.nan, math.inf, 1e300)),
    ]
    rows += [(1000 + 10 * i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        rows[0],
        (None, [9.0] * 4, 0),
        (2000, [9.0] * 4, None),
        (2010, [0.0] * 4, 1),
        (2020, [1.0] * 4, 99),
    ]
    rows += [
        (3000 + dim * 10 + n, [0.5] * dim, n // 2)
        for dim in (0, 5000)
        for n in range(3)
    ]
    expected = brute_force_triplets(rows, 10)
    assert {2010, 3000, 53000} < {anchor for anchor, *_ in expected}
    mining_settings = MiningSettings(values_per_shelf=values_per_shelf)
    assert to_multiset(
        mine_hard_negatives(
            embeddings(spark, rows), F.col("vec_id") % 10 == 0, mining_settings
        )
    ) == to_multiset(expected)


def test_score_band_is_inclusive_and_empty_for_scores_below_zero(spark):
    same_label = [1, 10, -10]
    other_label = [11, 10, 8, 8, 7, -9, -10]
    rows = [
        (id_, [float(value)], "own" if id_ < 3 else "other")
        for id_, value in enumerate(same_label + other_label)
    ]
    triplets = mine_hard_negatives(
        embeddings(spark, rows, "string"), F.col("vec_id") == 0, MiningSettings(scale=1)
    )
    assert sorted(to_multiset(triplets)) == [
        (0, 1, 1, 4, 10, 10),
        (0, 1, 2, 5, 10, 8),
        (0, 1, 3, 6, 10, 8),
    ]


def test_empty_input_returns_no_triplets(spark):
    triplets = mine_hard_negatives(embeddings(spark, []), F.lit(True))
    assert [dtype for _, dtype in triplets.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert triplets.count() == 0


@settings(max_examples=200, deadline=None)
@given(
    arrays(np.int64, (21, 3), elements=st.integers(-4, 4)),
    st.integers(-30, 30),
    st.integers(0, 30),
)
def test_pruning_preserves_top_k_in_score_band(vectors, low, width):
    anchor, ids = vectors[0], np.arange(len(vectors))
    index = LengthBucketIndex(ids, ids % 4, vectors, bucket_rows=5)
    actual = index.best_in_bands(
        Anchor(anchor), 0, np.array([low]), np.array([low + width]), 3
    )
    in_band = [
        (0, id_, score)
        for id_, score in enumerate(vectors @ anchor)
        if id_ % 4 and low <= score <= low + width
    ]
    assert list(actual) == sorted(in_band, key=lambda row: (-row[2], row[1]))[:3]


def test_high_threshold_prunes_most_candidates_and_unreachable_threshold_prunes_all():
    directions = np.random.default_rng(1).normal(size=(2000, 6))
    vectors = (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    bucket = Bucket(vectors)
    anchor = Anchor(vectors[0])
    assert set(np.flatnonzero(vectors @ vectors[0] >= 900_000)) <= set(
        bucket.candidates(anchor, 900_000)
    )
    assert len(bucket.candidates(anchor, 900_000)) < 200
    assert len(bucket.candidates(anchor, 1_001_000)) == 0
