"""Test skew-handling operators against brute-force results. Slices are tiny, so most cases cross a slice boundary."""

import random
import statistics
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from gamesift.operators.frames import create_literal_df
from gamesift.operators.medians import compute_weighted_medians
from gamesift.operators.ranking import top_k_per_group
from gamesift.operators.sequences import (
    filter_by_neighbors,
    number_in_sequence,
    session_spans,
    with_balanced_slices,
)
from gamesift.operators.temporal import asof_join, filter_followed_within, nearest_join
from tests.builders import collect_tuples

SCHEMA = "key string, time_ms bigint, id int"
WIDTHS = pytest.mark.parametrize("width", [1, 7, 1000])


def ms(count: int) -> timedelta:
    return timedelta(milliseconds=count)


def generate_timeline(
    seed: int, keys: tuple = ("hot", "hot", "hot", "a", "b")
) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.choice(keys), rng.randint(-60, 140), id_) for id_ in range(150)]


def sequences(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


@pytest.fixture(scope="module")
def sides(spark):
    left = generate_timeline(1, ("hot", "hot", "a", "b", None))
    right = generate_timeline(2, ("hot", "hot", "a", "c", None))[:60]
    return (
        left,
        right,
        create_literal_df(spark, left, SCHEMA),
        create_literal_df(spark, right, SCHEMA),
    )


def find_same_key_rows(row: tuple, candidates: list[tuple]) -> list[tuple[int, int]]:
    """Return the time offset and ID of each candidate with the same non-null key as the row."""
    return [
        (time - row[1], id_)
        for key, time, id_ in candidates
        if key == row[0] and key is not None
    ]


def test_skewed_slice_is_split_by_its_own_quantiles(spark):
    burst_df = spark.range(90_000).selectExpr(
        "string(NULL) AS key", "int(sqrt(id)) AS time_ms"
    )
    df = burst_df.union(
        create_literal_df(
            spark, [("calm", 5), ("calm", 250)], "key string, time_ms int"
        )
    )
    slices = with_balanced_slices(df, ["key"], timedelta(minutes=10)).groupBy(
        "key", "_slice"
    )
    *burst_slices, unsplit_slice = collect_tuples(
        slices.agg(F.min("time_ms"), F.max("time_ms"), F.count("*"))
    )
    assert unsplit_slice == ("calm", 0, 5, 250, 2)
    assert len(burst_slices) == 5 and all(
        15_000 < count < 21_000 for *_, count in burst_slices
    )
    assert all(earlier[3] < later[2] for earlier, later in pairwise(burst_slices))


@pytest.mark.parametrize(
    ("width", "slice_rows"), [(1, 999), (7, 999), (1000, 999), (1000, 4)]
)
def test_neighbors_are_found_across_slices(spark, width, slice_rows):
    rows = generate_timeline(3) + generate_timeline(3)[:20]
    offsets = {"before": -1, "after": 1, "later": 3}
    condition = F.coalesce(F.col("later.id"), F.lit(0)) % 3 != 1
    filtered_df = filter_by_neighbors(
        create_literal_df(spark, rows, SCHEMA),
        ["key"],
        ["id"],
        ["id"],
        offsets,
        condition,
        ms(width),
        slice_rows,
    )
    neighbor_rows = []
    for sequence in sequences(rows):
        ids = dict(enumerate(row[2] for row in sequence))
        neighbor_rows += [
            tuple(ids.get(position + offset) for offset in (0, -1, 1, 3))
            for position in ids
        ]
    expected = [row for row in neighbor_rows if (row[3] or 0) % 3 != 1]
    assert sorted(
        collect_tuples(
            filtered_df.select("id", *(f"{name}.id" for name in offsets)).toDF(*"abcd")
        ),
        key=repr,
    ) == sorted(expected, key=repr)


@WIDTHS
def test_numbering_continues_across_slices(spark, width):
    rows = generate_timeline(4)
    numbered_df = number_in_sequence(
        create_literal_df(spark, rows, SCHEMA), ["key"], ["id"], "id", ms(width)
    )
    expected = [
        (row[2], position + 1, sequence[position - 1][2] if position else None)
        for sequence in sequences(rows)
        for position, row in enumerate(sequence)
    ]
    assert collect_tuples(numbered_df, "id", "position", "previous") == sorted(expected)


@pytest.mark.parametrize("gap", [1, 5, 12])
def test_sessions_split_only_when_gap_is_exceeded(spark, gap):
    rows = generate_timeline(5)
    df = create_literal_df(spark, rows, SCHEMA).withColumn("kind", F.col("id") % 3)
    spans_df = session_spans(df, ["key"], ms(gap), split_by=["kind"])
    expected = []
    for key, time, _ in sorted(rows):
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time)
        else:
            expected.append((key, time, time))
    assert (
        collect_tuples(
            spans_df.groupBy("key", "session")
            .agg(F.min("first_ms"), F.max("last_ms"))
            .drop("session")
        )
        == expected
    )


@pytest.mark.parametrize("limit", [0, 3, 25])
def test_filter_followed_within_has_inclusive_bounds(sides, limit):
    left, right, *dfs = sides
    expected = [
        (row[2],)
        for row in left
        if any(0 <= offset <= limit for offset, _ in find_same_key_rows(row, right))
    ]
    assert (
        collect_tuples(filter_followed_within(*dfs, ["key"], ms(limit)), "id")
        == expected
    )


@pytest.mark.parametrize(
    ("width", "lookback", "slice_rows"),
    [(1, None, 999), (7, None, 999), (1000, None, 999), (7, 4, 999), (90, None, 4)],
)
def test_asof_join_matches_latest_strictly_earlier_row(
    sides, width, lookback, slice_rows
):
    left, right, *dfs = sides
    joined_df = asof_join(
        *dfs, ["key"], ["id"], "match", lookback and ms(lookback), ms(width), slice_rows
    )
    candidates = (
        [
            pair
            for pair in find_same_key_rows(row, right)
            if -(lookback or 999) <= pair[0] < 0
        ]
        for row in left
    )
    expected = [
        (row[2], max(pairs)[1] if pairs else None)
        for row, pairs in zip(left, candidates)
    ]
    assert (
        collect_tuples(joined_df.select("id", F.col("match.id").alias("match")))
        == expected
    )


@pytest.mark.parametrize(
    ("width", "tolerance", "slice_rows"),
    [(1, 0, 999), (7, 3, 999), (7, 20, 999), (1000, 3, 999), (1000, 20, 3)],
)
def test_nearest_join_breaks_ties_by_time_and_id(sides, width, tolerance, slice_rows):
    left, right, *dfs = sides
    joined_df = nearest_join(
        *dfs, ["key"], ["id"], "match", ms(tolerance), ms(width), slice_rows
    )
    candidates = (
        [
            (abs(offset), offset, id_)
            for offset, id_ in find_same_key_rows(row, right)
            if abs(offset) <= tolerance
        ]
        for row in left
    )
    expected = [
        (row[2], min(pairs)[2] if pairs else None)
        for row, pairs in zip(left, candidates)
    ]
    assert (
        collect_tuples(joined_df.select("id", F.col("match.id").alias("match")))
        == expected
    )


def test_salted_top_k_is_exact_for_large_k(spark):
    df = spark.range(6000).withColumn("key", F.col("id") % 2)
    top_k_df = top_k_per_group(df, ["key"], [F.desc("id")], 1500)
    assert collect_tuples(top_k_df, "id", "rank") == [
        (id_, (5999 - id_) // 2 + 1) for id_ in range(3000, 6000)
    ]


@pytest.mark.parametrize("values_per_task", [40, 10_000])
def test_weighted_medians_are_exact_regardless_of_task_size(spark, values_per_task):
    rng = random.Random(6)
    weights = {
        "even": {float(value): 1 for value in range(2000)},
        "skewed": {1.1**value: rng.randint(1, 9) for value in range(-700, 700)},
        "heavy": {**{float(value): 1 for value in range(500)}, 499.0: 5000},
        "single": {-3.5: 2},
    }
    rows = [
        (key, value, weight)
        for key, group in weights.items()
        for value, weight in group.items()
    ]
    counts_df = create_literal_df(
        spark, rows, "key string, value double, weight bigint"
    )
    expected = {
        key: statistics.median(
            value for value, weight in group.items() for _ in range(weight)
        )
        for key, group in weights.items()
    }
    assert (
        dict(collect_tuples(compute_weighted_medians(counts_df, values_per_task)))
        == expected
    )
