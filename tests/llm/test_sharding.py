import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamesift.llm.sharding import assign_shards, shard_documents, write_shards
from gamesift.operators.frames import create_literal_df
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    multiset_with_conflicting_columns,
)


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the smallest maximum shard size over all contiguous splits, using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    min_capacity = prefix_sums
    for _ in range(num_shards - 1):
        min_capacity = [
            np.maximum(min_capacity[: end + 1], total - prefix_sums[: end + 1]).min()
            for end, total in enumerate(prefix_sums)
        ]
    return min_capacity[-1]


@pytest.mark.parametrize(
    "shards, key_bits, giant",
    [(8, 64, 0), (8, 12, 400_000), (1, 64, 0), (37, 20, 20_000)],
)
def test_contiguous_sharding_minimizes_max_shard_size(
    spark, fine_grained, shards, key_bits, giant
):
    rng = random.Random(shards)
    keys = [rng.getrandbits(key_bits) - 2 ** (key_bits - 1) for _ in range(2500)]
    rows = [
        (rng.choice(keys), int(rng.paretovariate(1.5) * 50)) for _ in range(4000)
    ] + [(keys[0], giant + 1)]
    df = create_literal_df(spark, rows, "key long, size long").repartition(3)
    assignments = (
        assign_shards(df, shards, F.col("key"), F.col("size"), F.col("size"))
        .orderBy("shard", "slot")
        .collect()
    )
    assert [tuple(row.row) for row in assignments] == sorted(rows)

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for (key, size), shard, slot in assignments:
        group_sizes[key] += size
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert len({(row.row.key, row.shard) for row in assignments}) == len(group_sizes)
    assert list(slots_by_shard) == list(range(shards)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == min_shard_capacity(
        list(group_sizes.values()), shards
    )


@pytest.mark.parametrize("giant_key", [-1, 6500, 10_000])
def test_remaining_shards_stay_balanced_with_skewed_key(spark, giant_key):
    df = spark.range(30_000).select(
        F.when(F.col("id") < 20_000, F.col("id")).otherwise(giant_key).alias("key")
    )
    assignments_df = assign_shards(df, 8, F.col("key"), F.lit(1), F.lit(0))
    *other_sizes, skewed_size = sorted(
        count for _, count in assignments_df.groupBy("shard").count().collect()
    )
    assert (
        len(other_sizes) == 7
        and skewed_size <= 10_001
        and other_sizes[-1] < 1.4 * other_sizes[0]
    )


def test_edge_case_rows_get_unique_slots_and_duplicate_texts_share_a_shard(spark):
    rows = [
        *edge_case_rows(),
        *((doc_id, random_text(doc_id % 20, 9000)) for doc_id in range(40)),
    ]
    assignments = shard_documents(documents(spark, rows), 8).collect()
    expected = (
        (doc_id, len(data := (text or "").encode()) + 1, zlib.crc32(data))
        for doc_id, text in rows
    )
    assert to_multiset(row[:3] for row in assignments) == to_multiset(expected)
    assert len({(row.shard, row.slot) for row in assignments}) == len(rows)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text or "" for _, text in rows}
    )


def test_uses_lowest_shard_ids_when_fewer_groups_than_shards(spark):
    assert shard_documents(documents(spark, []), 8).isEmpty()
    assignments_df = shard_documents(
        documents(spark, [(1, "a"), (2, "bbbbbbbb"), (3, "c"), (4, "a")]), 8
    )
    assert {row.shard for row in assignments_df.collect()} == {0, 1, 2}


def test_written_shards_match_manifest(spark, tmp_path):
    rows = [(i, random_text(i, i)) for i in range(30)]
    write_shards(documents(spark, rows), 4, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select("row.*")) == multiset_with_conflicting_columns(
        rows
    )
    manifest_df = shard_documents(documents(spark, rows), 4)
    assert to_multiset(written_df.select("row.doc_id", "shard", "slot")) == to_multiset(
        manifest_df.select("doc_id", "shard", "slot")
    )
