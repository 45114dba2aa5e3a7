"""Check the built-in queries' digest columns against values recomputed from the sample tables in plain Python."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gamesift.llm import queries
from tests.compare import run_sql
from tests.llm.corpus import Row, to_multiset
from tests.llm.test_repeats import brute_force


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[Row]:
    return [
        (row["doc_id"], row["text"] or "")
        for row in run_sql("FROM documents", sample_dir)
    ]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )
        for doc_id, num_bytes, spans, deduplicated in brute_force(texts, 100)
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_balanced_shards(spark, sample_dir, texts):
    rows = queries.balanced_shards(spark, sample_dir).collect()
    shard_sizes = Counter()
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    )
    assert to_multiset((*row[:4], row.grown_shard) for row in rows) == to_multiset(
        expected
    )
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_group_size = max(
        count * (len(text.encode()) + 1)
        for text, count in Counter(dict(texts).values()).items()
    )
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) <= shard_sizes.total() / 8 + max_group_size
    )


def test_embedding_neighbors(spark, sample_dir):
    embedding_rows = run_sql("FROM embeddings ORDER BY vec_id", sample_dir)
    ids, vectors = (
        np.array([row[name] for row in embedding_rows])
        for name in ("vec_id", "embedding")
    )
    rows = sorted(queries.embedding_neighbors(spark, sample_dir).collect())
    hits = 0
    for query_id, query_vector in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        scores = {
            vec_id: score
            for vec_id, score in zip(ids, vectors @ query_vector)
            if vec_id != query_id
        }
        neighbors = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in neighbors] == list(range(1, 21))
        assert [row.score for row in neighbors] == pytest.approx(
            sorted(scores[row.vec_id] for row in neighbors)[::-1]
        )
        hits += len(
            {row.vec_id for row in neighbors}
            & set(sorted(scores, key=scores.get)[-20:])
        )
    assert hits >= 0.9 * len(rows)


def test_bpe_round_trip(spark, sample_dir, texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = (
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(tokenizer.decode(ids, False).encode()),
        )
        for doc_id, ids in encoded
    ]
    assert to_multiset(queries.bpe_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )
