"""The array arithmetic that runs inside tasks, on one bounded batch or tile at a time."""

import hashlib
import re
import string
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks get this module's code along with their data, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MATMUL_BATCH_ROWS = 256


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists, as one row of doubles each."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Flat values as a column of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def pack_vectors(vectors: pa.Array) -> pa.Array:
    """Equally long vectors as their `values` other than zero, and a bit for each position that is `filled`."""
    matrix = np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
    is_filled = matrix != 0
    bits = np.packbits(is_filled, axis=1).view(np.int8)
    filled = to_lists(bits.ravel(), np.full(len(bits), bits.shape[1]))
    values = to_lists(matrix[is_filled].astype(np.float64), is_filled.sum(axis=1))
    return pa.StructArray.from_arrays([filled, values], ["filled", "values"])


def unpack_vectors(rows: pa.Table) -> pa.Table:
    """Undo `pack_vectors` on `embedding`. Zeros fill it up to a multiple of eight values, which changes no score."""
    filled, values = (
        np.asarray(pc.list_flatten(part)) for part in rows["embedding"].flatten()
    )
    is_filled = np.unpackbits(filled.view(np.uint8)).view(bool)
    flat = np.zeros(len(is_filled))
    flat[is_filled] = values
    vectors = to_lists(flat, np.full(len(rows), len(flat) // len(rows)))
    return rows.drop_columns("embedding").append_column("embedding", vectors)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def hash_words(texts: Sequence[str], size: int) -> np.ndarray:
    """Signed feature hashing of each text's set of words, so cosines approximate the overlap of those sets."""
    # Arrow's Unicode splitter looks past the end of a text, so its last word could depend on the batch.
    split = pc.ascii_split_whitespace(pc.utf8_lower(pa.array(texts, pa.large_string())))
    words = pc.utf8_trim(split.flatten(), string.punctuation).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    occurrences = np.asarray(pc.list_parent_indices(split)) * len(
        vocabulary
    ) + np.asarray(words.indices)
    text, word = np.divmod(pd.unique(occurrences), len(vocabulary))

    hashes = pd.util.hash_array(vocabulary, categorize=False)
    signs = np.where(hashes >> 63, -1.0, 1.0) * (vocabulary != "")
    cells = text * size + (hashes % size).astype(np.int64)[word]
    vectors = np.bincount(cells, signs[word], len(texts) * size).reshape(
        len(texts), size
    )

    # A text without words, or whose words cancel out, still needs a direction.
    for row in np.flatnonzero(~vectors.any(axis=1)):
        vectors[
            row, pd.util.hash_array(np.array([texts[row]], dtype=object))[0] % size
        ] = 1
    return vectors


def count_words(texts: Sequence[str], size: int) -> np.ndarray:
    """How often each text has the words that MD5 puts at each position. A to Z are lower-cased."""
    vectors = np.zeros((len(texts), size))
    for vector, text in zip(vectors, texts):
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()):
            vector[int.from_bytes(hashlib.md5(word).digest()[:4]) % size] += 1
    return vectors


def top_k_in_tile(
    questions: pa.Table,
    entries: pa.Table,
    k: int,
    metric: str,
    min_score: float,
    rounded: bool = False,
) -> pa.Table:
    """Each question's k best entries of a tile, by descending score and then ascending `entry_id`.

    A matrix product finds a short list. Its last digits depend on where a vector sits in the matrix, so the
    short list is scored again term by term: equal vectors then tie exactly, in whatever tile they are.
    """
    entries = entries.sort_by("entry_id")
    entries = entries.filter(
        _count_prior_duplicates(to_matrix(entries["embedding"])) < k
    )
    asked = to_matrix(questions["embedding"])
    stored = to_matrix(entries["embedding"])
    question, entry = _select_candidate_pairs(asked, stored, k, metric, min_score)
    score = _pair_scores(asked, stored, question, entry, metric)
    if rounded:
        score = np.floor(score * 1e6 + 0.5) / 1e6

    order = np.lexsort((entry, -score, question))
    rank = np.arange(len(order)) - np.searchsorted(question[order], question[order])
    kept = order[(rank < k) & (score[order] >= min_score)]
    return pa.table(
        {
            "question_id": questions["question_id"].take(question[kept]),
            "entry_id": entries["entry_id"].take(entry[kept]),
            "score": score[kept],
        }
    )


def _count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """For each row, how many equal rows come before it."""
    rows = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    groups = pd.Series(np.unique(rows, return_inverse=True)[1])
    return groups.groupby(groups).cumcount().to_numpy()


def _select_candidate_pairs(
    asked: np.ndarray, stored: np.ndarray, k: int, metric: str, min_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that may be among the best, from single-precision products with leeway for their rounding."""
    if metric == "cosine":
        asked, stored = normalize_rows(asked), normalize_rows(stored)
    longest = max(np.linalg.norm(side, axis=1).max() for side in (asked, stored)) or 1.0
    asked, stored = ((side / longest).astype(np.float32) for side in (asked, stored))
    leeway = 4 * (stored.shape[1] + 4) * np.finfo(np.float32).eps
    least_product = np.float32(np.clip(min_score / longest**2, -2, 2))
    squared_lengths = (stored**2).sum(axis=1)
    # The k-th best of the best scores of disjoint runs of entries is a cheap floor for the k-th best of all.
    runs = np.linspace(0, len(stored), min(4 * k, len(stored)), endpoint=False).astype(
        int
    )
    pairs = []
    for start in range(0, len(asked), MATMUL_BATCH_ROWS):
        closeness = asked[start : start + MATMUL_BATCH_ROWS] @ stored.T
        if metric == "euclidean":
            closeness -= squared_lengths / 2
        floor = np.sort(np.maximum.reduceat(closeness, runs, axis=1))[
            :, [-min(k, len(runs))]
        ]
        if metric != "euclidean":
            floor = np.maximum(floor, least_product)
        pairs.append(np.flatnonzero(closeness >= floor - leeway) + start * len(stored))
    return np.divmod(np.concatenate(pairs), len(stored))


def _pair_scores(
    asked: np.ndarray,
    stored: np.ndarray,
    question: np.ndarray,
    entry: np.ndarray,
    metric: str,
) -> np.ndarray:
    terms = (
        (left[question], right[entry])
        for left, right in zip(asked.T.copy(), stored.T.copy())
    )
    if metric == "euclidean":
        return -np.sqrt(sum((left - right) ** 2 for left, right in terms))
    dot = sum(left * right for left, right in terms)
    if metric == "dot":
        return dot
    return dot / (np.sqrt(sum(asked.T**2))[question] * np.sqrt(sum(stored.T**2))[entry])
