"""Word tokenization and corpus word counts."""

import hashlib
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import Ragged
from gamesift.llm.tasks import Columns, map_batches

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

MAX_LISTED_WORD_BYTES = 64
BANDS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Words:
    """A dictionary-encoded batch of texts: the distinct words, and each text as indices into them."""

    distinct: pa.Array
    codes: Ragged


def lookup_vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing."""
    return np.asarray(
        pc.index_in(words.cast(vocabulary.type), vocabulary).fill_null(-1)
    )


def split_words(
    column: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split UTF-8 texts on runs of ASCII separators. Lowercasing applies only to A-Z."""
    texts = Ragged.of_bytes(column)
    data = texts.values.tobytes()
    in_word = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = (data.lower() if lower else data).translate(None, separators)
    words = Ragged.of_lengths(np.frombuffer(word_bytes, np.uint8), ends + 1 - starts)
    return dictionary_encode_words(words, np.searchsorted(starts, texts.offsets))


def dictionary_encode_words(words: Ragged, text_offsets: np.ndarray) -> Words:
    """Dictionary-encode a batch's words. `text_offsets` gives the index of each text's first word."""
    encoded = words.to_binary().dictionary_encode()
    return Words(encoded.dictionary, Ragged(np.asarray(encoded.indices), text_offsets))


def count_words(texts: DataFrame, lower: bool = True) -> DataFrame:
    """Return each `word` in the binary `text` column with its `count` across all rows."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"], lower=lower)
        return {"word": words.distinct, "count": np.bincount(words.codes.values)}

    partial_counts = map_batches(
        texts.select("text"), count_batch, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_frequent_words(counts: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return the `limit` most frequent words and their counts, breaking ties by byte order.

    A histogram of narrow frequency bands locates the cutoff. Only the cutoff band needs a top-k, which sends k words
    from every partition to a single task. Long words are abbreviated to a space, their MD5 digest and their last
    two bytes.
    """
    word = F.col("word")
    band = F.floor(F.log2("count") * BANDS_PER_DOUBLING)
    abbreviated = F.concat(F.lit(b" "), F.unhex(F.md5(word)), F.substring(word, -2, 2))
    counts = counts.withColumn(
        "word",
        F.when(F.length(word) > MAX_LISTED_WORD_BYTES, abbreviated).otherwise(word),
    )
    histogram = sorted(counts.groupBy(band).count().collect(), reverse=True)
    totals = [
        total
        for total in accumulate(word_count for _, word_count in histogram)
        if total <= limit
    ]
    bands = [band_id for band_id, _ in histogram]
    cutoff_words = counts.where(
        band.isin(bands[len(totals) : len(totals) + 1])
    ).orderBy(F.desc("count"), word)
    top_words = counts.where(band.isin(bands[: len(totals)])).union(
        cutoff_words.limit(limit - max(totals, default=0))
    )
    sorted_words = top_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    return sorted_words["word"].combine_chunks(), np.asarray(sorted_words["count"])


def lookup_frequent_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in a vocabulary from `get_frequent_words`, or -1 if it is missing."""
    indices = lookup_vocabulary_indices(words, vocabulary).copy()
    if len(
        long_indices := np.flatnonzero(
            np.asarray(pc.binary_length(words)) > MAX_LISTED_WORD_BYTES
        )
    ):
        abbreviated = [
            b" " + hashlib.md5(word).digest() + word[-2:]
            for word in words.take(long_indices).to_pylist()
        ]
        indices[long_indices] = lookup_vocabulary_indices(
            pa.array(abbreviated), vocabulary
        )
    return indices
