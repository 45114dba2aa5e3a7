"""Word vectors learned by random indexing (Kanerva et al., 2000; Sahlgren, 2005), with mean pooling per text.

Each case-sensitive word has a sparse index vector derived from its hash. Its word vector is the mean index vector of
its neighbors across the corpus. Rare words fall back to the vector of their shape, which is defined by the classes of
their first, middle and last bytes and by their binned length.

The vector table grows with the vocabulary, so the most frequent vectors are broadcast and the rest are joined.
Components are quantized to four integer levels, which keeps the join small and makes a text's sum identical whether
its vectors were broadcast or joined. Words are always shuffled as packed blocks, one per hash range, rather than as
individual rows.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import (
    Ragged,
    changes,
    hash_spans,
    lengths_to_offsets,
    mix_bits,
)
from gamesift.llm.documents import KEY_COLUMNS, select_keyed_texts
from gamesift.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from gamesift.llm.tasks import (
    Batches,
    Columns,
    group_batches_by_key,
    map_batches,
    map_partitions,
    sum_matrices,
    cogroup_streamed,
    workspace,
)
from gamesift.llm.words import BANDS_PER_DOUBLING, split_words
from gamesift.sources.scratch import Workspace, materialize

# Byte classes used in word shapes. All remaining ASCII bytes form one additional class.
BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    bytes(range(128, 256)),
)
LENGTH_BANDS = (2, 5, 10, 20)
SHAPES = (len(BYTE_KINDS) + 1,) * 3 + (len(LENGTH_BANDS) + 1,)
# A word's term id is its hash with these bits replaced by its shape. A shape's term id uses only these bits.
SHAPE_BITS = (1 << math.prod(SHAPES).bit_length()) - 1
# Number of index vector components derived from the word and from its shape. They alternate between +1 and -1.
WORD_COMPONENTS, SHAPE_COMPONENTS = 4, 2
# A component is quantized by its sign and by whether its magnitude exceeds the root mean square of its vector.
QUANTIZATION_LEVELS = (-3, -1, 1, 3)
TERMS_PER_BUCKET = 1 << 15
WORDS_PER_CHUNK = 1 << 22
SIZING_SAMPLE_FRACTION = 0.125
SLOT_BITS = 24

Head = Callable[[np.ndarray], np.ndarray]
Index = Callable[[np.ndarray], Iterator[tuple[int, np.ndarray]]]

# Sentinel bucket for blocks of per-shape sums, with a final row that sums the index vectors of all occurrences.
_OVERALL = -1
# Each row of `sums` holds the sum of the neighbors' index vectors, the neighbor count and the occurrence count.
_CONTEXT_SCHEMA = "bucket long, terms binary, sums binary"
_PARTIAL_SUM_SCHEMA = (
    "doc_id array<long>, fingerprint array<long>, sums binary, "
    "requests array<struct<bucket: long, terms: binary, owners: binary>>"
)


@dataclass(frozen=True)
class TermFilter:
    """A single-hash Bloom filter that excludes most out-of-vocabulary words from the join."""

    bits: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "TermFilter":
        slots = vocabulary.select(
            F.shiftrightunsigned("term", 64 - SLOT_BITS).alias("slot")
        )
        masks = (
            slots.groupBy(F.shiftright("slot", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        bits = np.zeros(1 << SLOT_BITS - 6, np.int64)
        bits[np.asarray(masks[0])] = np.asarray(masks[1])
        return cls(bits)

    def passes(self, terms: np.ndarray) -> np.ndarray:
        slots = terms >> 64 - SLOT_BITS & (1 << SLOT_BITS) - 1
        return (self.bits[slots >> 6] >> (slots & 63) & 1).astype(bool)


@dataclass(frozen=True)
class BroadcastVectors:
    """The sorted terms and vectors broadcast to every task, including all shapes.

    The remaining words (`others`) occur at most `most_joined` times each. They are joined in `buckets` hash buckets,
    each sized to the broadcast word limit.
    """

    terms: np.ndarray
    vectors: np.ndarray
    others: TermFilter
    most_joined: int
    buckets: int

    def shape_rows(self, terms: np.ndarray) -> np.ndarray:
        return self.terms.searchsorted(0) + (terms & SHAPE_BITS)


@dataclass(frozen=True)
class WordVectors:
    """Learned vectors for all words and shapes.

    `table` has the columns `term`, `count` and `vector`. Use `decode_vectors` to unpack `vector`.
    """

    table: DataFrame
    held: BroadcastVectors

    def pool(
        self, texts: DataFrame, scratch: Workspace, head: Head = np.asarray
    ) -> DataFrame:
        """Return the key columns, `n_words` and `features` for each row from `select_keyed_texts`.

        The features are the mean word vector plus three repetition and length statistics that a mean cannot capture.
        `head` transforms each batch's feature matrix in the same task, avoiding another Python worker.
        """
        held = self.held
        partial_sums = map_batches(
            texts.select(*KEY_COLUMNS, "text"),
            partial(_sum_broadcast_vectors, held),
            _PARTIAL_SUM_SCHEMA,
        )
        partial_sums = scratch.keep(
            partial_sums.withColumn("block", F.monotonically_increasing_id()), "sums"
        )
        bucket = F.shiftright(
            (F.shiftright("term", 64 - SLOT_BITS) + (1 << SLOT_BITS - 1))
            * held.buckets,
            SLOT_BITS,
        )
        joined_sums = cogroup_streamed(
            self.table.where(F.col("count") <= held.most_joined).select(
                bucket.alias("bucket"), "term", "vector"
            ),
            partial_sums.select("block", F.inline("requests")),
            ["bucket"],
            partial(
                _reply, held.vectors[held.shape_rows(np.arange(math.prod(SHAPES)))]
            ),
            "block long, bucket long, owners binary, sums binary",
        )
        blocks = partial_sums.drop("requests").unionByName(
            joined_sums, allowMissingColumns=True
        )
        return map_partitions(
            blocks.repartition("block").sortWithinPartitions("block", "bucket"),
            partial(_mean_pool_features, head),
            "doc_id long, fingerprint long, n_words long, features array<double>",
        )


def learn_word_vectors(
    docs: DataFrame,
    min_count: int = 10,
    dimensions: int = 64,
    window: int = 2,
    seed: int = 0,
    held_words: int = 1 << 18,
) -> WordVectors:
    """Learn a vector for each word with at least `min_count` occurrences, using `window` neighbors on each side.

    `held_words` caps the number of broadcast words, bounding task memory without affecting results.
    An empty corpus yields identical vectors.
    """
    if dimensions < 4 or dimensions % 4:
        raise ValueError(
            "four components share a byte, so the dimensions must be a positive multiple of four"
        )
    spark = docs.sparkSession
    texts = select_keyed_texts(docs).select("text")
    index = partial(index_components, dimensions=dimensions, seed=seed)
    buckets = _estimate_bucket_count(texts)
    with workspace(spark, "word-vectors") as scratch:
        partial_sums = map_partitions(
            texts,
            partial(_sum_neighbors, index, dimensions, window, buckets),
            _CONTEXT_SCHEMA,
        )
        # Every task emits a block of global sums, so salt that bucket to avoid skew and finish aggregating it later.
        partial_sums = partial_sums.repartition(
            "bucket", F.when(F.col("bucket") == _OVERALL, F.xxhash64("sums"))
        )
        merge = partial(_merge_contexts, dimensions, min_count)
        contexts = scratch.keep(
            map_partitions(
                partial_sums.sortWithinPartitions("bucket"), merge, _CONTEXT_SCHEMA
            ),
            "contexts",
        )
        size = math.prod(SHAPES) + 1, dimensions + 2
        global_sums = sum_matrices(
            contexts.where(F.col("bucket") == _OVERALL),
            partial(_sum_blocks, size),
            size,
        )
        global_mean = global_sums[-1, :-2] / max(global_sums[-1, -1], 1)
        shapes = pa.table(
            {
                "term": np.arange(len(global_sums) - 1),
                "vector": _encode_vectors(global_sums[:-1], global_mean),
            }
        )
        schema = "term long, count long, vector binary"
        vectors = map_partitions(
            contexts.where(F.col("bucket") != _OVERALL),
            partial(_sums_to_vectors, global_mean),
            schema,
        )
        table = materialize(
            vectors.unionByName(spark.createDataFrame(shapes).coalesce(1), True),
            "word-vectors",
        )
    return WordVectors(table, _select_broadcast_vectors(table, held_words))


def to_term_ids(words: pa.Array) -> np.ndarray:
    """Return each word's term id, which combines its hash and its shape."""
    byte_classes = np.full(256, len(BYTE_KINDS))
    for class_id, byte_values in enumerate(BYTE_KINDS):
        byte_classes[list(byte_values)] = class_id
    word_bytes = Ragged.of_bytes(words)
    first = word_bytes.offsets[:-1]
    last = word_bytes.offsets[1:] - 1
    shape_features = [
        byte_classes[word_bytes.values[offset]]
        for offset in (first, (first + last + 1) // 2, last)
    ]
    shapes = np.ravel_multi_index(
        [*shape_features, np.digitize(word_bytes.lengths, LENGTH_BANDS)], SHAPES
    )
    return hash_spans(word_bytes.values, first, last + 1) & ~SHAPE_BITS | shapes


def decode_vectors(encoded: np.ndarray) -> np.ndarray:
    """Decode a matrix of quantized vectors packed at four components per byte."""
    lookup_table = np.array(QUANTIZATION_LEVELS, np.int8)[
        np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
    ]
    return lookup_table.view(np.int32).ravel()[encoded].view(np.int8)


def index_components(
    terms: np.ndarray, dimensions: int, seed: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the sign and per-term positions of each nonzero component of the index vectors."""
    for component, keys in enumerate(
        [terms] * WORD_COMPONENTS + [terms & SHAPE_BITS] * SHAPE_COMPONENTS
    ):
        salt = np.random.default_rng([seed, component]).integers(1 << 63)
        yield (-1) ** component, (
            mix_bits((keys ^ salt).view(np.uint64)) % dimensions
        ).astype(np.int16)


def _estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate the number of hash buckets needed to bound task memory. The count does not affect results.

    On average, a random fraction of the texts contains at least that fraction of the distinct words. A bucket
    therefore holds between `TERMS_PER_BUCKET` and `TERMS_PER_BUCKET / SIZING_SAMPLE_FRACTION` words.
    """
    words = F.explode(F.split(F.col("text").cast("string"), r"\s")).alias("word")
    (distinct_count,) = (
        texts.sample(SIZING_SAMPLE_FRACTION, seed=0)
        .select(words)
        .agg(F.approx_count_distinct("word"))
        .first()
    )
    return distinct_count // TERMS_PER_BUCKET + 1


def _slice_by_bucket(terms: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Split sorted terms into (bucket, slice) pairs. Each bucket covers a range of `TermFilter` slots."""
    bucket_ids = (
        (terms >> 64 - SLOT_BITS) + (1 << SLOT_BITS - 1)
    ) * buckets >> SLOT_BITS
    boundaries = [*np.flatnonzero(changes(bucket_ids)).tolist(), len(terms)]
    return (
        (int(bucket_ids[start]), slice(start, end))
        for start, end in pairwise(boundaries)
    )


def _iter_term_chunks(
    batches: Batches, padding: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (sorted terms, term indices) for chunks of about `WORDS_PER_CHUNK` words, padding each text with -1."""
    while True:
        parts, size = [], 0
        for batch in batches:
            words = split_words(batch["text"], lower=False)
            parts.append(
                (to_term_ids(words.distinct), words.codes.append(-1, padding).values)
            )
            if (size := size + len(parts[-1][1])) >= WORDS_PER_CHUNK:
                break
        if not parts:
            return
        terms, inverse = np.unique(
            np.concatenate([batch_terms for batch_terms, _ in parts]),
            return_inverse=True,
        )
        inverse = Ragged.of_lengths(
            inverse, [len(batch_terms) for batch_terms, _ in parts]
        )
        yield terms, np.concatenate(
            [np.append(remap, -1)[codes] for remap, (_, codes) in zip(inverse, parts)],
            dtype="i4",
        )


def _sum_neighbors(
    index: Index, dimensions: int, window: int, buckets: int, batches: Batches
) -> Iterator[Columns]:
    """Yield partial context sums for a partition. Each chunk is summed one bucket at a time to limit memory use."""
    distances = [distance for distance in range(-window, window + 1) if distance]
    for terms, words in _iter_term_chunks(batches, window):
        counts, (signs, positions) = np.bincount(words + 1)[1:], zip(*index(terms))
        global_sums = np.zeros((math.prod(SHAPES) + 1, dimensions + 2), np.int64)
        global_sums[-1, :-2] = sum(
            sign * np.bincount(dims, counts, dimensions)
            for sign, dims in zip(signs, positions)
        )
        global_sums[-1, -1] = counts.sum()
        occurrences = np.flatnonzero(words >= 0)
        occurrences = (
            np.sort(words[occurrences].astype(np.int64) << 32 | occurrences)
            & 0xFFFFFFFF
        )
        starts, positions = lengths_to_offsets(counts), np.column_stack(positions)
        for bucket, span in _slice_by_bucket(terms, buckets):
            sums = np.zeros((span.stop - span.start, dimensions + 2), np.int32)
            sums[:, -1], word_offsets = (
                counts[span],
                occurrences[starts[span.start] : starts[span.stop]],
            )
            row_offsets = np.repeat(
                np.arange(0, sums.size, sums.shape[1]), counts[span]
            )
            for distance in distances:
                neighbors = words.take(word_offsets + distance)
                valid_offsets = row_offsets[neighbors >= 0]
                neighbors = neighbors[neighbors >= 0]
                np.add.at(sums.ravel(), valid_offsets + dimensions, np.int32(1))
                for sign, columns in zip(signs, positions.take(neighbors, axis=0).T):
                    np.add.at(sums.ravel(), valid_offsets + columns, np.int32(sign))
            shapes = terms[span] & SHAPE_BITS
            for shape in pd.unique(shapes):
                global_sums[shape] += sums[shapes == shape].sum(axis=0)
            yield {
                "bucket": [bucket],
                "terms": [pack_sorted(terms[span])],
                "sums": [pack(sums)],
            }
        yield {"bucket": [_OVERALL], "terms": [None], "sums": [pack(global_sums)]}


def _merge_contexts(
    dimensions: int, min_count: int, batches: Batches
) -> Iterator[Columns]:
    """Merge each bucket's partial sums incrementally, then drop words with fewer than `min_count` occurrences."""
    for (bucket,), parts in group_batches_by_key(batches, ["bucket"]):
        if bucket == _OVERALL:
            global_sums = _sum_blocks((math.prod(SHAPES) + 1, dimensions + 2), parts)
            yield {"bucket": [bucket], "terms": [None], "sums": [pack(global_sums)]}
            continue
        seen_terms = np.empty(0, np.int64)
        totals = np.zeros((0, dimensions + 2), np.int64)
        for part in parts:
            terms = [unpack_sorted(packed) for packed in part["terms"].to_pylist()]
            row_indices, seen_terms = pd.factorize(np.concatenate([seen_terms, *terms]))
            row_indices = Ragged.of_lengths(
                row_indices[len(totals) :], list(map(len, terms))
            )
            totals = np.pad(totals, [(0, len(seen_terms) - len(totals)), (0, 0)])
            for block_rows, packed in zip(row_indices, part["sums"].to_pylist()):
                totals[block_rows] += unpack(packed).reshape(len(block_rows), -1)
        order = np.argsort(seen_terms)
        frequent_rows = order[totals[order, -1] >= min_count]
        yield {
            "bucket": [bucket],
            "terms": [pack_sorted(seen_terms[frequent_rows])],
            "sums": [pack(totals[frequent_rows])],
        }


def _sum_blocks(size: tuple[int, int], batches: Batches) -> np.ndarray:
    blocks = (
        unpack(packed).reshape(size)
        for batch in batches
        for packed in batch["sums"].to_pylist()
    )
    return sum(blocks, np.zeros(size, np.int64))


def _sums_to_vectors(common: np.ndarray, batches: Batches) -> Iterator[Columns]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        sums = unpack(block["sums"]).reshape(-1, len(common) + 2)
        yield {
            "term": unpack_sorted(block["terms"]),
            "count": sums[:, -1],
            "vector": _encode_vectors(sums, common),
        }


def _encode_vectors(sums: np.ndarray, common: np.ndarray) -> pa.Array:
    """Center, quantize and pack each row of context sums.

    The global mean, `common`, is subtracted because it carries no word-specific information.
    """
    vectors = sums[:, :-2] - sums[:, -2:-1] * common
    rms = np.sqrt(np.square(vectors).mean(axis=1, keepdims=True))
    levels = sum((vectors > threshold * rms).view(np.uint8) for threshold in (-1, 0, 1))
    encoded = sum(levels[:, offset::4] << 2 * offset for offset in range(4))
    return Ragged.of_lengths(
        encoded.ravel(), [encoded.shape[1]] * len(encoded)
    ).to_binary()


def _select_broadcast_vectors(table: DataFrame, limit: int) -> BroadcastVectors:
    """Select all shapes, plus the highest frequency bands that together contain at most `limit` words."""
    band = F.floor(F.log2("count") * BANDS_PER_DOUBLING)
    histogram = sorted(
        table.dropna(subset="count").groupBy(band).count().collect(), reverse=True
    )
    band_count = sum(
        total <= limit
        for total in accumulate(word_count for _, word_count in histogram)
    )
    is_broadcast = F.isnull("count") | band.isin(
        [band_id for band_id, _ in histogram[:band_count]]
    )
    broadcast_table = (
        table.where(is_broadcast).select("term", "vector").toArrow().sort_by("term")
    )
    vectors = Ragged.of_bytes(
        broadcast_table["vector"].combine_chunks()
    ).values.reshape(len(broadcast_table), -1)
    remaining = table.where(~is_broadcast)
    remaining_count, max_frequency = remaining.agg(
        F.count("*"), F.ifnull(F.max("count"), F.lit(0))
    ).first()
    buckets = math.ceil(remaining_count / max(limit, 1))
    return BroadcastVectors(
        np.asarray(broadcast_table["term"]),
        vectors,
        TermFilter.of(remaining),
        max_frequency,
        buckets,
    )


def _sum_broadcast_vectors(held: BroadcastVectors, batch: pa.RecordBatch) -> Columns:
    """Return one row for the batch, with per-text sums of broadcast vectors and lookup requests for joined words.

    Each text's sums end with its consecutive repeat count, total repeat count and word count. A request lists each
    occurrence's term id and, in `owners`, the index of its text within the batch.
    """
    words = split_words(batch["text"], lower=False)
    codes = words.codes
    terms = to_term_ids(words.distinct)
    rows, is_broadcast = _look_up(held.terms, terms)
    needs_join = ~is_broadcast & held.others.passes(terms)
    occurrences = codes.owners() << 32 | codes.values
    repeats = [
        codes.sums(~changes(keys)).astype(np.int64)
        for keys in (occurrences, np.sort(occurrences))
    ]
    vectors = decode_vectors(
        held.vectors[np.where(is_broadcast, rows, held.shape_rows(terms))]
    )
    vectors[needs_join] = 0
    join_terms = codes.where(needs_join[codes.values]).look_up(terms)
    order = np.argsort(join_terms.values)
    sorted_terms = join_terms.values[order]
    text_indices = join_terms.owners()[order]
    slices = _slice_by_bucket(sorted_terms, held.buckets)
    sums = [vectors.take(text_codes, axis=0).sum(axis=0) for text_codes in codes]
    return {
        **{name: [batch[name].to_pylist()] for name in KEY_COLUMNS},
        "sums": [pack(np.column_stack([sums, *repeats, codes.lengths]))],
        "requests": [
            [
                (bucket, pack_sorted(sorted_terms[span]), pack(text_indices[span]))
                for bucket, span in slices
            ]
        ],
    }


def _reply(
    shape_vectors: np.ndarray, stored: pa.RecordBatch, requests: Batches
) -> Iterator[Columns]:
    """Sum a bucket's requested vectors per text. `TermFilter` false positives fall back to their shape vector."""
    stored = stored.sort_by("term")
    stored_terms = np.asarray(stored["term"])
    vectors = Ragged.of_bytes(stored["vector"]).values.reshape(len(stored), -1)

    def sum_by_text(terms: np.ndarray, text_indices: np.ndarray) -> tuple[bytes, bytes]:
        rows, is_found = _look_up(stored_terms, terms)
        resolved = np.where(
            is_found[:, None], vectors[rows], shape_vectors[terms & SHAPE_BITS]
        )[np.argsort(text_indices)]
        text_indices, counts = np.unique(text_indices, return_counts=True)
        return pack_sorted(text_indices), pack(
            np.add.reduceat(
                decode_vectors(resolved), lengths_to_offsets(counts)[:-1], dtype="i8"
            )
        )

    for batch in requests:
        lookups = zip(batch["terms"].to_pylist(), batch["owners"].to_pylist())
        text_indices, sums = zip(
            *(
                sum_by_text(unpack_sorted(terms), unpack(indices))
                for terms, indices in lookups
            )
        )
        yield {
            "block": batch["block"],
            "bucket": batch["bucket"],
            "owners": text_indices,
            "sums": sums,
        }


def _mean_pool_features(head: Head, batches: Batches) -> Iterator[Columns]:
    """Merge each block's broadcast sums with the joined sums sorted after it, then compute mean-pooled features."""
    for _, parts in group_batches_by_key(batches, ["block"]):
        block, *joined_rows = (row for part in parts for row in part.to_pylist())
        sums = unpack(block["sums"]).reshape(len(block["doc_id"]), -1)
        totals = sums[:, :-3]
        repeats = sums[:, -3:-1]
        counts = sums[:, -1]
        for joined_row in joined_rows:
            totals[unpack_sorted(joined_row["owners"])] += unpack(
                joined_row["sums"]
            ).reshape(-1, totals.shape[1])
        # Components have a magnitude of about 2, so this scales each word vector to roughly unit length.
        means = (
            np.column_stack([totals / (2 * totals.shape[1] ** 0.5), repeats])
            / np.maximum(counts, 1)[:, None]
        )
        features = head(np.column_stack([means, np.log1p(counts)]))
        feature_lists = Ragged.of_lengths(
            features.ravel(), [features.shape[1]] * len(features)
        ).to_lists()
        yield {
            **{name: block[name] for name in KEY_COLUMNS},
            "n_words": counts,
            "features": feature_lists,
        }


def _look_up(
    sorted_terms: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search `sorted_terms` for each term, returning candidate indices and a mask of exact matches."""
    rows = np.minimum(sorted_terms.searchsorted(terms), len(sorted_terms) - 1)
    return rows, sorted_terms[rows] == terms
