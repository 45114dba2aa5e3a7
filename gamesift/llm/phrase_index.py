"""Positional inverted index and phrase search over a corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. The index is partitioned
by document: each row is a segment that covers a few megabytes of text and holds its terms and all their positions.
A frequent term therefore has a short posting list per segment instead of one huge list, and a search needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.llm import varbyte
from gamesift.llm.arrays import (
    Ragged,
    slice_by_weight,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
)
from gamesift.llm.documents import select_keyed_texts, text_bytes
from gamesift.llm.tasks import (
    Batches,
    Columns,
    block_writer,
    map_batches,
    map_partitions,
)
from gamesift.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    lookup_vocabulary_indices,
    split_words,
)
from gamesift.operators.frames import union_all
from gamesift.sources.scratch import materialize

ITEM_BYTES_PER_BLOCK = 2 << 20
BLOCKS_PER_SCAN = 16
CANDIDATES_PER_STEP = 1 << 19

_SEGMENT_SCHEMA = """doc_id array<long>, fingerprint array<long>, n_words array<long>,
    terms array<binary>, frequencies array<int>, control binary, data binary"""
_MATCH_SCHEMA = (
    "doc_id long, fingerprint long, item_id string, start long, end long, gaps long"
)
_POSITION_MASK = 0xFFFFFFFF


class PhraseIndex:
    """A positional index stored as Parquet and reusable across searches."""

    def __init__(self, spark: SparkSession, path: str):
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index every word in `docs` and write the index to a new directory."""
        block_writer(
            map_batches(select_keyed_texts(docs), _build_index_segment, _SEGMENT_SCHEMA)
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `doc_id`, `fingerprint` and `n_words` of each indexed row."""
        return self._segments.select(
            F.inline(F.arrays_zip("doc_id", "fingerprint", "n_words"))
        )

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Find full and partial occurrences of `items`, a DataFrame with `item_id` and `text` columns.

        Every `window` consecutive words of an item form a phrase; a shorter item with at least one word is a single
        phrase. A phrase matches where its words appear in order with at most `slop` intervening words in total.
        Overlapping or adjacent matches of an item are merged into one row with the document key, `item_id` as a
        string, the word range [`start`, `end`) and the minimum `gaps`, which is 0 if any of the matches is exact.

        Items are split into blocks of bounded size. Each scan sends `BLOCKS_PER_SCAN` blocks (32 MB of text) to
        all segments, so a segment is read and decoded only once per scan.
        """
        items = items.select(
            F.col("item_id").cast("string").alias("item_id"), text_bytes().alias("text")
        )
        items = items.where(F.length("text") > 0).distinct()
        num_blocks = (
            items.agg(F.sum(F.length("text") + 64)).first()[0] or 0
        ) // ITEM_BYTES_PER_BLOCK + 1
        bucketed_items = items.withColumn(
            "block", F.pmod(F.xxhash64("*"), F.lit(num_blocks))
        )

        def search_blocks(first_block: int) -> DataFrame:
            scan_items = bucketed_items.where(
                F.col("block").between(first_block, first_block + BLOCKS_PER_SCAN - 1)
            ).toArrow()
            block_ids = np.asarray(scan_items["block"])
            phrases = [
                _Phrases.of(scan_items.filter(block_ids == block_id), window)
                for block_id in np.unique(block_ids)
            ]
            return materialize(
                map_partitions(
                    self._segments,
                    partial(_search_segments, phrases, slop),
                    _MATCH_SCHEMA,
                ),
                "matches",
            )

        return union_all(map(search_blocks, range(0, num_blocks, BLOCKS_PER_SCAN)))


@dataclass(frozen=True)
class _Phrases:
    """Deduplicated phrases of a block of items, stored as offsets into `words`, with the distinct items containing each.

    `words` holds the concatenated items as indices into `vocabulary`, with each item padded with -1.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    window: int
    items: Ragged
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Phrases":
        words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        lengths = words.codes.lengths
        padded = words.codes.append(-1, window - 1)
        counts = np.maximum(lengths - window + 1, lengths > 0)
        starts = concat_ranges(padded.offsets[:-1], counts).astype(np.int32)
        windows = padded.values[starts[:, None] + np.arange(window)]
        _, unique_idx, inverse_idx = np.unique(
            windows, axis=0, return_index=True, return_inverse=True
        )
        phrase_idx, item_idx = np.divmod(
            np.unique(inverse_idx << 32 | np.repeat(np.arange(len(items)), counts)),
            1 << 32,
        )
        items_by_phrase = Ragged.of_lengths(
            item_idx.astype(np.int32), np.bincount(phrase_idx)
        )
        return cls(
            words.distinct,
            padded.values,
            starts[unique_idx],
            window,
            items_by_phrase,
            items["item_id"].combine_chunks(),
        )

    def among(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of phrases whose words are all in `terms`, and a -1-padded row of term indices for each."""
        term_ids = np.append(lookup_vocabulary_indices(self.vocabulary, terms), -1)[
            self.words
        ]
        missing_cumsum = lengths_to_offsets((term_ids < 0) & (self.words >= 0))
        candidates = np.flatnonzero(
            missing_cumsum[self.starts + self.window] == missing_cumsum[self.starts]
        )
        return (
            candidates,
            term_ids[self.starts[candidates, None] + np.arange(self.window)],
        )


class _Postings:
    """A segment's posting lists, decoded into one sorted array of `term << 32 | position` keys."""

    def __init__(self, segment: pa.RecordBatch):
        self.frequencies = np.asarray(segment["frequencies"].flatten())
        deltas = varbyte.decode(
            segment["control"][0].as_py(),
            segment["data"][0].as_py(),
            self.frequencies.sum(),
        )
        prefix_sums = lengths_to_offsets(deltas)
        self.offsets = lengths_to_offsets(self.frequencies)
        bases = (np.arange(len(self.frequencies)) << 32) - prefix_sums[
            self.offsets[:-1]
        ]
        self.keys = np.append(
            prefix_sums[1:] + np.repeat(bases, self.frequencies), 1 << 62
        )

    def positions(self, terms: np.ndarray) -> Ragged:
        term_keys = Ragged(self.keys, self.offsets).take(terms)
        return Ragged(term_keys.values & _POSITION_MASK, term_keys.offsets)

    def distance_to_next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance from each position to the term's next occurrence, or a very large value if there is none."""
        search_keys = (terms << 32) + positions
        return self.keys[np.searchsorted(self.keys, search_keys)] - search_keys


def _build_index_segment(batch: pa.RecordBatch) -> Columns:
    """Build one index segment. Positions are word offsets within the batch, delta-encoded per term."""
    words = split_words(batch["text"], ASCII_NON_ALPHANUMERIC)
    terms = words.codes.values.astype(np.int64)
    frequencies = np.bincount(terms)
    positions = np.sort(terms << 32 | np.arange(len(terms))) & _POSITION_MASK
    deltas = np.diff(positions, prepend=0)
    term_starts = lengths_to_offsets(frequencies)[:-1]
    deltas[term_starts] = positions[term_starts]
    control, data = varbyte.encode(deltas)
    list_values = {
        "doc_id": batch["doc_id"],
        "fingerprint": batch["fingerprint"],
        "n_words": words.codes.lengths,
        "terms": words.distinct,
        "frequencies": frequencies,
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    return {**columns, "control": [control], "data": [data]}


def _search_segments(
    blocks: Sequence[_Phrases], slop: int, batches: Batches
) -> Iterator[Columns]:
    for segment in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        get_postings = cache(partial(_Postings, segment))
        doc_offsets = lengths_to_offsets(np.asarray(segment["n_words"].flatten()))
        for phrases in blocks:
            candidates, terms = phrases.among(segment["terms"].flatten())
            if not len(candidates):
                continue
            phrase_idx, start, end = map(
                np.concatenate, zip(*_find_phrase_matches(get_postings(), terms, slop))
            )
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            valid_idx = np.flatnonzero(end <= doc_offsets[doc_idx + 1])
            gaps = end - start - (terms >= 0).sum(axis=1)[phrase_idx]
            for item_idx, match_idx in _join_matches_to_items(
                phrases.items, candidates[phrase_idx[valid_idx]], valid_idx
            ):
                order = np.lexsort((start[match_idx], item_idx))
                match_idx = match_idx[order]
                item_idx = item_idx[order]
                # Offset the spans so that matches merge only within the same item and document.
                group_offsets = (item_idx << 33) + doc_idx[match_idx]
                first_idx, ends = merge_spans(
                    group_offsets + start[match_idx], group_offsets + end[match_idx]
                )
                span_doc_idx = doc_idx[match_idx[first_idx]]
                yield {
                    "doc_id": segment["doc_id"].flatten().take(span_doc_idx),
                    "fingerprint": segment["fingerprint"].flatten().take(span_doc_idx),
                    "item_id": phrases.item_ids.take(item_idx[first_idx]),
                    "start": start[match_idx[first_idx]] - doc_offsets[span_doc_idx],
                    "end": ends - group_offsets[first_idx] - doc_offsets[span_doc_idx],
                    "gaps": np.minimum.reduceat(gaps[match_idx], first_idx),
                }


def _join_matches_to_items(
    items: Ragged, phrase_idx: np.ndarray, matches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join matches to the items containing their phrase, in chunks because thousands of items may share a prompt."""
    matched_phrases, counts = np.unique(phrase_idx, return_counts=True)
    matches_by_phrase = Ragged.of_lengths(matches[np.argsort(phrase_idx)], counts)
    items_by_phrase = items.take(matched_phrases)
    by_item = Ragged.of_lengths(
        items_by_phrase.owners()[np.argsort(items_by_phrase.values)],
        np.bincount(items_by_phrase.values),
    )
    for chunk in slice_by_weight(
        by_item.sums(counts[by_item.values]).astype(np.int64), CANDIDATES_PER_STEP
    ):
        chunk_phrases = by_item.take(np.arange(chunk.start, chunk.stop))
        chunk_matches = matches_by_phrase.take(chunk_phrases.values)
        yield chunk.start + chunk_phrases.owners()[
            chunk_matches.owners()
        ], chunk_matches.values


def _find_phrase_matches(
    postings: _Postings, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the phrase indices, starts and ends of all matches. `terms` has one row per phrase, padded with -1.

    Candidate starts are the rarest term's positions minus its offset in the phrase. They are intersected with
    the offset-adjusted positions of each remaining term, in order of increasing frequency.
    """
    frequencies = np.where(
        terms >= 0, postings.frequencies[terms], np.iinfo(np.int32).max
    )
    offsets = np.argsort(frequencies, axis=1)
    terms_by_frequency = np.take_along_axis(terms, offsets, axis=1)
    for chunk in slice_by_weight(
        frequencies.min(axis=1), max(CANDIDATES_PER_STEP // (slop + 1), 1)
    ):
        rarest_positions = postings.positions(terms_by_frequency[chunk, 0])
        phrase_idx = np.repeat(chunk.start + rarest_positions.owners(), slop + 1)
        start = (
            rarest_positions.values[:, None] - np.arange(slop + 1)
        ).ravel() - offsets[phrase_idx, 0]
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for rank in range(1, terms.shape[1]):
            term = terms_by_frequency[phrase_idx, rank]
            within_slop = (term < 0) | (
                postings.distance_to_next(term, start + offsets[phrase_idx, rank])
                <= slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        yield _filter_ordered_matches(postings, terms, phrase_idx, start, slop)


def _filter_ordered_matches(
    postings: _Postings,
    terms: np.ndarray,
    phrase_idx: np.ndarray,
    start: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, ...]:
    """Keep the candidates whose words appear in phrase order within `slop`, and compute their end positions."""
    end = start
    for offset in range(terms.shape[1]):
        term = terms[phrase_idx, offset]
        end = np.where(term < 0, end, end + postings.distance_to_next(term, end) + 1)
        within_slop = end - start <= offset + 1 + (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        start = start[within_slop]
        end = end[within_slop]
    return phrase_idx, start, end
