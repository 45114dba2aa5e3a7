"""Substring deduplication across documents using partitioned suffix sorting.

A window is the first `min_bytes` bytes of a suffix of a text. It is a duplicate if its longest previous factor has that
length, and all its bytes are removed. The suffixes of a corpus cannot be sorted on one machine, so they are partitioned:

1. Equal windows have the same anchor, so the suffixes of each anchor can be sorted independently. Consecutive windows
   with one anchor form a run and are shuffled as one row. Runs whose anchor occurs once have no duplicates and are pruned.
2. The suffixes of each anchor are sorted, and their longest previous factors identify the duplicate windows.
3. A skewed anchor with too many runs for one task is sorted in blocks. The first occurrences in each block are then
   compared across blocks in further rounds of sorting, so a substring may have any number of duplicates.

Only exact duplicates of an entire text are detected without sorting, using a digest of the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import (
    Ragged,
    slice_by_weight,
    changes,
    hash_spans,
    merge_spans,
    concat_ranges,
)
from gamesift.llm.documents import (
    KEY_COLUMNS,
    join_results_to_docs,
    select_keyed_texts,
    join_results_by_key,
)
from gamesift.llm.suffixes import find_anchor_changes, longest_previous_factors
from gamesift.llm.tasks import Batches, Columns, map_batches, map_partitions, workspace
from gamesift.operators.frames import union_all
from gamesift.sources.scratch import Workspace, materialize

MIN_BYTES = 100
RUNS_PER_GROUP = 4096
WINDOWS_PER_BLOCK = 1 << 16

_LOCATION_SCHEMA = "doc_id long, fingerprint long, start long, windows long"
_PIECE_SCHEMA = f"{_LOCATION_SCHEMA}, group long, block long, blocks long, text binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, runs_per_group: int = RUNS_PER_GROUP
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the maximal byte `spans` to remove (end exclusive), and the `kept` bytes.

    A byte is removed if it lies in a substring of `min_bytes` bytes (at least 8) that also starts in an earlier document
    or earlier in its own. Occurrences may overlap but never cross documents. A span may split a multibyte character.
    `runs_per_group` bounds a task's memory and does not change the result.
    """
    texts = select_keyed_texts(docs)
    joined = join_results_by_key(texts, _find_spans(texts, min_bytes, runs_per_group))
    return joined.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
        _remove_spans(F.col("text"), F.col("spans"), whole_characters=False).alias(
            "kept"
        ),
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the `repeated_spans` from each document's `text`, along with any character split by a span boundary.

    Documents that become empty are dropped. Texts without duplicate spans, including nulls, are unchanged.
    """
    joined = join_results_to_docs(
        docs, _find_spans(select_keyed_texts(docs), min_bytes, RUNS_PER_GROUP)
    )
    has_no_spans = F.col("spans").isNull()
    text_bytes = F.when(~has_no_spans, F.col("row.text")).cast("binary")
    deduped = joined.withColumn(
        "kept",
        _remove_spans(text_bytes, F.col("spans"), whole_characters=True).cast("string"),
    )
    text = F.when(has_no_spans, F.col("row.text")).otherwise(F.col("kept"))
    # Drop rows with a generator, since a filter would make Spark evaluate the UDF twice per text.
    return deduped.select(
        F.inline(
            F.when(
                has_no_spans | (text != ""),
                F.array(F.col("row").withField("text", text)),
            )
        )
    )


def _find_spans(texts: DataFrame, length: int, runs_per_group: int) -> DataFrame:
    """Return the key and `spans` of each document that contains a duplicate window."""
    if length < 8 or runs_per_group < 2:
        raise ValueError(
            "min_bytes must be at least 8, and a group must hold at least two runs"
        )
    with workspace(texts.sparkSession, "repeats") as scratch:
        duplicate_docs = scratch.keep(
            _find_duplicate_documents(texts, length, scratch), "copies"
        )
        # The intermediate per-run tables are deleted before any text is shuffled.
        with workspace(texts.sparkSession, "anchors") as anchor_scratch:
            candidates = scratch.keep(
                _find_candidate_runs(
                    texts, duplicate_docs, length, runs_per_group, anchor_scratch
                ),
                "runs",
            )
        candidate_texts = (
            _keyed(texts)
            .join(candidates, "key")
            .dropDuplicates(["key"])
            .select("key.*", "text", "runs")
        )
        pieces = map_partitions(
            candidate_texts, partial(_extract_pieces, length), _PIECE_SCHEMA
        )
        duplicate_runs = union_all(
            [duplicate_docs, *_sort_in_rounds(pieces, length, runs_per_group, scratch)]
        )

        runs_by_doc = duplicate_runs.groupBy(*KEY_COLUMNS).agg(
            F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("runs")
        )
        spans = map_batches(
            runs_by_doc,
            partial(_windows_to_spans, length),
            f"doc_id long, fingerprint long, spans {_SPANS_TYPE}",
        )
        return materialize(spans, "repeated-spans")


def _find_duplicate_documents(
    texts: DataFrame, length: int, scratch: Workspace
) -> DataFrame:
    """Return one run covering all windows of each document whose text exactly matches an earlier document's."""
    window_count = (F.length("text") - length + 1).cast("long").alias("windows")
    digests = texts.select(
        *KEY_COLUMNS,
        F.lit(0).cast("long").alias("start"),
        window_count,
        F.md5("text").alias("digest"),
    )
    digests = scratch.keep(digests.where(F.col("windows") > 0).distinct(), "texts")
    first_ids = scratch.keep(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "firsts"
    )
    is_duplicate = ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    return (
        digests.join(first_ids, "digest").where(is_duplicate).drop("digest", "first_id")
    )


def _find_candidate_runs(
    texts: DataFrame,
    duplicate_docs: DataFrame,
    length: int,
    runs_per_group: int,
    scratch: Workspace,
) -> DataFrame:
    """Per non-duplicate document `key`, collect the `runs` whose anchor recurs, with their block index and count."""
    runs = map_partitions(
        texts,
        partial(_generate_runs, length),
        f"{_LOCATION_SCHEMA}, anchor long, recurs boolean",
    )
    recurring_anchors = scratch.keep(
        _find_recurring_anchors(runs).select("anchor"), "anchors"
    )
    candidates = scratch.keep(
        runs.join(recurring_anchors, "anchor", "left_semi"), "suspects"
    )
    candidates = _keyed(candidates).join(_keyed(duplicate_docs), "key", "left_anti")
    # Materialize the counts, since Spark splits a skewed join only if neither side is a pending aggregate.
    anchor_counts = scratch.keep(_find_recurring_anchors(candidates), "rivals")
    num_blocks = F.ceil(F.col("runs") / runs_per_group)
    run = F.struct(
        "start",
        "windows",
        "anchor",
        F.pmod(F.xxhash64("key", "start"), num_blocks),
        num_blocks,
    )
    return (
        candidates.join(anchor_counts, "anchor")
        .groupBy("key")
        .agg(F.collect_set(run).alias("runs"))
    )


def _find_recurring_anchors(runs: DataFrame) -> DataFrame:
    anchor_counts = runs.groupBy("anchor").agg(
        F.count("*").alias("runs"), F.bool_or("recurs").alias("recurs")
    )
    return anchor_counts.where((F.col("runs") > 1) | F.col("recurs")).drop("recurs")


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("key", F.struct(*KEY_COLUMNS)).drop(*KEY_COLUMNS)


def _sort_in_rounds(
    pieces: DataFrame, length: int, runs_per_group: int, scratch: Workspace
) -> Iterator[DataFrame]:
    """Yield each round's duplicate runs. A block forwards each distinct window once, so many blocks can be merged."""
    while True:
        partitioned = pieces.withColumn(
            "group", F.xxhash64("group", "block")
        ).repartition("group")
        results = map_partitions(
            partitioned.sortWithinPartitions("group"),
            partial(_sort_suffixes, length),
            _PIECE_SCHEMA,
        )
        results = scratch.keep(results, "sorted")
        yield results.where(F.isnull("text")).select(*KEY_COLUMNS, "start", "windows")
        merged_blocks = {
            "block": F.floor(F.col("block") / runs_per_group),
            "blocks": F.ceil(F.col("blocks") / runs_per_group),
        }
        pieces = results.where(F.isnotnull("text")).withColumns(merged_blocks)
        if pieces.isEmpty():
            return


def _generate_runs(length: int, batches: Batches) -> Iterator[Columns]:
    """Yield the runs of all texts. In periodic text like 'ababab' the anchor `recurs` within a run of bounded size."""
    for batch in batches:
        texts = Ragged.of_bytes(batch["text"])
        start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
        bounds = np.concatenate([texts.offsets, start_limits])
        for base in range(0, len(texts.values) - length + 1, WINDOWS_PER_BLOCK):
            block = texts.values[base : base + WINDOWS_PER_BLOCK + length - 1]
            num_windows = len(block) - length + 1
            anchor_changes, anchors = find_anchor_changes(block, length)
            starts = np.sort(
                np.concatenate(
                    [
                        anchor_changes,
                        bounds[(bounds > base) & (bounds < base + num_windows)] - base,
                    ]
                )
            )
            window_counts = np.diff(starts, append=num_windows)
            doc_indices = np.searchsorted(texts.offsets, base + starts, "right") - 1
            is_valid = (window_counts > 0) & (base + starts < start_limits[doc_indices])
            starts = starts[is_valid]
            window_counts = window_counts[is_valid]
            doc_indices = doc_indices[is_valid]
            anchors = anchors[np.searchsorted(anchor_changes, starts, "right") - 1]
            first_indices = np.flatnonzero(
                changes(doc_indices, anchors, starts // length)
            )
            yield {
                **_take_key_columns(batch, doc_indices[first_indices]),
                "start": (base + starts - texts.offsets[doc_indices])[first_indices],
                "windows": np.add.reduceat(window_counts, first_indices),
                "anchor": anchors[first_indices],
                "recurs": np.diff(first_indices, append=len(starts)) > 1,
            }


def _extract_pieces(length: int, batches: Batches) -> Iterator[Columns]:
    """Extract the bytes of each candidate run from its text."""
    for batch in batches:
        texts = Ragged.of_bytes(batch["text"])
        fields = [
            pc.list_parent_indices(batch["runs"]),
            *batch["runs"].flatten().flatten(),
        ]
        for offset in range(0, len(fields[0]), RUNS_PER_GROUP):
            doc_indices, starts, window_counts, *group_fields = (
                np.asarray(field[offset : offset + RUNS_PER_GROUP]) for field in fields
            )
            run_bytes = _slice_bytes(
                texts.values,
                texts.offsets[doc_indices] + starts,
                window_counts + length - 1,
            )
            run = {
                **_take_key_columns(batch, doc_indices),
                "start": starts,
                "windows": window_counts,
                "text": run_bytes.to_binary(),
            }
            yield run | dict(zip(("group", "block", "blocks"), group_fields))


def _sort_suffixes(length: int, batches: Batches) -> Iterator[Columns]:
    """Yield the runs of windows whose longest previous factor covers the whole window, with null text.

    If a group is one of several blocks, each remaining window is forwarded as a piece, grouped by its hash.
    """
    for pieces in _rebatch_by_group(batches):
        pieces = pieces.sort_by(
            [(name, "ascending") for name in (*KEY_COLUMNS, "start")]
        )
        ids = pieces["doc_id"]
        doc_ranks = np.cumsum(
            changes(
                *map(
                    np.asarray, (ids.is_null(), ids.fill_null(0), pieces["fingerprint"])
                )
            )
        )
        texts = Ragged.of_bytes(pieces["text"])
        window_counts = np.asarray(pieces["windows"])
        positions = concat_ranges(
            doc_ranks << 32 | np.asarray(pieces["start"]), window_counts
        )
        piece_indices, suffixes = np.repeat(
            np.arange(len(pieces)), window_counts
        ), concat_ranges(texts.offsets[:-1], window_counts)
        is_duplicate = (
            longest_previous_factors(texts.values, suffixes, positions, length)
            >= length
        )

        def build_runs(first_indices: np.ndarray, counts: np.ndarray) -> Columns:
            metadata = {
                name: pieces[name].take(piece_indices[first_indices])
                for name in (*KEY_COLUMNS, "group", "block", "blocks")
            }
            return {
                **metadata,
                "start": positions[first_indices] & 0xFFFFFFFF,
                "windows": counts,
                "text": pa.nulls(len(first_indices)),
            }

        duplicates = np.flatnonzero(is_duplicate)
        run_starts = np.flatnonzero(
            changes(positions[duplicates] - np.arange(len(duplicates)))
        )
        yield build_runs(
            duplicates[run_starts], np.diff(run_starts, append=len(duplicates))
        )
        if len(
            unresolved := np.flatnonzero(
                ~is_duplicate & (np.asarray(pieces["blocks"]) > 1)[piece_indices]
            )
        ):
            window_bytes = _slice_bytes(
                texts.values, suffixes[unresolved], np.full(len(unresolved), length)
            )
            hashes = hash_spans(
                window_bytes.values, window_bytes.offsets[:-1], window_bytes.offsets[1:]
            )
            yield build_runs(unresolved, np.ones_like(unresolved)) | {
                "group": hashes,
                "text": window_bytes.to_binary(),
            }


def _slice_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    return Ragged.of_lengths(data[concat_ranges(starts, sizes)], sizes)


def _rebatch_by_group(batches: Batches) -> Batches:
    """Rebatch pieces, already sorted by group, so that no group is split across batches."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(changes(np.asarray(pieces["group"])))
        for groups in slice_by_weight(
            np.add.reduceat(np.asarray(pieces["windows"]), starts)[:-1],
            WINDOWS_PER_BLOCK,
        ):
            yield pieces[starts[groups.start] : starts[groups.stop]]
        pending = [pieces[starts[-1] :]]
    yield from pending


def _windows_to_spans(length: int, batch: pa.RecordBatch) -> Columns:
    """Merge runs of duplicate windows into the maximal byte spans they cover."""
    doc_indices = np.asarray(pc.list_parent_indices(batch["runs"]))
    starts, window_counts = map(np.asarray, batch["runs"].flatten().flatten())
    doc_offsets = doc_indices << 32
    first_indices, ends = merge_spans(
        doc_offsets + starts, doc_offsets + starts + window_counts + length - 1
    )
    spans = pa.StructArray.from_arrays(
        [starts[first_indices], ends - doc_offsets[first_indices]], ["start", "end"]
    )
    offsets = np.searchsorted(doc_indices[first_indices], np.arange(len(batch) + 1))
    return {
        **_take_key_columns(batch, np.arange(len(batch))),
        "spans": pa.LargeListArray.from_arrays(offsets, spans),
    }


def _take_key_columns(batch: pa.RecordBatch, row_indices: np.ndarray) -> Columns:
    return {name: batch[name].take(row_indices) for name in KEY_COLUMNS}


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of `text` outside `spans`."""

    def remove_from_text(data: bytes, doc_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in doc_spans for bound in span.values()),
            len(data),
        ]
        segments = (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            segment.decode(errors="ignore").encode() if whole_characters else segment
            for segment in segments
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                remove_from_text(data, doc_spans) if doc_spans else data
                for data, doc_spans in pairs
            ],
            pa.binary(),
        )

    return remove_spans_udf(text, spans)
