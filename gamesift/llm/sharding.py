"""Range partitioning of a corpus into shards, minimizing the size of the largest shard.

Rows with the same key form a group that is never split, and each shard is a contiguous key range. Binary search finds
the minimum feasible capacity, where a capacity is feasible if greedily filling shards in key order needs no more than
the requested number of shards. That greedy packing determines the shard boundaries.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.llm.documents import text_bytes
from gamesift.llm.tasks import workspace
from gamesift.operators.frames import create_literal_df
from gamesift.sources.scratch import materialize

BITS_PER_REFINEMENT = 8
BINS_AROUND_BOUNDARY = 3
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
ROW_NUMBER_BITS = 33


def assign_shards(
    df: DataFrame, num_shards: int, key: Column, size: Column, order_by: Column
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive zero-based `slot` in it. Input columns are nested in `row`.

    `key` and `size` are integers; null keys are treated as 0 and sizes are clamped to at least 1. Slots are ordered
    by key and then `order_by`, nulls last; duplicate rows get separate slots. A group that alone determines the
    capacity gets its own shard, and the search is repeated on either side of it. A shard is empty only if there are
    fewer groups than shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.coalesce(key.cast("long"), F.lit(0)).alias("key"),
        F.greatest(size.cast("long"), F.lit(1)).alias("size"),
        order_by.alias("order"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    with workspace(df.sparkSession, "shards") as ws:
        keyed_df = ws.keep(keyed_df, "keyed")
        boundary_keys = _SizeHistogram(keyed_df).first_keys(num_shards)
        sort_cols = ["key", F.asc_nulls_last("order"), "arrival"]
        sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        shard = _count_at_most(boundary_keys, F.col("key")).alias("shard")
        numbered_df = materialize(
            sorted_df.select(
                "row", shard, F.monotonically_increasing_id().alias("number")
            ),
            "shards",
        )
    return _assign_slots(numbered_df)


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Build a manifest of `doc_id`, `size`, `text_crc32`, `shard` and `slot` without shuffling any text.

    A document's size is its byte length plus one separator. Identical texts form a group, with null treated as empty.
    Groups are ordered by text hash, which mixes the sources across shards.
    """
    metadata_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _document_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("key"),
    )
    sharded_df = assign_shards(
        metadata_df, num_shards, F.col("key"), F.col("size"), F.col("doc_id")
    )
    return sharded_df.select(
        "row.doc_id", "row.size", "row.text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write `row` and `slot` to new `shard=N` partition directories, using the same assignment as `shard_documents`."""
    sharded_df = assign_shards(
        docs, num_shards, F.xxhash64(text_bytes()), _document_size(), F.col("doc_id")
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


class _KeyBin(NamedTuple):
    """A histogram bin holding the total size of the rows with keys from `low` to `high`, inclusive."""

    low: int
    high: int
    size: int


class _SizeHistogram:
    """An adaptive histogram of group sizes by key: exact near shard boundaries, aggregated over key ranges elsewhere.

    The search allows a boundary anywhere inside a multi-group bin, so the capacity it finds is a lower bound. Spark
    then refines the bins around the boundaries, and the search is repeated. The bound is tight once every boundary
    is at the start of a single-group bin. The bin count grows with the shard count and the log of the group count.
    """

    def __init__(self, keyed_df: DataFrame):
        self._keyed = keyed_df
        self._set_cells(self._measure(F.shiftright("key", 64 - BITS_PER_REFINEMENT)))

    def first_keys(self, num_shards: int) -> list[int]:
        """Return the first key of every shard except shard 0."""
        bounds = self._edges_around_giants(num_shards)
        while len(bounds) <= num_shards and (
            splittable := [
                span for span in pairwise(bounds) if self._is_divisible(*span)
            ]
        ):
            start, end = max(splittable, key=lambda span: span[1] - span[0])
            bounds = sorted({*bounds, *self._minimax_edges(start, end, 2)})
        return [self._cells[self._cell_at(bound)].low for bound in bounds[1:-1]]

    def _edges_around_giants(self, num_shards: int) -> list[int]:
        """Isolate oversized groups and rebalance the rest by size, so a skewed key does not inflate every shard's capacity."""
        final_bounds = set()
        pending = [(0, self._offsets[-1], num_shards)]
        while pending:
            start, end, num_shards = pending.pop()
            bounds = self._minimax_edges(start, end, num_shards)
            largest_start, largest_end = max(
                pairwise(bounds),
                key=lambda span: span[1] - span[0],
                default=(start, end),
            )
            if len(bounds) <= 2 or self._is_divisible(largest_start, largest_end):
                final_bounds.update(bounds)
                continue
            min_left_shards = bounds.index(largest_start)
            unused_shards = num_shards + 1 - len(bounds)
            left_shards = min(
                range(min_left_shards, min_left_shards + unused_shards + 1),
                key=lambda n: max(
                    (largest_start - start) / max(n, 1),
                    (end - largest_end) / max(num_shards - 1 - n, 1),
                ),
            )
            pending += [
                (start, largest_start, left_shards),
                (largest_end, end, num_shards - 1 - left_shards),
            ]
        return sorted(final_bounds)

    def _minimax_edges(self, start: int, end: int, num_shards: int) -> list[int]:
        """Return the boundary offsets from `start` to `end` that minimize the size of the largest shard."""
        while True:
            infeasible, feasible = 0, end - start
            while feasible - infeasible > 1:
                capacity = (infeasible + feasible) // 2
                if self._fill(start, end, num_shards, capacity)[-1] == end:
                    feasible = capacity
                else:
                    infeasible = capacity
            bounds = self._fill(start, end, num_shards, feasible)
            boundary_bins = [self._cell_at(bound) for bound in bounds[1:-1]]
            if all(map(self._is_group, boundary_bins)):
                return bounds
            self._zoom(boundary_bins)

    def _fill(self, start: int, end: int, num_shards: int, capacity: int) -> list[int]:
        bounds = [start]
        while len(bounds) <= num_shards and bounds[-1] < end:
            limit = min(bounds[-1] + capacity, end)
            bin_idx = self._cell_at(limit)
            bounds.append(
                self._offsets[bin_idx]
                if limit < end and self._is_group(bin_idx)
                else limit
            )
        return bounds

    def _zoom(self, boundary_bins: Sequence[int]) -> None:
        """Refine the bins around the shard boundaries by splitting on the next bits in which their keys differ."""
        nearby_bins = (
            self._cells[max(i - BINS_AROUND_BOUNDARY, 0) : i + BINS_AROUND_BOUNDARY + 1]
            for i in boundary_bins
        )
        bins_to_split = {
            key_bin
            for bins in nearby_bins
            for key_bin in bins
            if key_bin.low < key_bin.high
        }
        prefixes = defaultdict(list)
        for key_bin in bins_to_split:
            suffix_bits = (key_bin.low ^ key_bin.high).bit_length()
            prefixes[suffix_bits].append(key_bin.low >> suffix_bits)
        bin_exprs = []
        for suffix_bits, values in prefixes.items():
            dropped_bits = max(suffix_bits - BITS_PER_REFINEMENT, 0)
            bin_expr = F.shiftleft(F.shiftright("key", dropped_bits), dropped_bits)
            bin_exprs.append(
                F.when(F.shiftright("key", suffix_bits).isin(values), bin_expr)
            )
        self._set_cells(
            [
                *(set(self._cells) - bins_to_split),
                *self._measure(F.coalesce(*bin_exprs)),
            ]
        )

    def _measure(self, bin_expr: Column) -> list[_KeyBin]:
        stats_df = (
            self._keyed.where(bin_expr.isNotNull())
            .groupBy(bin_expr)
            .agg(F.min("key"), F.max("key"), F.sum("size"))
        )
        return [_KeyBin(*stats) for _, *stats in stats_df.collect()]

    def _set_cells(self, bins: list[_KeyBin]) -> None:
        self._cells = sorted(bins)
        self._offsets = list(
            accumulate((key_bin.size for key_bin in self._cells), initial=0)
        )

    def _cell_at(self, offset: int) -> int:
        return bisect_right(self._offsets, offset) - 1

    def _is_group(self, bin_idx: int) -> bool:
        return self._cells[bin_idx].low == self._cells[bin_idx].high

    def _is_divisible(self, start: int, end: int) -> bool:
        bin_idx = self._cell_at(start)
        return self._offsets[bin_idx + 1] < end or not self._is_group(bin_idx)


def _count_at_most(bounds: Sequence[int], value: Column, base_count: int = 0) -> Column:
    """Build a binary search expression that counts how many of the ascending `bounds` are at most `value`."""
    if not bounds:
        return F.lit(base_count)
    mid = len(bounds) // 2
    right_branch = _count_at_most(bounds[mid + 1 :], value, base_count + mid + 1)
    return F.when(
        value < bounds[mid], _count_at_most(bounds[:mid], value, base_count)
    ).otherwise(right_branch)


def _assign_slots(numbered_df: DataFrame) -> DataFrame:
    """Convert row numbers to consecutive slots per shard. Collects fewer rows than partitions and shards combined."""
    numbered_df = numbered_df.withColumn(
        "part", F.shiftright("number", ROW_NUMBER_BITS)
    )
    row_ranges = sorted(
        numbered_df.groupBy("shard", "part")
        .agg(F.min("number"), F.count("*"))
        .collect()
    )
    next_slot, slot_offsets = defaultdict(int), []
    for shard, partition_id, first_number, count in row_ranges:
        slot_offsets.append((shard, partition_id, next_slot[shard] - first_number))
        next_slot[shard] += count
    slot_offsets = create_literal_df(
        numbered_df.sparkSession, slot_offsets, "shard int, part long, shift long"
    )
    joined_df = numbered_df.join(F.broadcast(slot_offsets), ["shard", "part"])
    return joined_df.select(
        "row", "shard", (F.col("number") + F.col("shift")).alias("slot")
    )


def _document_size() -> Column:
    return F.length(text_bytes()).cast("long") + 1
