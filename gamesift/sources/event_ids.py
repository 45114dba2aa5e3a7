"""Find which events in a batch are already stored, without scanning all stored IDs.

An ID can be redelivered with any timestamp, so its partition is unknown. An ID index maps the 64-bit hash of every
stored ID to its `event_date`. The index is hash-bucketed and sorted, with a Bloom filter per row group. It only selects
candidate partitions; matches are then verified against the IDs stored there. The result is therefore exact even after
a hash collision, or if a run failed between writing index entries and writing their events. The events table also has
Bloom filters, so a few duplicates do not trigger a full scan of their partitions.
"""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.operators.frames import broadcast_if_small, union_all
from gamesift.sources.scratch import Workspace
from gamesift.sources.tables import Table

MAX_PUSHED_IDS = 10_000
MAX_PUSHDOWN_ID_BYTES = 256
MAX_BROADCAST_IDS = 2_000_000


def build_id_index_entries(events: DataFrame) -> DataFrame:
    return events.select(
        F.xxhash64("event_id").alias("id_hash"),
        F.to_date("event_timestamp").alias("event_date"),
    )


def look_up_id_index_entries(id_index: Table, batch_df: DataFrame) -> DataFrame:
    """Return the index entries that match the hash of an ID in the batch.

    A small batch is pushed down as one filter per bucket, so Parquet can skip row groups using min/max statistics and
    Bloom filters. A larger batch is semi-joined with the index.
    """
    hashes_df = build_id_index_entries(batch_df).select("id_hash").distinct()
    collected_hashes = hashes_df.select(id_index.layout.value, "id_hash").take(
        MAX_PUSHED_IDS + 1
    )
    if len(collected_hashes) > MAX_PUSHED_IDS:
        return id_index.read().join(
            broadcast_if_small(hashes_df, MAX_BROADCAST_IDS), "id_hash", "left_semi"
        )
    literals_by_bucket = defaultdict(list)
    for bucket, id_hash in collected_hashes:
        literals_by_bucket[bucket].append(f"{id_hash}L")
    matched_dfs = (
        id_index.read([bucket]).where(f"id_hash IN ({', '.join(literals)})")
        for bucket, literals in literals_by_bucket.items()
    )
    return union_all([id_index.read([]), *matched_dfs])


def find_existing_ids(
    events: Table, id_index: Table, batch_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each `event_id` in the batch that already exists in `events`. The ID index is built on first use."""
    if not id_index.exists():
        id_index.replace(build_id_index_entries(events.read()))
    index_matches_df = workspace.keep(
        look_up_id_index_entries(id_index, batch_df), "pointers"
    )
    candidate_dates = events.partitions_of(index_matches_df)
    stored_ids_df = events.read(candidate_dates).select("event_id")
    candidate_ids_df = batch_df.select("event_id").join(
        index_matches_df, F.xxhash64("event_id") == F.col("id_hash"), "left_semi"
    )
    return (
        _filter_by_ids(stored_ids_df, candidate_ids_df.distinct())
        if candidate_dates
        else stored_ids_df
    )


def _filter_by_ids(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter `stored` to `ids`, using predicate pushdown for a small set of short IDs and a semi join otherwise."""
    hex_ids = ids.select(
        F.when(F.octet_length("event_id") <= MAX_PUSHDOWN_ID_BYTES, F.hex("event_id"))
    )
    hex_ids = [hex_id for (hex_id,) in hex_ids.take(MAX_PUSHED_IDS + 1)]
    if len(hex_ids) > MAX_PUSHED_IDS or None in hex_ids:
        return stored.join(ids, "event_id", "left_semi")
    literals = ", ".join(f"string(X'{hex_id}')" for hex_id in hex_ids)
    return stored.where(f"event_id IN ({literals})")
