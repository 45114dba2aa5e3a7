"""Hard negative mining for contrastive triplets: find rows of another label that score almost as high as a positive.

Vectors are quantized to fixed point, so scores are exact integers and ties are machine-independent. Rows are
partitioned into bounded-size shards (the `shelf` column), first by label to find positives and then by vector length
to find negatives. Each shard is indexed once and the anchors are streamed against it. An anchor skips shards whose
vectors are too short to reach its minimum score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import Ragged
from gamesift.llm.length_buckets import (
    TOLERANCE,
    ROWS_PER_BUCKET,
    Anchor,
    LengthBucketIndex,
)
from gamesift.llm.tasks import Batches, Columns, cogroup_streamed, workspace
from gamesift.operators.frames import broadcast_if_small, with_column_evaluated_once
from gamesift.operators.ranking import first_per_key, top_k_per_group
from gamesift.sources.scratch import Workspace, materialize

# The inner product of two vectors shorter than this fits in a long.
MAX_LENGTH = 2**31
LENGTH_BUCKETS_PER_DOUBLING = 4


@dataclass(frozen=True)
class MiningSettings:
    """Mining parameters. A negative must score between `least_percent` percent and 100% of its positive's score.

    Components are multiplied by `scale` before they are floored. `values_per_shelf` limits the shard size to bound
    task memory and does not affect the result.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: int = 256
    values_per_shelf: int = 1 << 21

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.values_per_shelf) < 1:
            raise ValueError("counts, the scale and the shelf size must be positive")
        if not 0 <= self.least_percent <= 100:
            raise ValueError("least_percent must lie between 0 and 100")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Find each anchor's top positives (other rows, same label) and their top hard negatives (different label).

    `embeddings` has `vec_id`, `embedding` and a `label` of any type. The result has `anchor_id`, `positive_id`,
    `rank` (1-based), `negative_id`, `positive_score` and `negative_score`. Matches are ranked by descending score,
    then ascending id. A positive with no hard negative produces no rows, and empty input produces an empty result.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if its quantized
    length reaches `MAX_LENGTH`. Zero and empty vectors score 0. Only vectors of the same dimension are compared. Rows
    are deduplicated by id, keeping the first by label and vector. Other columns are only used by `is_anchor`.
    """
    with workspace(embeddings.sparkSession, "hard-negatives") as work:
        vectors = work.keep(
            _quantize_embeddings(embeddings, is_anchor, settings.scale), "vectors"
        )
        by_label = vectors.withColumns(
            {"pool": F.xxhash64(F.size("vector"), "label"), "tag": F.col("vec_id")}
        )
        full_score_range = {
            "lows": F.lit([-(MAX_LENGTH**2)]),
            "highs": F.lit([MAX_LENGTH**2]),
        }
        anchors = by_label.where("is_anchor").withColumns(full_score_range)
        top_matches = _find_top_matches(
            by_label, anchors, settings.positives, settings.values_per_shelf, work
        )
        positives = top_matches.select(
            "anchor_id", F.col("rank") - 1, "vec_id", "score"
        )
        positives = work.keep(
            positives.toDF("anchor_id", "band", "positive_id", "positive_score"),
            "positives",
        )

        vectors = vectors.withColumn("tag", F.xxhash64("label"))
        by_length = vectors.withColumn(
            "pool", F.xxhash64(F.size("vector"), _length_bucket(F.col("length")))
        )
        anchors = _assign_candidate_pools(
            vectors.join(
                _compute_score_bands(positives, settings.least_percent), "vec_id"
            )
        )
        negatives = _find_top_matches(
            by_length, anchors, settings.negatives, settings.values_per_shelf, work
        )
        triplets = negatives.join(positives, ["anchor_id", "band"]).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        return materialize(triplets, "triplets")


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows with an integer `vector` and its `length`. An invalid component makes the length null."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_LENGTH, F.floor(scaled))

    df = embeddings.select(
        F.col("vec_id").cast("long"), "label", is_anchor.alias("is_anchor"), "embedding"
    )
    df = with_column_evaluated_once(
        df.dropna(subset="vec_id"), "vector", F.transform("embedding", quantize)
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    valid_df = df.withColumn("length", length).where(
        F.isnotnull("label") & (F.col("length") < MAX_LENGTH)
    )
    return first_per_key(
        valid_df.drop("embedding"), ["vec_id"], ["label", "vector", F.desc("is_anchor")]
    )


def _compute_score_bands(positives: DataFrame, min_percent: int) -> DataFrame:
    """Compute each anchor's hard negative score bounds, `lows` and `highs`, with one entry per positive by rank."""
    highs = F.sort_array(F.collect_list("positive_score"), asc=False)
    lows = F.transform(
        "highs",
        lambda score: F.ceil(score.cast("decimal(20)") * min_percent / 100).cast(
            "long"
        ),
    )
    return (
        positives.groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(highs.alias("highs"))
        .withColumn("lows", lows)
    )


def _assign_candidate_pools(anchors: DataFrame) -> DataFrame:
    min_length = (
        F.array_min("lows") / F.greatest("length", F.lit(1.0)) * (1 - TOLERANCE)
    )
    buckets = F.explode(
        F.sequence(_length_bucket(min_length), _length_bucket(F.lit(MAX_LENGTH)))
    )
    return anchors.withColumn("pool", buckets).withColumn(
        "pool", F.xxhash64(F.size("vector"), "pool")
    )


def _length_bucket(length: Column) -> Column:
    return F.floor(
        F.log2(F.greatest(length, F.lit(1.0))) * LENGTH_BUCKETS_PER_DOUBLING + 0.5
    )


def _find_top_matches(
    rows: DataFrame,
    anchors: DataFrame,
    count: int,
    values_per_shard: int,
    work: Workspace,
) -> DataFrame:
    """Rank the top `count` rows per anchor and `band` from the anchor's pools, excluding rows that share its `tag`."""
    shards_for_memory = F.ceil(F.sum(F.size("vector") + 1) / values_per_shard)
    parallelism = F.lit(rows.sparkSession.sparkContext.defaultParallelism)
    shards_for_parallelism = F.least(
        F.ceil(F.count("*") / ROWS_PER_BUCKET), parallelism
    )
    pools = rows.groupBy("pool").agg(
        F.greatest(shards_for_memory, shards_for_parallelism).alias("shelves")
    )
    pools = broadcast_if_small(work.keep(pools, "pools"))

    common_columns = ["pool", "vec_id", "tag", "vector"]
    assigned_shard = F.pmod(F.xxhash64("vec_id"), F.col("shelves")).alias("shelf")
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shelves") - 1)).alias("shelf")
    matches = cogroup_streamed(
        rows.join(pools, "pool").select(*common_columns, assigned_shard),
        anchors.join(pools, "pool").select(
            *common_columns, all_shards, "lows", "highs"
        ),
        ["pool", "shelf"],
        partial(_search_candidates, count),
        "anchor_id long, band long, vec_id long, score long",
    )
    return top_k_per_group(
        matches, ["anchor_id", "band"], [F.desc("score"), "vec_id"], count
    )


def _search_candidates(
    count: int, rows: pa.RecordBatch, anchors: Batches
) -> Iterator[Columns]:
    vectors = Ragged.of_lists(rows["vector"])
    matrix = vectors.values.reshape(len(rows), vectors.lengths[0])
    index = LengthBucketIndex(
        np.asarray(rows["vec_id"]), np.asarray(rows["tag"]), matrix
    )
    for batch in anchors:
        list_columns = (
            Ragged.of_lists(batch[name]) for name in ("vector", "lows", "highs")
        )
        matches = [
            (anchor_id, *match)
            for anchor_id, tag, vector, lows, highs in zip(
                batch["vec_id"].tolist(), batch["tag"].tolist(), *list_columns
            )
            for match in index.best_in_bands(Anchor(vector), tag, lows, highs, count)
        ]
        if matches:
            yield dict(zip(("anchor_id", "band", "vec_id", "score"), zip(*matches)))
