"""Deterministic sampling of events by app version, for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import exact_column
from gamesift.functions.numbers import number_text
from gamesift.operators.events import PURCHASE, event_millis, is_event
from gamesift.operators.frames import union_all
from gamesift.operators.ranking import top_k_per_group
from gamesift.sources.scratch import materialize

SAMPLE_MODES = ("plain", "keep_purchases")


def sample_versions(
    events_df: DataFrame,
    versions: Sequence[float],
    sample_size: int = 10_000,
    modes: Sequence[str] = SAMPLE_MODES,
) -> DataFrame:
    """Sample up to `sample_size` distinct events per version and `sample_mode`.

    Each event is tagged with its `source_version` and `sample_type`. Events are selected by a hash of their
    timestamp, so the sample is deterministic. Purchases are too rare to be sampled reliably, so
    'keep_purchases' adds all of them on top of the sample.
    """
    if unknown_modes := set(modes) - set(SAMPLE_MODES):
        raise ValueError(
            f"unknown sample modes {sorted(unknown_modes)}; choose from {SAMPLE_MODES}"
        )
    events_df = events_df.where(F.col("version_float").isin(list(versions)))
    ids_df = events_df.select(
        "event_id",
        "version_float",
        "res_timestamp",
        is_event(PURCHASE).alias("is_purchase"),
    )
    divisors_df = ids_df.groupBy("version_float").agg(
        F.ceil(F.count_distinct("event_id") / sample_size).alias("divisor")
    )
    time_hash = F.conv(
        F.substring(F.md5(event_millis().cast("string")), 1, 15), 16, 10
    ).cast("bigint")
    is_sampled = F.col("hash") % F.col("divisor") == 0
    is_retained_purchase = F.col("is_purchase") & (
        F.col("sample_mode") == "keep_purchases"
    )
    # Safe to broadcast: at most one row per requested version.
    candidates_df = (
        ids_df.join(F.broadcast(divisors_df), "version_float")
        .withColumn("hash", time_hash)
        .where(is_sampled)
        .distinct()
    )
    candidates_df = materialize(candidates_df, "sample").withColumn(
        "sample_mode", F.explode(F.lit(list(modes)))
    )
    strata = ["sample_mode", "version_float"]
    order_by = ["hash", "event_id"]
    sampled_df = top_k_per_group(
        candidates_df.where(~is_retained_purchase), strata, order_by, sample_size
    )
    sampled_df = sampled_df.select(
        "event_id", "sample_mode", F.lit("sampled").alias("sample_type")
    )
    # Broadcast the sampled IDs (bounded by `sample_size`) to avoid shuffling the wide log. Purchases need no join.
    sample_dfs = [events_df.join(F.broadcast(sampled_df), "event_id")]
    if "keep_purchases" in modes:
        tags = {
            "sample_mode": F.lit("keep_purchases"),
            "sample_type": F.lit("purchase"),
        }
        sample_dfs.append(events_df.where(is_event(PURCHASE)).withColumns(tags))
    version = number_text(F.col("version_float")).alias("source_version")
    return (
        union_all(sample_dfs)
        .distinct()
        .select(
            *map(exact_column, events_df.columns), "sample_mode", version, "sample_type"
        )
    )
