"""Audit verdicts and summaries for the segments and configs served to players."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import first_matching_label, is_true
from gamesift.functions.text import trimmed
from gamesift.operators.frames import (
    broadcast_if_small,
    union_all,
    with_column_evaluated_once,
)

AUDIT_KEY = ("distinct_id", "live_ops_id")


def assign_verdicts(
    served: DataFrame, has_config: Column, mismatches: Column
) -> DataFrame:
    """Assign a `verdict` to each row based on its `expected_segment`, `actual_segment` and config mismatches.

    `mismatches` is an array of (field, expected value, actual value) structs. It is only evaluated, and counted
    as `differences`, for rows whose segment matches and has a config.
    """
    mismatch_count = F.array_size("mismatches")
    verdict_conditions = {
        "segment_mismatch": ~_is_expected_segment(),
        "missing_config": ~has_config,
        "config_mismatch": mismatch_count > 0,
    }
    return with_column_evaluated_once(
        served, "mismatches", F.when(_is_expected_segment() & has_config, mismatches)
    ).select(
        *AUDIT_KEY,
        first_matching_label(verdict_conditions, "match").alias("verdict"),
        mismatch_count.alias("differences"),
        "expected_segment",
        "actual_segment",
        "mismatches",
    )


def apply_segment_only_verdicts(audit: DataFrame) -> DataFrame:
    """Recompute verdicts from the segments only and set the config comparison columns to null."""
    null_columns = {
        name: F.lit(None).cast(audit.schema[name].dataType)
        for name in ("differences", "mismatches")
    }
    return audit.withColumns({"verdict": _segments_only_verdict(), **null_columns})


def combine_audits(audits: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-feature audits and add totals per feature and live-ops id to every row."""
    verdicts = union_all(
        audit.withColumn("feature", F.lit(feature)) for feature, audit in audits.items()
    )
    is_difference = F.col("verdict") != "match"
    totals = verdicts.groupBy("feature", "live_ops_id").agg(
        F.count("*").alias("audited_users"),
        F.count_if(is_difference).alias("differing_users"),
    )
    return verdicts.join(
        broadcast_if_small(totals), ["feature", "live_ops_id"]
    ).withColumns(
        {
            "is_difference": is_difference,
            "segments_only_verdict": _segments_only_verdict(),
        }
    )


def summarize_mismatches(verdicts: DataFrame) -> DataFrame:
    """Count users per field and mismatched value in `combine_audits` output, to locate the config cell to fix."""
    mismatches = verdicts.select(
        "feature", "live_ops_id", "expected_segment", F.inline("mismatches")
    )
    return mismatches.groupBy(*mismatches.columns).agg(F.count("*").alias("users"))


def _is_expected_segment() -> Column:
    return is_true(F.lower(trimmed("actual_segment")) == F.lower("expected_segment"))


def _segments_only_verdict() -> Column:
    return F.when(_is_expected_segment(), "match").otherwise("segment_mismatch")
