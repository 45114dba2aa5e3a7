"""Helpers for running NumPy code on size-bounded batches in Spark tasks and storing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gamesift.llm.arrays import Ragged, changes
from gamesift.operators.frames import union_all
from gamesift.session import apply_default_settings
from gamesift.sources.scratch import Workspace

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]

# A worker needs tens of bytes of memory per byte of text in its batch.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
EAGER_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Call `func` once per partition on its non-empty batches. It must yield Arrow-convertible columns by name."""
    apply_default_settings(df.sparkSession, BATCH_SETTINGS)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless `func` to each batch using `map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def group_batches_by_key(
    batches: Batches, key_columns: Sequence[str]
) -> Iterator[tuple[list, Batches]]:
    """Group consecutive rows with the same key, yielding each key and its batch slices."""

    def split_at_key_changes() -> Batches:
        for batch in batches:
            starts = np.flatnonzero(
                changes(*(np.asarray(batch[name]) for name in key_columns))
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    return groupby(
        split_at_key_changes(),
        lambda rows: [rows[name][0].as_py() for name in key_columns],
    )


def cogroup_streamed(
    build_side: DataFrame,
    probe_side: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[pa.RecordBatch, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `func` for each key present on both sides, with all its build rows and a stream of its probe batches.

    Unlike a regular cogroup, only a group's build side must fit in memory, so it does not have to be replicated for
    blocks of probe rows. The key columns must be non-null integers.
    """
    sort_columns = [*key_columns, "is_visitor"]

    def process_groups(batches: Batches) -> Iterator[Columns]:
        build_key, build_batch = None, None
        for (*group_key, is_probe), group_batches in group_batches_by_key(
            batches, sort_columns
        ):
            if not is_probe:
                build_key = group_key
                build_batch = pa.concat_batches(list(group_batches))
            elif group_key == build_key:
                yield from func(build_batch, group_batches)

    combined = union_all(
        side.withColumn("is_visitor", F.lit(tag))
        for tag, side in enumerate([build_side, probe_side])
    )
    return map_partitions(
        combined.repartition(*key_columns).sortWithinPartitions(*sort_columns),
        process_groups,
        schema,
    )


def sum_matrices(
    df: DataFrame, func: Callable[[Batches], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum the per-partition matrices returned by `func`. Spark aggregates them, so only the total is collected."""

    def emit_nonzero_rows(batches: Batches) -> Iterator[Columns]:
        matrix = func(batches)
        rows = np.flatnonzero(matrix.any(axis=1))
        yield {
            "line": rows,
            "cells": Ragged.of_lengths(
                matrix[rows].ravel(), [shape[1]] * len(rows)
            ).to_lists(),
        }

    partial_sums = map_partitions(
        df, emit_nonzero_rows, "line long, cells array<double>"
    )
    cell_sums = F.array(*(F.sum(F.col("cells")[column]) for column in range(shape[1])))
    summed = partial_sums.groupBy("line").agg(cell_sums.alias("cells")).toArrow()
    total = np.zeros(shape)
    total[np.asarray(summed["line"])] = Ragged.of_lists(summed["cells"]).values.reshape(
        -1, shape[1]
    )
    return total


def bounded_sample(df: DataFrame, key_columns: Sequence[str], limit: int) -> DataFrame:
    """Sample at most `limit` rows by key hash. A hash threshold filters out most other rows before the sort."""
    bucket = F.pmod(F.xxhash64(*key_columns), F.lit(max(df.count(), 1)))
    return df.where(bucket < 2 * limit + 100).orderBy(bucket, *key_columns).limit(limit)


def block_writer(blocks: DataFrame) -> DataFrameWriter:
    """Return a writer tuned for multi-megabyte rows. By default, Parquet buffers 100 rows before checking their size."""
    return blocks.write.options(
        **{
            "parquet.page.size.row.check.min": 1,
            "parquet.block.size": 32 << 20,
            "parquet.enable.dictionary": False,
        }
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Provide shared scratch storage for an operator's intermediate results.

    Each step writes a table, after which its shuffle files are no longer needed. Eager shuffle cleanup is enabled
    while the context is active, unless the session already configures it.
    """
    was_unset = spark.conf.get(EAGER_SHUFFLE_CLEANUP, None) is None
    apply_default_settings(spark, {EAGER_SHUFFLE_CLEANUP: "true"})
    try:
        with Workspace(spark, label) as scratch:
            yield scratch
    finally:
        if was_unset:
            spark.conf.unset(EAGER_SHUFFLE_CLEANUP)
