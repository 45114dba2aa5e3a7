"""Test helpers for inspecting Parquet scan metrics and partition files."""

from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame

from gamesift.session import temporarily
from gamesift.sources.tables import Table


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the row count of its Parquet scans, before Spark's post-scan filters."""
    with temporarily(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    leaves = _iter_scala_seq(
        executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    )
    return sum(
        leaf.metrics().apply("numOutputRows").value()
        for leaf in leaves
        if "parquet" in leaf.nodeName()
    )


def files_by_partition(table: Table) -> dict[str, set[str]]:
    files = {}
    for file in table.read().inputFiles():
        files.setdefault(Path(file).parent.name.partition("=")[2], set()).add(file)
    return files


def changed_partitions(table: Table, before: dict[str, set[str]]) -> set[str]:
    """Return the partitions whose files changed since an earlier `files_by_partition` snapshot."""
    after = files_by_partition(table)
    return {
        partition
        for partition in {*before, *after}
        if before.get(partition) != after.get(partition)
    }


def _iter_scala_seq(sequence) -> Iterator:
    return (sequence.apply(index) for index in range(sequence.size()))
