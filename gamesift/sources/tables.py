"""Versioned Parquet tables written by jobs.

Appends use Spark's standard partitioned write. Jobs also replace rows that they read, such as the fraudster list with
its manually set flags, and an in-place overwrite would lose that data if the job failed midway. A replacement is
therefore written to a new folder and committed with a small manifest listing the folders that make up the table:

    <table>/data/load=<kind>-<run>-<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/<number>.json

A failed replacement leaves the table unchanged, and an existing DataFrame keeps reading its original snapshot. `purge`
deletes unreferenced folders written by the current run; all others are left to the storage retention process. A table
supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gamesift.operators.frames import join_null_safe
from gamesift.operators.merging import upsert
from gamesift.sources.files import Folder

THIS_RUN = uuid4().hex[:12]
# Placeholder run ID in the name of a folder that multiple runs append to.
ANY_RUN = "any"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet stores min/max statistics per row group and page, so smaller ones improve data skipping.
SMALL_PAGE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 4096,
}

# Values of the partition column, or None for the whole table.
Partitions = Iterable | None


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table.

    Each value of `partition`, a date or an integer, gets its own folder. `partition` is either a table column or a
    hidden column computed from the SQL expression `derived_from`. Each write sorts rows within a partition by the
    `clustered_by` columns, so filters on them skip files, row groups and pages. `options` are Parquet writer options.
    """

    partition: str | None = None
    derived_from: str | None = None
    clustered_by: Sequence[str] = ()
    options: Mapping[str, object] = field(default_factory=dict)

    @property
    def value(self) -> Column:
        """The partition value of a row, or null for an unpartitioned table."""
        return F.expr(self.derived_from or self.partition or "NULL::int")

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files, splitting partitions too large for one task.

        Clustered rows are sorted per file. Range partitioning would compute them twice because of its sampling pass.
        """
        return df.hint("rebalance", self.partition) if self.partition else df


@dataclass(frozen=True)
class Version:
    """A table version, consisting of `folders` plus any data appended to `open_load`."""

    number: int
    schema: StructType
    folders: list[str]
    open_load: str | None = None


class Table:
    """A versioned Parquet table. The `screen` transform is applied to all rows before they are written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        screen: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self.screen = screen
        self._data = f"{self.path}/data"
        self._versions = Folder(spark, f"{self.path}/versions")

    @property
    def appended_files(self) -> str:
        """A glob pattern for streaming reads, matching the folders that contain each appended row exactly once."""
        return f"{self._data}/load=appended-*"

    def exists(self) -> bool:
        return self._has_version(1)

    def current(self) -> Version:
        """Return the latest version, using binary search because there may be too many versions to list."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda number: not self._has_version(number),
        )
        manifest = json.loads(self._versions.read_text(f"{first_missing - 1}.json"))
        return Version(
            first_missing - 1,
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
            manifest.get("open_load"),
        )

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return {folder.rpartition("=")[2] for folder in self._live(self.current())}

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values in `df`, or None for an unpartitioned table."""
        if not self.layout.partition:
            return None
        return [value for (value,) in df.select(self.layout.value).distinct().collect()]

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        version = self.current()
        paths = [
            f"{self._data}/{folder}"
            for folder in filter(self._holds_any(partitions), self._live(version))
        ]
        if not paths:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in version.schema)
            )
        reader = self.spark.read.schema(version.schema)
        if self.layout.partition not in version.schema.names:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self._data)
            .parquet(*paths)
            .to(version.schema.toNullable())
        )

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Read the table, or return `initial` if it does not exist yet."""
        return self.read() if self.exists() else initial

    def replace(
        self, df: DataFrame, partitions: Partitions = None, is_gathered: bool = False
    ) -> int:
        """Overwrite the whole table or the given partitions with `df`, and return the number of rows written.

        Set `is_gathered` to skip the shuffle when each task already holds rows from only a few table partitions.
        """
        is_replaced = self._holds_any(partitions)
        previous_version = self._current_or_empty()
        retained_folders = [
            folder for folder in self._live(previous_version) if not is_replaced(folder)
        ]
        schema = (
            _evolve_schema(previous_version.schema, df.schema)
            if retained_folders
            else df.schema
        )
        load_folder = _new_load_folder_name("replaced", THIS_RUN)
        row_count = self._save(df, load_folder, is_gathered)
        if not row_count:
            Folder(self.spark, self._data).remove(load_folder)
        new_folders = self._folders_of(load_folder)
        if unexpected_folders := [
            folder for folder in new_folders if not is_replaced(folder)
        ]:
            raise ValueError(
                f"rows lie outside the partitions being replaced: {unexpected_folders}"
            )
        self._publish(
            Version(previous_version.number + 1, schema, retained_folders + new_folders)
        )
        return row_count

    def create_if_absent(self, initial: DataFrame) -> None:
        if not self.exists():
            self.replace(initial)

    def merge(
        self,
        updates_df: DataFrame,
        keys_df: DataFrame,
        initial: DataFrame | None = None,
    ) -> int:
        """Upsert `updates_df`, replacing the stored rows that match `keys_df`, and return the net change in row count.

        The keys must determine the partition; only the affected partitions are read and rewritten. If the table does
        not exist yet, it is also seeded with the rows of `initial` whose keys are not in `keys_df`.
        """
        if not self.exists():
            return self.replace(
                updates_df if initial is None else upsert(initial, updates_df, keys_df)
            )
        partitions = self.partitions_of(keys_df)
        stored_df = self.read(partitions)
        return (
            self.replace(upsert(stored_df, updates_df, keys_df), partitions)
            - stored_df.count()
        )

    def append(self, df: DataFrame) -> int:
        """Append `df` and return its written row count, creating the table if needed. New columns are null in older rows."""
        previous_version = self._current_or_empty()
        schema = _evolve_schema(previous_version.schema, df.schema)
        folders = previous_version.folders
        load_folder = previous_version.open_load
        if not load_folder or _parse_run_id(load_folder) not in (THIS_RUN, ANY_RUN):
            folders = self._live(previous_version)
            load_folder = _new_load_folder_name(
                "appended", ANY_RUN if load_folder else THIS_RUN
            )
        if (schema, load_folder) != (
            previous_version.schema,
            previous_version.open_load,
        ):
            self._publish(
                Version(previous_version.number + 1, schema, folders, load_folder)
            )
        return self._save(df, load_folder)

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> int:
        """Append only rows with new keys, so reruns are idempotent. The key must determine the partition."""
        if self.exists():
            df = join_null_safe(
                df,
                self.read(self.partitions_of(df)).select(*key_columns),
                key_columns,
                "left_anti",
            )
        return self.append(df)

    def retired_folders(self) -> list[str]:
        """Return the paths the table no longer references: replaced data and orphaned output of failed writes."""
        return [f"{self._data}/{folder}" for folder in self._retired()]

    def purge(self) -> list[str]:
        """Delete the `retired_folders` written by the current run, and return the remaining ones."""
        data_folder = Folder(self.spark, self._data)
        for folder in self._retired():
            if _parse_run_id(folder) == THIS_RUN:
                data_folder.remove(folder)
        return self.retired_folders()

    def _retired(self) -> list[str]:
        live_folders = set(self._live(self.current()))
        live_loads = {folder.partition("/")[0] for folder in live_folders}
        loads = Folder(self.spark, self._data).names()
        all_folders = (
            folder
            for load in loads
            for folder in (self._folders_of(load) if load in live_loads else [load])
        )
        return [folder for folder in all_folders if folder not in live_folders]

    def _has_version(self, number: int) -> bool:
        return self._versions.has_file(f"{number}.json")

    def _current_or_empty(self) -> Version:
        return self.current() if self.exists() else Version(0, StructType(), [])

    def _live(self, version: Version) -> list[str]:
        return version.folders + (
            self._folders_of(version.open_load) if version.open_load else []
        )

    def _folders_of(self, load_folder: str) -> list[str]:
        folder = Folder(self.spark, f"{self._data}/{load_folder}")
        if self.layout.partition:
            return [f"{load_folder}/{partition}" for partition in folder.names()]
        return [load_folder] if folder.exists() else []

    def _holds_any(self, partitions: Partitions) -> Callable[[str], bool]:
        if partitions is None:
            return lambda folder: True
        partition_names = {
            f"{self.layout.partition}={NULL_PARTITION if value is None else value}"
            for value in partitions
        }

        def matches_partition(folder: str) -> bool:
            if "/" not in folder:
                raise ValueError(
                    f"{self.path} is not stored in partitions; rewrite it as a whole first"
                )
            return folder.partition("/")[2] in partition_names

        return matches_partition

    def _publish(self, version: Version) -> None:
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        self._versions.publish_text(f"{version.number}.json", json.dumps(manifest))

    def _save(self, df: DataFrame, load_folder: str, is_gathered: bool = False) -> int:
        layout = self.layout
        df = self.screen(df)
        observation = Observation()
        if layout.derived_from:
            df = df.withColumn(layout.partition, layout.value)
        df = (df if is_gathered else layout.gather(df)).observe(
            observation, F.count("*").alias("rows")
        )
        writer = df.write
        if layout.clustered_by:
            # Sort last, or the writer would add its own sort on the partition column alone.
            writer = df.sortWithinPartitions(
                layout.partition, *layout.clustered_by
            ).write.options(**SMALL_PAGE_OPTIONS)
        writer.options(**layout.options).parquet(
            f"{self._data}/{load_folder}", "append", layout.partition
        )
        return observation.get["rows"]


def _new_load_folder_name(kind: str, run_id: str) -> str:
    return f"load={kind}-{run_id}-{uuid4().hex[:12]}"


def _parse_run_id(folder: str) -> str:
    return folder.split("-")[1]


def _evolve_schema(
    stored_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Return the stored schema extended with any new incoming columns. Raise ValueError if a column's type changes."""
    stored_types = {
        column.name: column.dataType.simpleString() for column in stored_schema
    }
    for column in incoming_schema:
        if (
            column.name in stored_types
            and stored_types[column.name] != column.dataType.simpleString()
        ):
            raise ValueError(
                f"{column.name} is stored as {stored_types[column.name]}, not as {column.dataType}"
            )
    return StructType(
        [
            *stored_schema,
            *(column for column in incoming_schema if column.name not in stored_types),
        ]
    )
