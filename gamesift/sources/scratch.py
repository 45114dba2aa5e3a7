"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gamesift.sources.files import TemporaryFolder


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    return TemporaryFolder(spark, base_dir, f"gamesift-{label}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to Parquet and return a DataFrame that reads them back.

    This truncates lineage and gives the planner accurate size statistics, so it can broadcast a small result.
    """
    return _write_and_read_back(
        rows, f"{create_scratch_folder(rows.sparkSession, label).path}/rows"
    )


@contextmanager
def stage(
    rows: DataFrame, keep: Column, **counted: Column
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Materialize the rows matching `keep` for a `with` block, and count the input rows matching each condition.

    Counts observed before a shuffle instead would be lost if the optimizer pruned an empty branch, and
    inflated if a stage were retried.
    """
    observation = Observation()
    folder = create_scratch_folder(rows.sparkSession, "staged")
    observed_df = rows.observe(
        observation,
        *(F.count_if(condition).alias(name) for name, condition in counted.items()),
    )
    try:
        yield _write_and_read_back(
            observed_df.where(keep), f"{folder.path}/rows"
        ), observation.get
    finally:
        folder.discard()


class Workspace:
    """A context manager that stores intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_scratch_folder(spark, label)
        self._numbers = count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def new_path(self, label: str) -> str:
        return f"{self._folder.path}/{next(self._numbers)}-{label}"

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize `rows` for the duration of the `with` block. See `materialize`."""
        return _write_and_read_back(rows, self.new_path(label))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
