"""Shared constants and helpers for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gamesift.sources.inputs import Inputs
from gamesift.sources.warehouse import Warehouse

# The start of the raw tables' history, and the default as-of time (`now`) for queries.
HISTORY_START = datetime(2025, 1, 1, tzinfo=UTC)
NOW = datetime(2026, 1, 20, 12, tzinfo=UTC)


def set_up_trial_run(spark: SparkSession, data_dir: str) -> tuple[Inputs, Warehouse]:
    """Return the inputs and an empty temporary warehouse for a job run."""
    return Inputs(spark, data_dir), Warehouse.temporary(spark)


def cast_amounts_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all monetary arithmetic is complete."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
