"""Per-column value counts.

Computing exact distinct counts for many columns in one aggregation would duplicate every row once per column,
including nulls. This module emits and counts only the non-null cells. Profiles, learned rules and comparisons
then operate on the distinct values, so an expensive check runs once per value rather than once per row.

High-cardinality columns such as timestamps or IDs have about as many values as rows, and a plain groupBy would hold
all of a task's values in memory. Values are therefore pre-aggregated in fixed-size chunks, and the partial counts are
summed with a partition count that scales with the number of cells.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StructField

from gamesift.functions.logic import exact_column, alias_columns
from gamesift.functions.numbers import number_text, total
from gamesift.operators.frames import create_literal_df, union_all
from gamesift.sources.scratch import materialize

VALUE_KEY = ("column_name", "number", "text")
MAX_EXACT_DOUBLE = 2**53
CHUNK_BYTES = 32 << 20
CELLS_PER_TASK = 1 << 22

TextKey = Callable[[Column], list[Column]]


@dataclass(frozen=True)
class ValueCounts:
    """The `occurrences` of each `VALUE_KEY`, plus a sentinel row with a null column name that holds the row count.

    Numeric columns store their values in `number`; all other columns use `text`.
    """

    frame: DataFrame
    fields: tuple[StructField, ...]

    @property
    def values(self) -> DataFrame:
        return self.frame.dropna(subset="column_name")

    def join_columns(self, per_column_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the values to a DataFrame with one row per column. The broadcast is bounded by the column count."""
        return self.values.join(F.broadcast(per_column_df), "column_name", how)

    def materialized(self) -> "ValueCounts":
        return replace(self, frame=materialize(self.frame, "value-counts"))

    def with_columns(self, **columns: Column) -> "ValueCounts":
        return replace(self, frame=self.frame.withColumns(columns))

    def per_column(self, **aggregates: Column) -> DataFrame:
        """Compute `row_count`, `null_count`, `distinct_count` and `aggregates` per column, including all-null ones."""
        names_df = create_literal_df(
            self.frame.sparkSession,
            [[field.name] for field in self.fields],
            "column_name string",
        )
        aggregates = {
            "filled": total("occurrences"),
            "distinct_count": F.count("occurrences"),
            **aggregates,
        }
        row_count = total(F.when(F.col("column_name").isNull(), F.col("filled")))
        return (
            union_all([self.frame, names_df])
            .groupBy("column_name")
            .agg(*alias_columns(aggregates))
            .agg(
                row_count.alias("row_count"),
                F.collect_list(F.struct("column_name", *aggregates)).alias("columns"),
            )
            .select("row_count", F.inline("columns"))
            .dropna(subset="column_name")
            .withColumn("null_count", F.col("row_count") - F.col("filled"))
            .drop("filled")
        )


def count_values(
    rows: DataFrame,
    columns: Sequence[str],
    text_key: TextKey = lambda text: [text.alias("text")],
) -> ValueCounts:
    """Compute value counts for the given columns. `text_key` returns the grouping columns for a text value."""
    fields = tuple(rows.schema[column] for column in columns)
    return ValueCounts(_count_cells(rows, fields, text_key), fields)


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def value_text() -> Column:
    """Format a counted value as a string for reports."""
    return F.coalesce("text", number_text(F.col("number")))


def unpivot_non_null(
    rows: DataFrame, values: Sequence[Column], *kept: Column | str
) -> DataFrame:
    """Unpivot to one row per non-null value: the `kept` columns, its `position` in `values` and the value as `cell`."""
    return rows.select(
        *kept, F.posexplode(F.array(*values)).alias("position", "cell")
    ).dropna(subset="cell")


def column_name_at_position(names: Sequence[str]) -> Column:
    """Map a `position` from `unpivot_non_null` to its `column_name`, or null if it is out of range."""
    return F.get(F.lit(list(names)).cast("array<string>"), "position").alias(
        "column_name"
    )


def _count_cells(
    rows: DataFrame, fields: Sequence[StructField], text_key: TextKey
) -> DataFrame:
    """Count numeric and text values separately, since they read different columns and numeric keys are smaller."""
    numeric_cols, text_cols = {}, {}
    for field in fields:
        value = exact_column(field.name)
        if isinstance(field.dataType, LongType):
            # Long IDs that could lose precision as doubles are counted as strings.
            is_exact = value.between(-MAX_EXACT_DOUBLE, MAX_EXACT_DOUBLE)
            numeric_cols[field.name] = F.when(is_exact, value.cast("double"))
            text_cols[field.name] = F.when(~is_exact, value.cast("string"))
        elif is_numeric(field):
            numeric_cols[field.name] = value.cast("double")
        else:
            text_cols[field.name] = value.cast("string")

    row_marker = F.lit(0.0)
    null_string = F.lit(None).cast("string")
    row_count = rows.count()
    numeric_counts_df = (
        _count_cells_per_chunk(rows, [*numeric_cols.values(), row_marker], "double")
        .transform(_sum_occurrences, row_count * len(numeric_cols))
        .select(
            column_name_at_position(list(numeric_cols)),
            F.col("cell").alias("number"),
            "occurrences",
        )
    )
    text_counts_df = (
        _count_cells_per_chunk(rows, [*text_cols.values(), null_string], "string")
        .select(column_name_at_position(list(text_cols)), "cell", "occurrences")
        .select("column_name", *text_key(F.col("cell")), "occurrences")
        .transform(_sum_occurrences, row_count * len(text_cols))
        .withColumn(
            "number",
            F.when(
                F.col("column_name").isin(list(numeric_cols)),
                F.col("text").cast("double"),
            ),
        )
    )
    return union_all([numeric_counts_df, text_counts_df])


def _count_cells_per_chunk(
    rows: DataFrame, values: Sequence[Column], cell_type: str
) -> DataFrame:
    """Unpivot like `unpivot_non_null`, but pre-aggregate `occurrences` within chunks of about `CHUNK_BYTES`."""

    def count_chunk(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, column in enumerate(pa.Table.from_batches(chunk).columns):
            if column.null_count < len(column):
                distinct_values, occurrences = (
                    column.drop_null().value_counts().flatten()
                )
                positions = pa.repeat(
                    pa.scalar(position, pa.int32()), len(distinct_values)
                )
                yield pa.record_batch(
                    {
                        "position": positions,
                        "cell": distinct_values,
                        "occurrences": occurrences,
                    }
                )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= CHUNK_BYTES:
                yield from count_chunk(chunk)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield from count_chunk(chunk)

    cells_df = rows.select(
        *(value.alias(f"cell_{position}") for position, value in enumerate(values))
    )
    return cells_df.mapInArrow(
        count_partition, f"position int, cell {cell_type}, occurrences bigint"
    )


def _sum_occurrences(counts: DataFrame, cells: int) -> DataFrame:
    """Sum `occurrences` by all other columns. Each task gets about `CELLS_PER_TASK` values even if all are distinct."""
    keys = [exact_column(name) for name in counts.columns if name != "occurrences"]
    repartitioned_df = counts.repartition(cells // CELLS_PER_TASK + 1, *keys)
    return repartitioned_df.groupBy(*keys).agg(
        total("occurrences").alias("occurrences")
    )
