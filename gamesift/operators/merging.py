"""Updates, deletes and merges as DataFrame transformations that return the resulting table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import all_of, any_of, first_matching_label, is_true
from gamesift.operators.frames import join_null_safe, union_all


def with_missing_columns(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Add the columns of `reference` that are missing from `df`, as nulls of the same type."""
    missing_fields = [
        field for field in reference.schema if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where the condition is true. Rows where it is null are kept."""
    return df.where(~is_true(condition))


def upsert(target: DataFrame, incoming: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace the target rows matching `keys` with the incoming rows. Keys with no incoming rows are deleted."""
    return union_all(
        [join_null_safe(target, keys, keys.columns, "left_anti"), incoming]
    )


def update_by_key(
    target: DataFrame, patches: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply each patch's non-null values to the target rows with the same key. Expects at most one patch per key."""
    value_columns = [column for column in patches.columns if column not in key]
    target = with_missing_columns(target, patches)
    joined = target.join(
        patches.select(*key, F.struct(*value_columns).alias("_patch")),
        list(key),
        "left",
    )
    updates = {
        column: F.coalesce(F.col("_patch")[column], column) for column in value_columns
    }
    return joined.withColumns(updates).select(*target.columns)


def backfill_columns(
    target: DataFrame, dimension: DataFrame, key: Sequence[str], flag_column: str
) -> DataFrame:
    """Backfill incomplete rows from a dimension table with one row per key, adding any missing columns.

    A row with a null in any dimension column has all of those columns overwritten, provided the matching
    dimension row has at least one non-null value. `flag_column` records whether the row was backfilled.
    """
    value_columns = [column for column in dimension.columns if column not in key]
    target = with_missing_columns(target, dimension)
    lookup = dimension.dropna(how="all", subset=value_columns).select(
        *key, F.struct(*value_columns).alias("_known")
    )
    should_backfill = F.col("_known").isNotNull() & any_of(
        F.col(column).isNull() for column in value_columns
    )
    updates = {
        column: F.when(F.col(flag_column), F.col("_known")[column]).otherwise(
            F.col(column)
        )
        for column in value_columns
    }
    return (
        target.join(lookup, list(key), "left")
        .withColumn(flag_column, should_backfill)
        .withColumns(updates)
        .select(*target.columns, flag_column)
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Compare two snapshots that have unique, non-null keys.

    Returns the key, each side's full row as the structs `old` and `new`, and `change`: 'added', 'removed',
    'updated' if a tracked column differs, otherwise 'unchanged'.
    """
    old_rows = old.select(*key, F.struct("*").alias("old"))
    new_rows = new.select(*key, F.struct("*").alias("new"))
    is_unchanged = all_of(
        F.col("old")[column].eqNullSafe(F.col("new")[column]) for column in tracked
    )
    change_type = first_matching_label(
        {
            "added": F.col("old").isNull(),
            "removed": F.col("new").isNull(),
            "unchanged": is_unchanged,
        },
        "updated",
    )
    return old_rows.join(new_rows, list(key), "full_outer").withColumn(
        "change", change_type
    )


def merge_snapshots(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Update the tracked columns of `old` from `new`, preserving its untracked, curated columns.

    For added keys, untracked columns use `defaults`, falling back to the values in `new`. Removed keys are
    returned unchanged; filter out rows whose `change` is 'removed' to get the new table.
    """
    is_added = F.col("change") == "added"
    is_removed = F.col("change") == "removed"

    def merge_column(column: str) -> Column:
        old_value = F.col("old")[column]
        new_value = F.col("new")[column]
        if column in key:
            return F.col(column)
        if column in tracked:
            return F.when(is_removed, old_value).otherwise(new_value)
        return F.when(is_added, F.lit(defaults.get(column, new_value))).otherwise(
            old_value
        )

    changes = diff_snapshots(old, with_missing_columns(new, old), key, tracked)
    return changes.select(
        *(merge_column(column).alias(column) for column in old.columns), "change"
    )
