"""Find and remove user references in a table.

Detection is based on column names, so new tables are covered automatically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import exact_column, is_true
from gamesift.functions.numbers import null_to_zero, total
from gamesift.operators.filters import can_broadcast_users

# A row with a user's ID in any of these columns belongs to that user, so the whole row is deleted.
USER_COLUMNS = ("distinct_id", "user_id", "distinct_id_before", "distinct_id_after")
# Profiling and validation tables store scalars or arrays of values from the column named in `column_name`.
PROFILED_VALUE_COLUMNS = ("value", "text")
PROFILED_ARRAY_COLUMNS = ("examples", "invalid_examples", "unseen_values")
# Maps arrays with one element per user to the path of their user IDs. Only matching elements are deleted.
USER_ID_ARRAY_PATHS = {
    "distinct_ids": "distinct_ids",
    "sample_events": "sample_events.distinct_id",
}
# JSON array columns whose elements are aligned by index with one of those arrays.
ALIGNED_JSON_COLUMNS = {"distinct_ids": "body"}


def has_user_id_columns(columns: Sequence[str]) -> bool:
    return bool(_user_id_columns(columns) or _user_id_arrays(columns))


def mask_user_ids_except(df: DataFrame, users: DataFrame) -> DataFrame:
    """Set `distinct_id` to null unless it is in `users`, which must be deduplicated and small enough to broadcast.

    A per-user aggregation then puts all other users in one group instead of shuffling a row for each.
    """
    retained_ids = F.broadcast(users.select(F.col("distinct_id").alias("_kept")))
    joined = df.join(retained_ids, F.col("distinct_id") == F.col("_kept"), "left")
    return joined.withColumn("distinct_id", F.col("_kept")).drop("_kept")


def count_user_references(
    df: DataFrame, users: DataFrame, partition: Column, can_broadcast: bool = False
) -> DataFrame:
    """Return one row with the total `rows`, the number of `users` referenced and the `partitions` they appear in.

    `users` must be deduplicated.
    """
    id_arrays = (
        F.coalesce(id_array, F.array())
        for id_array in _user_id_arrays(df.columns).values()
    )
    ids = F.concat(F.array(*_user_id_columns(df.columns)), *id_arrays)
    references = df.select(
        partition.alias("partition"),
        F.posexplode_outer(ids).alias("place", "distinct_id"),
    )
    reference_counts = (
        (mask_user_ids_except(references, users) if can_broadcast else references)
        .groupBy("partition", "distinct_id")
        .agg(F.count_if(null_to_zero("place") == 0).alias("rows"))
        .join(
            users.select("distinct_id", F.col("distinct_id").alias("found")),
            "distinct_id",
            "left",
        )
    )
    # collect_set skips nulls, so wrap the value in a struct to preserve a null partition.
    matched_partitions = F.collect_set(
        F.when(F.isnotnull("found"), F.struct("partition"))
    )["partition"]
    return reference_counts.agg(
        total("rows").alias("rows"),
        F.count_distinct("found").alias("users"),
        matched_partitions.alias("partitions"),
    )


def remove_user_references(df: DataFrame, users: DataFrame) -> DataFrame:
    """Remove rows and array elements that reference any of the users. IDs match exactly, and nulls never match."""
    if not has_user_id_columns(df.columns):
        return df
    ids_to_delete = users.select(F.col("distinct_id").alias("_gone"))
    columns = df.columns
    if can_broadcast_users(users):
        ids_to_delete = F.broadcast(ids_to_delete)
    for user_id in _user_id_columns(columns):
        df = df.join(ids_to_delete, user_id == F.col("_gone"), "left_anti")
    for name, ids in _user_id_arrays(columns).items():
        exploded_ids = (
            df.select(ids.alias("_ids"))
            .distinct()
            .withColumn("_gone", F.explode("_ids"))
        )
        matched_ids = (
            exploded_ids.join(ids_to_delete, "_gone", "left_semi")
            .groupBy("_ids")
            .agg(F.collect_set("_gone").alias("_found"))
        )
        redacted_columns = {name: _remove_matched_items(F.col(name))}
        if (json_column := ALIGNED_JSON_COLUMNS.get(name)) in columns:
            json_items = F.array_join(
                _remove_matched_items(F.from_json(json_column, "array<string>")), ","
            )
            redacted_columns[json_column] = F.when(
                F.isnull("_found"), F.col(json_column)
            ).otherwise(F.format_string("[%s]", json_items))
        df = (
            df.withColumn("_ids", ids)
            .join(matched_ids, "_ids", "left")
            .withColumns(redacted_columns)
            .drop("_ids", "_found")
        )
    return df.select(*map(exact_column, columns))


def _user_id_columns(columns: Sequence[str]) -> list[Column]:
    direct_id_columns = [
        F.col(name).cast("string") for name in USER_COLUMNS if name in columns
    ]
    return direct_id_columns + list(
        _profiled_user_id_columns(columns, PROFILED_VALUE_COLUMNS).values()
    )


def _user_id_arrays(columns: Sequence[str]) -> dict[str, Column]:
    return {
        name: F.col(id_path)
        for name, id_path in USER_ID_ARRAY_PATHS.items()
        if name in columns
    } | _profiled_user_id_columns(columns, PROFILED_ARRAY_COLUMNS)


def _profiled_user_id_columns(
    columns: Sequence[str], candidate_columns: Sequence[str]
) -> dict[str, Column]:
    present_columns = (
        name
        for name in candidate_columns
        if name in columns and "column_name" in columns
    )
    return {
        name: F.when(F.col("column_name").isin(*USER_COLUMNS), F.col(name))
        for name in present_columns
    }


def _remove_matched_items(items: Column) -> Column:
    return F.filter(
        items,
        lambda _, index: ~is_true(F.array_contains("_found", F.get("_ids", index))),
    )
