"""The curated catalog of warehouse columns."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import first_matching_label
from gamesift.functions.text import is_blank, empty_to_null
from gamesift.functions.times import timestamp_literal
from gamesift.operators.frames import union_all
from gamesift.operators.merging import diff_snapshots, merge_snapshots
from gamesift.operators.ranking import latest_per_key

COLUMN_KEY = ("related_table", "column_name")
# The warehouse is the source of truth for these fields; all others are maintained manually.
SCHEMA_FIELDS = ("column_type", "is_partition", "is_cluster")
CURATED_DEFAULTS = {"is_primary_key": False, "column_description": ""}
CATALOG_COLUMNS = (
    *COLUMN_KEY,
    *SCHEMA_FIELDS,
    *CURATED_DEFAULTS,
    "updated_at",
    "index_space",
)

FLAG_LABELS = {
    "is_partition": "PARTITION",
    "is_cluster": "CLUSTER",
    "is_primary_key": "PRIMARY KEY",
}
NO_DESCRIPTION = "No description provided yet."


def get_latest_entries(catalog_df: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each column."""
    return latest_per_key(catalog_df, COLUMN_KEY, ["catalog_id"])


def merge_schema(
    catalog_df: DataFrame, live_schema_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge the live schema into the stored catalog, recording each column's change type in `change`."""
    old_df = catalog_df.select(*CATALOG_COLUMNS)
    new_df = live_schema_df.select(*CATALOG_COLUMNS)
    updated_at = F.when(
        F.col("change").isin("added", "updated"), timestamp_literal(run_time)
    ).otherwise(F.col("updated_at"))
    return merge_snapshots(
        old_df, new_df, COLUMN_KEY, SCHEMA_FIELDS, CURATED_DEFAULTS
    ).withColumn("updated_at", updated_at)


def vector_changes(embedded_df: DataFrame, synced_df: DataFrame) -> DataFrame:
    """Compare the synced catalog with the schema that each column had when it was embedded.

    Returns the synced fields, the `change` and its `outcome`. Columns without a description are not worth
    embedding and are skipped.
    """
    changes_df = diff_snapshots(embedded_df, synced_df, COLUMN_KEY, SCHEMA_FIELDS)
    fields = (f"new.{name}" for name in synced_df.columns if name not in COLUMN_KEY)
    outcomes = {
        "deleted": F.col("change") == "removed",
        "kept": F.col("change") == "unchanged",
        "skipped": is_blank("column_description"),
    }
    return changes_df.select(
        *COLUMN_KEY,
        *fields,
        "change",
        first_matching_label(outcomes, "embedded").alias("outcome"),
    )


def summarize_refresh(
    changes_df: DataFrame, outcomes_df: DataFrame, **extra_dfs: DataFrame
) -> DataFrame:
    """Count, per table, the column and vector changes from a sync and the rows in each of `extra_dfs`."""
    change_types = {
        "columns_inserted": "added",
        "columns_updated": "updated",
        "columns_deleted": "removed",
    }
    metric_dfs = {
        name: changes_df.where(F.col("change") == change)
        for name, change in change_types.items()
    }
    metric_dfs |= {
        f"vectors_{outcome}": outcomes_df.where(F.col("outcome") == outcome)
        for outcome in ("embedded", "skipped")
    }
    metric_dfs |= extra_dfs
    tagged_df = union_all(
        df.select("related_table", F.lit(name).alias("part"))
        for name, df in metric_dfs.items()
    )
    counts = (F.count_if(F.col("part") == name).alias(name) for name in metric_dfs)
    return tagged_df.groupBy("related_table").agg(
        (~F.bool_or(F.col("part").isin(*change_types))).alias("up_to_date"), *counts
    )


def render_document(kind: str, name: Column, fields: dict[str, Column]) -> Column:
    """Render a catalog entry, such as a column, table, metric or rule, as Markdown. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"**{label}:** "), value) for label, value in fields.items()
    )
    return F.concat_ws("\n", F.concat(F.lit(f"# {kind}: "), name), *lines)


def build_column_documents(entries_df: DataFrame) -> DataFrame:
    """Add the search fields `vector_id`, `title` and `content` to each catalog entry."""
    table = F.col("related_table")
    column = F.col("column_name")
    flags = F.concat_ws(
        ", ", *(F.when(F.col(flag), label) for flag, label in FLAG_LABELS.items())
    )
    fields = {
        "Table": table,
        "Type": F.col("column_type"),
        "Flags": _or_none_label(flags),
        "Description": F.coalesce(
            empty_to_null("column_description"), F.lit(NO_DESCRIPTION)
        ),
    }
    return entries_df.withColumns(
        {
            "vector_id": _vector_id("column", table, column),
            "title": F.format_string("%s (%s)", column, table),
            "content": render_document("Column", column, fields),
        }
    )


def build_table_documents(entries_df: DataFrame) -> DataFrame:
    """Build one search document per table, listing the columns that queries should filter and join on."""
    table = F.col("related_table")

    def format_flagged_columns(flag: str) -> Column:
        return _or_none_label(
            F.array_join(
                F.sort_array(F.collect_set(F.when(F.col(flag), F.col("column_name")))),
                ", ",
            )
        )

    fields = {
        "Columns": F.count("*"),
        "Partitioned by": format_flagged_columns("is_partition"),
        "Clustered by": format_flagged_columns("is_cluster"),
        "Primary key": format_flagged_columns("is_primary_key"),
    }
    return entries_df.groupBy("related_table").agg(
        F.mode("index_space", deterministic=True).alias("index_space"),
        _vector_id("table", table).alias("vector_id"),
        table.alias("title"),
        render_document("Table", table, fields).alias("content"),
    )


def _or_none_label(text: Column) -> Column:
    return F.coalesce(empty_to_null(text), F.lit("None"))


def _vector_id(kind: str, *names: Column) -> Column:
    return F.translate(F.concat_ws("_", F.lit(kind), *names), ".-", "__")
