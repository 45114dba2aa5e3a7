"""Helpers for keying documents and joining operator results back to the input rows."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids may be duplicated or null, so the document key includes a hash of the text.
KEY_COLUMNS = ("doc_id", "fingerprint")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which gives the same result and is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `fingerprint` and `text` (as bytes) for each row."""
    return docs.select(*_key_columns(), text_bytes().alias("text"))


def join_results_to_docs(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results`, which must have at most one row per key, to the input documents.

    The input row is nested in the `row` struct and its join key in the `key` struct to avoid column name collisions.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct(*_key_columns()).alias("key")
    )
    return keyed_docs.join(
        results.withColumn("key", F.struct(*KEY_COLUMNS)).drop(*KEY_COLUMNS), "key", how
    )


def join_results_by_key(keyed_docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results` to rows that already have the key columns."""
    docs, results = (
        df.withColumn("key", F.struct(*KEY_COLUMNS)) for df in (keyed_docs, results)
    )
    return docs.join(results.drop(*KEY_COLUMNS), "key", "left").drop("key")


def earliest(*extra_columns: str) -> Column:
    """Aggregate to the minimum struct of `doc_id` and `extra_columns`, ordering null ids last."""
    return F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *extra_columns)
    ).dropFields("unnamed")


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("fingerprint"),
    ]
