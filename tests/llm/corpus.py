"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.operators.frames import create_literal_df

Row = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "fingerprint",
    "key",
    "row",
    "score",
    "spans",
    "kept",
    "size",
    "digest",
    "ids",
    "shard",
    "a.b",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[Row]:
    """Return edge cases: null, empty, blank and very long text, duplicate rows, and duplicate, null or extreme IDs."""
    duplicate_text = random_text(901, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_text(902, 40)),
        (9005, random_text(903, 40)),
        (None, duplicate_text),
        (None, random_text(904, 30)),
        (None, None),
        (-(2**63), "Ünïcode ÉÈ ß 漢字 🙂 a b\x00c"),
        (2**63 - 1, "one"),
        (9006, random_text(905, 40_000)),
        (9007, "x" * 70_000),
        (9008, "la " * 30_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of documents, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def multiset_with_conflicting_columns(rows: Iterable[Row]) -> Counter:
    """Return the expected value of `to_multiset(documents(spark, rows))`."""
    return to_multiset((*row, *CONFLICTING_COLUMNS) for row in rows)


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
