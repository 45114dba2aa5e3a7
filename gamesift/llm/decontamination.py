"""Benchmark decontamination: find documents that overlap a benchmark to keep test data out of the training set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.llm.documents import (
    KEY_COLUMNS,
    join_results_to_docs,
    join_results_by_key,
)
from gamesift.llm.phrase_index import PhraseIndex
from gamesift.llm.tasks import workspace
from gamesift.sources.scratch import materialize

WINDOW_WORDS = 10


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words covered by a match) and `items` (sorted ids of matching items).

    See `PhraseIndex.search` for the definition of a match. Documents and benchmark items with no words never match.
    Items with a null id count toward `n_hit` but are omitted from `items`.
    """
    with workspace(docs.sparkSession, "contamination") as work:
        index = PhraseIndex.build(docs, work.new_path("index"))
        spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        item_ids = F.sort_array(F.collect_set("item_id"))
        hits = (
            index.search(benchmark, window, slop)
            .groupBy(*KEY_COLUMNS)
            .agg(spans.alias("spans"), item_ids.alias("items"))
        )
        report = join_results_by_key(index.documents(), hits).select(
            "doc_id",
            "n_words",
            F.coalesce(_count_covered_positions(F.col("spans")), F.lit(0)).alias(
                "n_hit"
            ),
            F.coalesce("items", F.array()).alias("items"),
        )
        return materialize(report, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows for which `contamination` finds no match."""
    with workspace(docs.sparkSession, "contamination") as work:
        matches = PhraseIndex.build(docs, work.new_path("index")).search(
            benchmark, window, slop
        )
        contaminated_keys = materialize(
            matches.select(*KEY_COLUMNS).distinct(), "contaminated"
        )
    return join_results_to_docs(docs, contaminated_keys, "left_anti").select("row.*")


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. `spans` must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        newly_covered = max_end - F.greatest(acc["reached"], span["start"])
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reached")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("total"), zero.alias("reached")), merge_span
    )["total"]
