"""Rerank matches and assemble them into the context for each question."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.functions.logic import build_struct
from gamesift.functions.numbers import null_to_zero, ratio
from gamesift.functions.text import null_to_empty
from gamesift.operators.ranking import top_k_per_group

# Takes equal-length batches of questions and passages, and returns a relevance score for each pair.
Scorer = Callable[[Sequence[str], Sequence[str]], ArrayLike]

PASSAGE_FORMAT = "[Context %d - Source: %s, Section: %s, Relevance: %.2f]\n%s\n"
PASSAGE_SEPARATOR = "\n---\n"


def join_texts(
    df: DataFrame, texts_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join questions, passages or contexts to `df` with a sort-merge join, so neither side is broadcast.

    The planner estimates table size from compressed files and assumes 20 bytes per string. Passages repeat and contexts
    are long, so a broadcast estimated at a few megabytes would collect hundreds on the driver.
    """
    return df.join(texts_df.hint("merge"), join_key, how)


def add_lexical_relevance(
    matches: DataFrame, passages: DataFrame, lexical_weight: float = 0.5
) -> DataFrame:
    """Add `relevance`, a weighted average of the vector `score` and the `passage`'s coverage of the `question` terms.

    Embeddings capture the topic but can miss exact terms such as a column name. Coverage is the fraction of the
    question's words found in the passage, weighted by inverse document frequency (IDF) over `passages`, as in BM25.
    """
    doc_frequencies = (
        passages.select(F.explode(_distinct_words("passage")).alias("word"))
        .groupBy("word")
        .count()
    )
    corpus_size = passages.agg(F.count("*")).scalar()
    doc_frequency = null_to_zero("count")
    idf = F.log1p((corpus_size - doc_frequency + 0.5) / (doc_frequency + 0.5))
    question_terms = (
        matches.select("question_id", "question")
        .distinct()
        .select("question_id", F.explode(_distinct_words("question")).alias("word"))
        .join(doc_frequencies, "word", "left")
        .withColumn("term", build_struct(word=F.col("word"), rarity=idf))
        .groupBy("question_id")
        .agg(F.sort_array(F.collect_list("term")).alias("terms"))
    )

    def sum_idf(terms: Column) -> Column:
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term["rarity"])

    matched_terms = F.filter(
        "terms", lambda term: F.array_contains("passage_words", term["word"])
    )
    coverage = null_to_zero(ratio(sum_idf(matched_terms), sum_idf(F.col("terms"))))
    joined_df = join_texts(
        matches.withColumn("passage_words", _distinct_words("passage")),
        question_terms,
        "question_id",
        "left",
    )
    return joined_df.select(
        *matches.columns,
        ((1 - lexical_weight) * F.col("score") + lexical_weight * coverage).alias(
            "relevance"
        )
    )


def add_model_relevance(matches: DataFrame, scorer: Scorer) -> DataFrame:
    """Add `relevance` by scoring each `question` and `passage` pair with a caller-supplied model."""

    @F.arrow_udf("double")
    def score_pairs(questions: pa.Array, passages: pa.Array) -> pa.Array:
        return pa.array(
            np.asarray(
                scorer(questions.to_pylist(), passages.to_pylist()), dtype=np.float64
            )
        )

    return matches.withColumn(
        "relevance", score_pairs(null_to_empty("question"), null_to_empty("passage"))
    )


def most_relevant(matches: DataFrame, keep: int = 5) -> DataFrame:
    """Return the top `keep` matches per question by `relevance`, with their rank in `rerank`."""
    return top_k_per_group(
        matches, ["question_id"], [F.desc("relevance"), "match_rank"], keep, "rerank"
    )


def assemble_contexts(questions: DataFrame, matches: DataFrame) -> DataFrame:
    """Add each question's `passages` count and its `context`: the passages in rank order, each under a header.

    `matches` has a few rows per question, with `match_rank`, `score`, `source`, `section` and `passage`.
    """
    formatted_passage = F.format_string(
        PASSAGE_FORMAT,
        "match_rank",
        "source",
        "section",
        "score",
        null_to_empty("passage"),
    )
    ranked_passages = F.sort_array(
        F.collect_list(build_struct(rank=F.col("match_rank"), text=formatted_passage))
    )
    contexts = matches.groupBy("question_id").agg(
        F.count("*").cast("int").alias("passages"),
        F.array_join(ranked_passages["text"], PASSAGE_SEPARATOR).alias("context"),
    )
    return join_texts(questions, contexts, "question_id", "left").fillna(
        {"passages": 0, "context": ""}
    )


def _distinct_words(text_column: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
