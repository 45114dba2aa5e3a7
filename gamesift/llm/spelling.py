"""Group rare spelling variants with their canonical spelling.

Two words are neighbors if their edit distance is exactly one inserted, deleted or replaced code point. Spark counts
the words, partitions their frequency-vector trie into subtrees that fit in a task, and routes each word to the few
subtrees its search can reach. Every step after the count runs on distinct words, so frequent words cost no more than
rare ones.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import to_code_points
from gamesift.llm.count_trie import (
    NUM_LETTER_GROUPS,
    Subtree,
    compute_path_nodes,
    route_searches,
)
from gamesift.llm.documents import ascii_lower
from gamesift.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    cogroup_streamed,
    workspace,
)
from gamesift.operators.frames import broadcast_if_small
from gamesift.sources.scratch import Workspace, materialize

LETTER_PATTERN = "[A-Za-z\u00c0-\u00ff]"
MIN_LENGTH = 7
WORDS_PER_SUBTREE = 50_000


def extract_corpus_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` Latin-1 letters, lowercasing A to Z.

    Null and empty texts produce no words. Duplicate rows each contribute their own.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", ascii_lower(F.col("word"))
    )


def group_spellings(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    words_per_subtree: int = WORDS_PER_SUBTREE,
) -> DataFrame:
    """Map each word to its canonical spelling, given one row per `word` occurrence (see `extract_corpus_words`).

    Returns one row per distinct word with at least `min_length` code points and a count `n` of at least `min_count`.
    `n_near` is its number of neighbors. `form` is the most frequent neighbor, with ties broken by ascending code-point
    order, provided that its count `form_n` is at least `dominance` times `n`; otherwise both are null. `root` is the
    last word in the chain of `form` links, or the word itself if it has no form.

    Null words and other columns are ignored, words may have any length, and empty input produces no rows.
    `words_per_subtree` bounds task memory and does not affect the result.
    """
    if dominance < 2 or min_length < 1:
        raise ValueError(
            "a form must be at least twice as frequent as its variant, and a word cannot be empty"
        )
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    with workspace(words.sparkSession, "spelling") as scratch:
        vocabulary = scratch.keep(
            counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)),
            "words",
        )
        symmetric_pairs = F.stack(
            F.lit(2), "word", "n", "other", "other_n", "other", "other_n", "word", "n"
        )
        pairs = _find_similar_pairs(vocabulary, words_per_subtree, scratch)
        candidate = F.struct((-F.col("other_n")).alias("rarity"), "other")
        neighbor_stats = (
            pairs.select(symmetric_pairs.alias(*pairs.columns))
            .groupBy("word")
            .agg(
                F.count("*").alias("n_near"),
                F.min(
                    F.when(F.col("other_n") >= dominance * F.col("n"), candidate)
                ).alias("best"),
            )
        )
        word_forms = vocabulary.join(neighbor_stats, "word", "left").select(
            "word",
            F.col("best.other").alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            (-F.col("best.rarity")).alias("form_n"),
        )
        resolved = _resolve_roots(scratch.keep(word_forms, "forms"), dominance, scratch)
        return materialize(
            resolved.select("word", "form", "root", "n", "n_near", "form_n"),
            "spellings",
        )


def _find_similar_pairs(
    vocabulary: DataFrame, max_words: int, scratch: Workspace
) -> DataFrame:
    """Return each pair of words at edit distance one, without duplicates.

    A leaf with more than `max_words` words is split into blocks, and its queries are replicated to every block.
    """
    partial_counts = map_partitions(
        vocabulary.select("word"), _count_paths, "depth long, node long, words long"
    )
    sizes = scratch.keep(
        partial_counts.groupBy("depth", "node").agg(F.sum("words").alias("words")),
        "subtrees",
    )
    max_sizes = sizes.groupBy("depth").agg(F.max("words")).collect()
    depth = min(
        (depth for depth, size in max_sizes if size <= max_words),
        default=NUM_LETTER_GROUPS,
    )
    oversized = sizes.where((F.col("depth") == depth) & (F.col("words") > max_words))
    oversized = broadcast_if_small(
        oversized.select("node", F.ceil(F.col("words") / max_words).alias("blocks"))
    )
    num_blocks = F.coalesce("blocks", F.lit(1))

    build_side = map_batches(
        vocabulary, partial(_assign_nodes, depth), "word string, n long, node long"
    )
    build_side = build_side.join(oversized, "node", "left").withColumn(
        "block", F.pmod(F.xxhash64("word"), num_blocks)
    )
    probe_side = map_batches(
        vocabulary,
        partial(_route_words, depth),
        "word string, n long, node long, budget long",
    )
    probe_side = probe_side.join(oversized, "node", "left").withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    search = partial(_search_subtree, depth)
    schema = "word string, n long, other string, other_n long"
    return cogroup_streamed(
        build_side.drop("blocks"),
        probe_side.drop("blocks"),
        ["node", "block"],
        search,
        schema,
    )


def _resolve_roots(
    word_forms: DataFrame, dominance: int, scratch: Workspace
) -> DataFrame:
    """Resolve each word's root by pointer doubling. Counts grow geometrically along a chain, bounding its length."""
    min_count, max_count = word_forms.agg(F.min("n"), F.max("n")).first()
    max_chain_length = (
        math.ceil(math.log(max_count / min_count, dominance)) if max_count else 0
    )
    # Only words frequent enough to be another word's form can be intermediate nodes in a chain.
    intermediate = word_forms.where(F.col("n") >= dominance * (min_count or 0)).dropna(
        subset="form"
    )
    roots = intermediate.select(
        F.col("word").alias("form"), F.col("form").alias("root")
    )
    for _ in range(max(max_chain_length - 2, 0).bit_length()):
        next_hops = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = scratch.keep(
            next_hops.select("form", F.coalesce("further", "root").alias("root")),
            "roots",
        )
    return word_forms.join(roots, "form", "left").withColumn(
        "root", F.coalesce("root", "form", "word")
    )


def _count_paths(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for depth, path_nodes in enumerate(
            compute_path_nodes(to_code_points(batch["word"]))
        ):
            nodes, word_counts = np.unique(path_nodes, return_counts=True)
            yield {
                "depth": np.full(len(nodes), depth),
                "node": nodes,
                "words": word_counts,
            }


def _assign_nodes(depth: int, batch: pa.RecordBatch) -> Columns:
    return {
        "word": batch["word"],
        "n": batch["n"],
        "node": compute_path_nodes(to_code_points(batch["word"]))[depth],
    }


def _route_words(depth: int, batch: pa.RecordBatch) -> Columns:
    query_idx, nodes, budgets = route_searches(to_code_points(batch["word"]), depth)
    return {
        "word": batch["word"].take(query_idx),
        "n": batch["n"].take(query_idx),
        "node": nodes,
        "budget": budgets,
    }


def _search_subtree(
    depth: int, residents: pa.RecordBatch, visitors: Batches
) -> Iterator[Columns]:
    subtree = Subtree(to_code_points(residents["word"]), depth)
    for batch in visitors:
        if pairs := list(
            subtree.near(to_code_points(batch["word"]), np.asarray(batch["budget"]))
        ):
            query_idx, match_idx = map(np.concatenate, zip(*pairs))
            yield {
                "word": batch["word"].take(query_idx),
                "n": batch["n"].take(query_idx),
                "other": residents["word"].take(match_idx),
                "other_n": residents["n"].take(match_idx),
            }
