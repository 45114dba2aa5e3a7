"""An exact Jaccard self-join on word shingles, using the grouped prefix join of Bouros, Ge and Mamoulis (2012).

Text is tokenized on ASCII whitespace, with A to Z lower-cased, and shingles are compared by their 64-bit hashes.

1. Identical texts are deduplicated into one shingle set. A set is pruned if it provably has too many shingles that
   occur in no other set, which in most corpora leaves only a small fraction of the sets.
2. Each set's shingles are sorted by ascending frequency. Matching sets must share a shingle in their prefixes. Sets
   with the same size and prefix form a group, and only groups are indexed.
3. Groups that share a prefix shingle become candidate pairs if they pass the length and positional filters.
4. The members of each candidate pair of groups are verified on their full shingle sets.

A million near-duplicates have too many matching pairs to enumerate, and clustering needs only enough edges to connect
them. Each group is therefore first paired with only its most central candidate. Members that match this center form
a cell that needs no internal comparisons; all other candidate pairs are then verified block by block.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamesift.llm.components import connected_components, relabel
from gamesift.llm.documents import join_results_to_docs, earliest, select_keyed_texts
from gamesift.llm.shingles import (
    Block,
    SimilarityRule,
    find_block_links,
    build_shingle_sets,
)
from gamesift.llm.tasks import Batches, Columns, map_batches, map_partitions, workspace
from gamesift.operators.ranking import first_per_key
from gamesift.sources.scratch import Workspace, materialize

SHINGLES_PER_BLOCK = 1 << 17
# Fixed cost per set, in shingles, which caps the number of small sets in a block.
SET_OVERHEAD = 512
SIZE_BAND_RATIO = 1.1


def similarity_classes(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents and return `doc_id`, `n_shingles`, `component_id` and `first_copy_id`.

    `component_id` is the smallest id in the connected component and `first_copy_id` is the smallest id with identical
    text; each is null if all those ids are null. A document without words matches nothing, so both are its own id.
    `block_size` limits memory per task and does not affect the result.
    """
    hashed_docs = _add_text_digest(docs)
    clustered_docs = hashed_docs.select("doc_id", "digest").join(
        _cluster_texts(hashed_docs, rule, block_size).drop("doc_id"), "digest"
    )
    id_cols = [
        F.when(F.col("size") > 0, F.col(name)).otherwise(F.col("doc_id")).alias(name)
        for name in ("component_id", "first_copy_id")
    ]
    return clustered_docs.select("doc_id", F.col("size").alias("n_shingles"), *id_cols)


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row for the first document of each `similarity_classes` cluster and for each document without words."""
    hashed_docs = _add_text_digest(docs)
    clusters = _cluster_texts(hashed_docs, rule, SHINGLES_PER_BLOCK)
    representatives = clusters.where(F.col("is_first") & (F.col("size") > 0)).select(
        "doc_id", "fingerprint"
    )
    blank_docs = hashed_docs.where(~F.col("text").cast("string").rlike(r"\S")).select(
        "doc_id", "fingerprint"
    )
    retained_docs = join_results_to_docs(
        docs, representatives.union(blank_docs), "left_semi"
    )
    return first_per_key(
        retained_docs,
        ["key"],
        [F.col("row").withField("text", F.lit("")).cast("string")],
    ).select("row.*")


def similar_pairs(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return every matching pair of distinct texts as `left_id`, `right_id` and `similarity`.

    Texts are identified by their `first_copy_id` in `similarity_classes`. Output size is quadratic in cluster size.
    """
    hashed_docs = _add_text_digest(docs)
    with workspace(docs.sparkSession, "similar-pairs") as scratch:
        texts = scratch.keep(_summarize_distinct_texts(hashed_docs, rule), "texts")
        sets = _build_prefixed_sets(scratch, hashed_docs, texts, rule)
        unverified_sets = sets.withColumns(
            {"node": F.col("number"), "cell": F.col("group"), "settled": F.lit(False)}
        )
        edges = _verify_cells(
            scratch, unverified_sets, rule, block_size, spanning=False
        )
        edges = edges.select(
            F.sort_array(F.array("left", "right")).alias("pair"), "similarity"
        ).distinct()
        for side, name in enumerate(("one", "other")):
            ids = texts.select("number", F.col("doc_id").alias(name))
            edges = edges.withColumn("number", F.col("pair")[side]).join(ids, "number")
        ids = F.array_sort(F.array("one", "other"))
        return materialize(
            edges.select(
                ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
            ),
            "pairs",
        )


def _add_text_digest(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _cluster_texts(
    hashed_docs: DataFrame, rule: SimilarityRule, block_size: int
) -> DataFrame:
    """Return each distinct text's `digest`, `size`, first row key, ids and whether it `is_first` in its cluster."""
    with workspace(hashed_docs.sparkSession, "near-duplicates") as scratch:
        texts = scratch.keep(_summarize_distinct_texts(hashed_docs, rule), "texts")
        assigned_sets = scratch.keep(
            _verify_against_centers(
                scratch, _build_prefixed_sets(scratch, hashed_docs, texts, rule), rule
            ),
            "placed",
        )
        center_edges = assigned_sets.where(F.col("node") != F.col("number")).select(
            "number", "node"
        )
        # A center may itself be matched to another center, which connects their cells.
        chained_edges = center_edges.join(
            center_edges.select(F.col("node").alias("number")).distinct(),
            "number",
            "left_semi",
        )
        edges = (
            _verify_cells(scratch, assigned_sets, rule, block_size, spanning=True)
            .select("left", "right")
            .union(chained_edges)
        )
        components = connected_components(edges, scratch)

        texts = texts.drop("sample").withColumn("class", F.col("number"))
        texts = relabel(
            relabel(texts, "class", center_edges.toDF("node", "component")),
            "class",
            components,
        )
        texts = scratch.keep(texts, "classified")
        representatives = texts.groupBy("class").agg(
            earliest("fingerprint", "number").alias("first")
        )
        clusters = texts.join(scratch.keep(representatives, "firsts"), "class").select(
            "digest",
            "size",
            "doc_id",
            "fingerprint",
            F.col("doc_id").alias("first_copy_id"),
            F.col("first.doc_id").alias("component_id"),
            (F.col("number") == F.col("first.number")).alias("is_first"),
        )
        return materialize(clusters, "similarity-classes")


def _summarize_distinct_texts(
    hashed_docs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return each distinct text's `number`, `digest`, first row key, shingle set `size` and shingle `sample`.

    The sample contains all shingles up to a fixed hash threshold, so a shingle is sampled either in every set that
    contains it or in none. The sampling rate is 1.5 times the fraction of a set that a matching set may be missing.
    """
    hash_threshold = min(2**64 * 3 * (100 - rule.percent) // 200, 2**64 - 1) - 2**63

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], rule.words)
        sample = sets.where(sets.values <= hash_threshold)
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "size": sets.lengths,
            "sample": sample.to_lists(),
        }

    sketches = map_batches(
        hashed_docs,
        sketch_batch,
        "doc_id long, fingerprint long, digest binary, size long, sample array<long>",
    )
    first_value_aggs = [
        F.first(name).alias(name) for name in ("fingerprint", "size", "sample")
    ]
    texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *first_value_aggs
    )
    return texts.withColumn("number", F.monotonically_increasing_id())


def _build_prefixed_sets(
    scratch: Workspace, hashed_docs: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return candidate sets with `number`, `size`, `shingles`, `n_shared`, `support`, `prefix` and `group`.

    Shingles unique to one set would sort first and never match, so prefixes exclude them. `n_shared` counts the
    remaining shingles, and `support` is the number of sets that contain the set's rarest shingle.
    """

    def can_meet_threshold(max_overlap: Column) -> Column:
        return (F.col("size") > 0) & (100 * max_overlap >= rule.percent * F.col("size"))

    sampled_shingles = texts.select("number", F.explode("sample").alias("shingle"))
    sample_frequencies = sampled_shingles.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("number").alias("number")
    )
    singleton_counts = (
        sample_frequencies.where(F.col("sets") == 1).groupBy("number").count()
    )
    candidates = texts.join(singleton_counts, "number", "left").where(
        can_meet_threshold(F.col("size") - F.coalesce("count", F.lit(0)))
    )
    candidates = scratch.keep(
        candidates.select("number", "doc_id", "digest"), "hopeful"
    )

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], rule.words)
        return {
            "number": batch["number"],
            "size": sets.lengths,
            "shingles": sets.to_lists(),
        }

    join_key = F.struct("doc_id", "digest").alias("first_row")
    candidate_texts = hashed_docs.select(join_key, "text").join(
        candidates.select(join_key, "number"), "first_row"
    )
    candidate_texts = candidate_texts.select("number", "text").distinct()
    sets = scratch.keep(
        map_batches(
            candidate_texts,
            shingle_batch,
            "number long, size long, shingles array<long>",
        ),
        "sets",
    )

    occurrences = sets.select("number", F.explode("shingles").alias("shingle"))
    frequencies = scratch.keep(
        occurrences.groupBy("shingle").count().where(F.col("count") > 1), "frequencies"
    )
    sorted_by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    shared_shingles = (
        occurrences.join(frequencies, "shingle")
        .groupBy("number")
        .agg(sorted_by_frequency.alias("shared"))
    )
    n_shared = F.size("shared").cast("long")
    prefix = F.slice(
        "shared.shingle",
        1,
        (n_shared - F.ceil(rule.percent * F.col("size") / 100) + 1).cast("int"),
    )
    prefixes = shared_shingles.join(sets.select("number", "size"), "number").where(
        can_meet_threshold(n_shared)
    )
    prefixes = prefixes.select(
        "number",
        n_shared.alias("n_shared"),
        F.when(n_shared == F.col("size"), F.col("shared")[0]["count"])
        .otherwise(1)
        .alias("support"),
        prefix.alias("prefix"),
        F.xxhash64("size", prefix).alias("group"),
    )
    return scratch.keep(sets.join(prefixes, "number"), "prefixed")


def _build_postings(groups: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return one row per prefix `shingle`, with the positional bound (`room`) if it is the first shared shingle."""
    postings = groups.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).drop("prefix")
    return postings.withColumn(
        "room", rule.room(F.col("size"), F.col("n_shared") - F.col("place"))
    )


def _verify_against_centers(
    scratch: Workspace, sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Verify each set against one candidate group's center (its first member), and add `settled`, `cell` and `node`.

    For each prefix shingle and size band, the group with the highest support is the candidate. Each group selects
    its best candidate that passes the filter. Sets that match their center are marked `settled` and share one cell
    and one graph node. Unmatched sets form a second cell, in which each is its own node.
    """
    groups = sets.groupBy("group", "size", "n_shared", "support", "prefix").agg(
        F.min("number").alias("center")
    )
    postings = _build_postings(groups, rule)
    fits_same_size = rule.fits(F.col("size"), F.col("room"))
    size_band = F.floor(F.log(SIZE_BAND_RATIO, "size"))
    rank_key = F.struct(
        "support",
        (F.col("n_shared") / F.col("size")).alias("share"),
        "center",
        "size",
        "room",
    )
    candidates = (
        postings.where(fits_same_size)
        .groupBy("shingle", size_band.alias("band"))
        .agg(F.max(rank_key).alias("offer"))
    )
    passes_filter = rule.fits(F.col("size"), F.col("offer.room")) & rule.fits(
        F.col("offer.size"), F.col("room")
    )
    is_own_band = fits_same_size & (size_band == F.col("band"))
    eligible_centers = postings.join(
        scratch.keep(candidates, "offers"), "shingle"
    ).where(passes_filter | is_own_band)
    best_center = F.max(F.struct(passes_filter.alias("passes"), "offer"))["offer"][
        "center"
    ]
    centers = scratch.keep(
        eligible_centers.groupBy("group").agg(best_center.alias("center")), "centers"
    )

    members = sets.join(centers, "group", "left").withColumn(
        "center", F.coalesce("center", "number")
    )
    members = members.join(
        sets.select(F.col("number").alias("center"), F.col("shingles").alias("theirs")),
        "center",
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    verified = members.withColumn(
        "settled", rule.links(F.col("size"), F.size("theirs").cast("long"), overlap)
    )
    return verified.select(
        *sets.columns,
        "settled",
        (2 * F.col("center") + F.col("settled").cast("long")).alias("cell"),
        F.when(F.col("settled"), F.col("center"))
        .otherwise(F.col("number"))
        .alias("node"),
    )


def _verify_cells(
    scratch: Workspace,
    sets: DataFrame,
    rule: SimilarityRule,
    block_size: int,
    spanning: bool,
) -> DataFrame:
    """Return edges (`left`, `right`, `similarity`) between different cells and within cells that are not `settled`."""
    bound_aggs = [F.min("size").alias("size"), F.max("room").alias("room")]
    postings = scratch.keep(
        _build_postings(sets, rule)
        .groupBy("shingle", "cell", "settled")
        .agg(*bound_aggs),
        "entries",
    )
    # If two groups pass the filter, the smaller one would also pass it against a group of its own size.
    smaller_postings = postings.where(rule.fits(F.col("size"), F.col("room"))).select(
        "shingle", F.struct("*").alias("other")
    )
    passes_filter = rule.fits(F.col("size"), F.col("other.room")) & rule.fits(
        F.col("other.size"), F.col("room")
    )
    needs_verification = (F.col("cell") != F.col("other.cell")) | ~F.col("settled")
    cell_pairs = postings.join(smaller_postings, "shingle").where(
        passes_filter & needs_verification
    )
    cell_pairs = cell_pairs.select(
        F.least("cell", "other.cell").alias("one"),
        F.greatest("cell", "other.cell").alias("two"),
    )
    cell_pairs = scratch.keep(cell_pairs.distinct(), "cell-pairs")

    candidate_sets = sets.join(
        cell_pairs.select(F.explode(F.array("one", "two")).alias("cell")).distinct(),
        "cell",
    )
    weight = F.sum(F.col("size") + SET_OVERHEAD)
    cells = candidate_sets.groupBy("cell").agg(
        weight.alias("weight"), F.ceil(weight / block_size).alias("parts")
    )
    cells = scratch.keep(cells, "cells")
    block_key = F.struct(
        "cell", F.pmod(F.xxhash64("number"), F.col("parts")).alias("part")
    )
    members = F.collect_list(
        F.struct("node", "group", "n_shared", "prefix", "shingles")
    )
    blocks = (
        sets.join(cells, "cell")
        .groupBy(block_key.alias("block"))
        .agg(members.alias("members"))
    )

    # Join the larger cell's block last, so it is replicated within the task and its copies are never shuffled.
    block_pairs = _expand_to_block_pairs(cell_pairs, cells).join(
        blocks.toDF("light", "left"), "light"
    )
    block_pairs = block_pairs.join(blocks.toDF("heavy", "right"), "heavy")
    verify = partial(_verify_block_pairs, rule, spanning)
    return map_partitions(
        block_pairs.select("left", "right"),
        verify,
        "left long, right long, similarity double",
    )


def _expand_to_block_pairs(cell_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand cell pairs into block pairs, with the smaller cell's block in `light` and the larger's in `heavy`."""
    cell_stats = cells.select("cell", F.struct("weight", "cell", "parts"))
    cell_pairs = cell_pairs.join(cell_stats.toDF("one", "first"), "one").join(
        cell_stats.toDF("two", "second"), "two"
    )
    block_pairs = cell_pairs.select(
        F.least("first", "second").alias("light"),
        F.greatest("first", "second").alias("heavy"),
    )
    for side in ("light", "heavy"):
        block_pairs = block_pairs.withColumn(
            "part",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{side}.parts") - 1)),
        )
        block_pairs = block_pairs.withColumn(
            side, F.struct(f"{side}.cell", "part")
        ).drop("part")
    return block_pairs.where(
        (F.col("light.cell") != F.col("heavy.cell"))
        | (F.col("light.part") <= F.col("heavy.part"))
    )


def _verify_block_pairs(
    rule: SimilarityRule, spanning: bool, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            if edges := list(
                find_block_links(
                    Block(left.values, rule), Block(right.values, rule), rule, spanning
                )
            ):
                yield dict(zip(("left", "right", "similarity"), zip(*edges)))
