"""Queries for catalog changes, indexed documents, and search results for analysts' questions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.operators.frames import union_all
from gamesift.operators.retrieval import context
from gamesift.operators.retrieval.catalog import (
    COLUMN_KEY,
    CURATED_DEFAULTS,
    SCHEMA_FIELDS,
)
from gamesift.operators.retrieval.documents import split_overlapping_chunks
from gamesift.operators.retrieval.embedding import word_counts
from gamesift.operators.retrieval.index import approximate_search
from gamesift.operators.retrieval.search import exact_search
from gamesift.plans.retrieval import jobs
from gamesift.plans.snapshot import NOW, set_up_trial_run
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import materialize


def catalog_sync(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return each catalog column and its change type after merging in the live schema."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.sync_catalog(inputs, warehouse, now)
    changes = warehouse["catalog_changes"].read()
    return changes.select(
        *COLUMN_KEY, "change", *SCHEMA_FIELDS, *CURATED_DEFAULTS, "updated_at"
    )


def catalog_vector_sync(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return each column's vector sync outcome and whether it has a vector before and after the sync."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    vectors_before = jobs.load_column_vectors(inputs, warehouse)
    jobs.sync_catalog_vectors(inputs, warehouse, now)
    changes = (
        warehouse["vector_changes"].read().select(*COLUMN_KEY, "change", "outcome")
    )
    for flag, vectors in {
        "had_vector": vectors_before,
        "has_vector": warehouse["column_vectors"].read(),
    }.items():
        changes = changes.join(
            vectors.select(*COLUMN_KEY, F.lit(True).alias(flag)),
            list(COLUMN_KEY),
            "left",
        )
    return changes.fillna(False)


def catalog_refresh_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return per-table change counts and totals for columns and vectors after a catalog refresh."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.refresh_catalog(inputs, warehouse, now)
    column_metrics = (
        f"columns_{suffix}" for suffix in ("inserted", "updated", "deleted", "after")
    )
    vector_metrics = (
        f"vectors_{suffix}" for suffix in ("embedded", "skipped", "before", "after")
    )
    return (
        warehouse["catalog_refresh"]
        .read()
        .select("related_table", "up_to_date", *column_metrics, *vector_metrics)
    )


def question_search_run(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return each question's top eight documents in the synced catalog, using 3,072-dimensional word-count vectors."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.index_and_search(inputs, warehouse, now, encoder=word_counts(3072))
    return warehouse["question_matches"].read().withColumnRenamed("passage", "content")


def catalog_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed document for each catalog column."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.index_catalog(inputs, warehouse)
    return warehouse["column_vectors"].read().drop("embedding", *SCHEMA_FIELDS)


def table_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed document for each catalog table."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.index_tables(inputs, warehouse)
    return warehouse["table_vectors"].read().drop("embedding")


def manual_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed sections of the manuals."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.index_manuals(inputs, warehouse)
    return warehouse["manual_vectors"].read().drop("source", "index_space", "embedding")


def chunk_manuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the manuals into overlapping chunks of at most 1,000 characters."""
    return split_overlapping_chunks(Inputs(spark, data_dir).workspace("manual"))


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unit-length embedding for each non-blank document, using the offline encoder."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.embed_collection(inputs, warehouse)
    return warehouse["document_vectors"].read()


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's top eight catalog entries within its namespace, with a minimum score of 0.3."""
    matches = exact_search(
        *jobs.load_search_inputs(Inputs(spark, data_dir)), k=8, min_score=0.3
    )
    return matches.withColumnRenamed("entry_id", "catalog_id")


def similarity_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's eight approximate nearest neighbors across namespaces, with a minimum score of 0.7."""
    questions, entries = jobs.load_search_inputs(Inputs(spark, data_dir))
    matches = approximate_search(
        questions, entries, jobs.CATALOG_VECTOR_SIZE, k=8, min_score=0.7
    )
    return matches.withColumnRenamed("entry_id", "catalog_id")


def vector_index_run(
    spark: SparkSession,
    data_dir: str,
    *,
    built_before: datetime = datetime(2025, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Return index matches after a build from older entries, after a sync, and filtered to numeric columns."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)

    def run_search(name: str, **options) -> DataFrame:
        jobs.search_index(inputs, warehouse, **options)
        return (
            warehouse["index_matches"]
            .read()
            .select(F.lit(name).alias("search_name"), "*")
        )

    jobs.build_search_index(inputs, warehouse, updated_before=built_before)
    initial = run_search("built")
    jobs.sync_search_index(inputs, warehouse)
    return union_all(
        [
            initial,
            run_search("synced"),
            run_search("filtered", where="column_type IN ('INT64', 'FLOAT64')"),
        ]
    )


def rerank_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each question's ten nearest catalog entries, factoring in lexical overlap, and return the top five."""
    questions, entries = jobs.load_search_inputs(Inputs(spark, data_dir))
    passages = entries.select(
        "entry_id", F.concat_ws(" ", *COLUMN_KEY, "column_description").alias("passage")
    )
    matches = materialize(exact_search(questions, entries, k=10), "matches")
    question_texts = questions.select("question_id", F.col("body").alias("question"))
    matches = context.join_texts(matches, question_texts, "question_id")
    matches = context.join_texts(matches, passages, "entry_id").withColumnRenamed(
        "entry_id", "catalog_id"
    )
    reranked = context.most_relevant(
        context.add_lexical_relevance(matches, passages), keep=5
    )
    return reranked.select(
        "question_id", "catalog_id", "rerank", "relevance", "match_rank", "score"
    )


def question_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's top catalog passages as the context text passed to the query writer."""
    inputs, warehouse = set_up_trial_run(spark, data_dir)
    jobs.build_contexts(inputs, warehouse)
    return warehouse["question_contexts"].read().drop("question")
