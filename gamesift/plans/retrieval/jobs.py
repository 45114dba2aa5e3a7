"""Jobs that maintain and search the column catalog and the vector tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gamesift.functions.numbers import total
from gamesift.functions.text import is_blank
from gamesift.functions.times import timestamp_literal
from gamesift.operators.frames import (
    join_null_safe,
    create_literal_df,
    count_rows_by_value,
    union_all,
)
from gamesift.operators.merging import delete_where, upsert
from gamesift.operators.retrieval import catalog
from gamesift.operators.retrieval.catalog import COLUMN_KEY
from gamesift.operators.retrieval.context import (
    Scorer,
    assemble_contexts,
    join_texts,
    add_model_relevance,
    most_relevant,
)
from gamesift.operators.retrieval.documents import split_markdown_sections
from gamesift.operators.retrieval.embedding import Encoder, embed, make_hashing_encoder
from gamesift.operators.retrieval.index import IndexSettings, VectorIndex
from gamesift.operators.retrieval.search import (
    exact_search,
    is_valid_embedding,
    rows_per_tile,
)
from gamesift.plans.steps import Report, attempt, report_or_raise, logger
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import Workspace, materialize
from gamesift.sources.tables import Table
from gamesift.sources.warehouse import Warehouse

# Dimension of the precomputed embeddings in the catalog and question inputs.
CATALOG_VECTOR_SIZE = 32
RESCORED_MATCHES, KEPT_AFTER_RESCORING = 10, 5
COLUMN_METADATA = (
    *COLUMN_KEY,
    "index_space",
    "vector_id",
    "title",
    "content",
    *catalog.SCHEMA_FIELDS,
)


def sync_catalog(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    table: str | None = None,
    dry_run: bool = False,
) -> Report:
    """Merge the live schema of one or all tables into `column_catalog`, preserving manually curated fields.

    Each column's change type is written to `catalog_changes`. A dry run writes nothing and returns the counts plus
    a `changes` DataFrame listing every change. If `table` is given, only its catalog bucket is read.
    """
    stored = _load_stored_catalog(inputs, warehouse, table)
    changes = _merge_live_schema(inputs, stored, run_time, table)
    if dry_run:
        return {
            **count_rows_by_value(changes, "change"),
            "changes": changes.where(F.col("change") != "unchanged"),
        }
    warehouse["catalog_changes"].replace(changes)
    changes = warehouse["catalog_changes"].read()
    changed = changes.where(F.col("change") != "unchanged")
    warehouse["column_catalog"].merge(
        _drop_removed(changed), changed.select(*COLUMN_KEY), initial=stored
    )
    return count_rows_by_value(changes, "change")


def sync_catalog_vectors(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    encoder: Encoder | None = None,
    table: str | None = None,
) -> Report:
    """Sync `column_vectors` with the live schema of one or all tables, embedding only the changed columns.

    Changes are detected against the schema stored with each vector, so this can run before or after `sync_catalog`.
    Each column's outcome is written to `vector_changes`. If `table` is given, only its vector bucket is read.
    """
    stored = _load_stored_catalog(inputs, warehouse, table)
    vectors = load_column_vectors(inputs, warehouse, table)
    key = list(COLUMN_KEY)
    columns = [*COLUMN_KEY, *catalog.SCHEMA_FIELDS]
    source = catalog.get_latest_entries(inputs.catalog("stored")).join(
        stored, key, "left_semi"
    )
    baseline = upsert(
        source.select(columns), vectors.select(columns), vectors.select(key)
    ).where(_matches_table(table))
    synced = _drop_removed(_merge_live_schema(inputs, stored, run_time, table))
    warehouse["vector_changes"].replace(catalog.vector_changes(baseline, synced))
    changes = warehouse["vector_changes"].read()
    outcome = F.col("outcome")

    documents = catalog.build_column_documents(
        changes.where(outcome == "embedded")
    ).select(*COLUMN_METADATA)
    size = _get_size_metadata(vectors) or _infer_vector_size(
        load_column_vectors(inputs, warehouse)
    )
    new_vectors = embed(
        documents,
        "content",
        encoder or make_hashing_encoder(size or CATALOG_VECTOR_SIZE),
        size=size,
    )
    stale_keys = changes.where(outcome.isin("deleted", "embedded")).select(key)
    warehouse["column_vectors"].merge(
        new_vectors, stale_keys, initial=_with_size_metadata(vectors, size)
    )
    return count_rows_by_value(changes, "outcome")


def refresh_catalog(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    table: str | None = None,
    dry_run: bool = False,
    encoder: Encoder | None = None,
) -> Report:
    """Sync the catalog and its vectors for one or all tables, and write per-table change counts to `catalog_refresh`.

    If the combined run fails, each table is retried separately so that one failure does not block the rest. The
    report then contains each table's outcome and the `totals` for the tables that synced successfully.
    """
    if dry_run:
        return sync_catalog(inputs, warehouse, run_time, table, dry_run=True)
    refresh = partial(_refresh_catalog, inputs, warehouse, run_time, encoder)
    if table is not None:
        return refresh(table)
    try:
        return refresh(None)
    except Exception:
        logger.exception("the tables failed together; trying them one by one")
    merged = _merge_live_schema(
        inputs, _load_stored_catalog(inputs, warehouse), run_time, None
    )
    summary = warehouse["catalog_refresh"]
    if summary.exists():
        summary.replace(summary.read().limit(0))
    outcomes = {
        f"table {name}": attempt(partial(refresh, name))
        for name in count_rows_by_value(merged, "related_table")
    }
    return report_or_raise(
        outcomes | {"totals": attempt(lambda: _sum_counts(summary.read()))}
    )


def index_and_search(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    matches: int = 8,
    min_score: float = 0.3,
    encoder: Encoder | None = None,
    scorer: Scorer | None = None,
) -> Report:
    """Sync the catalog, rebuild `column_vectors` with an encoder of any dimension, and run `search_catalog`."""
    sync_catalog(inputs, warehouse, run_time)
    documents = catalog.build_column_documents(
        warehouse["column_catalog"].read()
    ).select(*COLUMN_METADATA)
    vector_count = _replace_vectors(
        warehouse["column_vectors"],
        embed(documents, "content", encoder, normalize=False),
    )
    return {
        "vectors": vector_count,
        **search_catalog(inputs, warehouse, matches, min_score, encoder, scorer),
    }


def search_catalog(
    inputs: Inputs,
    warehouse: Warehouse,
    matches: int = 8,
    min_score: float = 0.3,
    encoder: Encoder | None = None,
    scorer: Scorer | None = None,
) -> Report:
    """Embed each question, search `column_vectors`, and overwrite `question_matches` and `question_contexts`.

    The encoder must match the one used to build the index. A `scorer` reranks the top ten matches and keeps five.
    """
    index = (
        warehouse["column_vectors"]
        .read()
        .withColumn("entry_id", F.concat_ws("\0", *COLUMN_KEY))
    )
    stored_size = _infer_vector_size(index)
    size = stored_size or CATALOG_VECTOR_SIZE
    questions = _read_question_texts(inputs, "index_space")
    embedded = embed(
        questions,
        "question",
        encoder or make_hashing_encoder(size),
        size=stored_size,
        normalize=False,
    )
    search_inputs = (
        df.where(is_valid_embedding(size))
        for df in (materialize(embedded, "questions"), index)
    )
    k = RESCORED_MATCHES if scorer else matches
    hits = exact_search(
        *search_inputs,
        k,
        min_score,
        tile_rows=rows_per_tile(size),
        rounded=True,
        packed=True,
    )
    hits = join_texts(
        hits,
        index.select("entry_id", *COLUMN_KEY, F.col("content").alias("passage")),
        "entry_id",
    )
    if scorer:
        reranked = most_relevant(
            add_model_relevance(join_texts(hits, questions, "question_id"), scorer),
            KEPT_AFTER_RESCORING,
        )
        hits = reranked.withColumn("match_rank", F.col("rerank"))
    table = warehouse["question_matches"]
    match_count = table.replace(
        hits.select("question_id", *COLUMN_KEY, "match_rank", "score", "passage")
    )
    passages = table.read().withColumnsRenamed(
        {"related_table": "source", "column_name": "section"}
    )
    contexts = assemble_contexts(_read_question_texts(inputs), passages)
    return {
        "matches": match_count,
        "questions": warehouse["question_contexts"].replace(contexts),
    }


def build_search_index(
    inputs: Inputs,
    warehouse: Warehouse,
    metric: str = "cosine",
    size: int = CATALOG_VECTOR_SIZE,
    cell_entries: int = IndexSettings.cell_entries,
    updated_before: datetime | None = None,
) -> Report:
    """Index the curated catalog's vectors for `search_index`, optionally filtered by `updated_before`."""
    entries = catalog.get_latest_entries(inputs.catalog("stored"))
    if updated_before:
        entries = entries.where(F.col("updated_at") < timestamp_literal(updated_before))
    index = get_catalog_index(warehouse)
    return _index_report(
        index,
        index.build(
            _to_index_entries(entries), IndexSettings(size, metric, cell_entries)
        ),
    )


def sync_search_index(inputs: Inputs, warehouse: Warehouse) -> Report:
    """Sync the stored index with the curated columns that still exist, using their live types.

    Only the parts of the index containing changed entries are rewritten, and they are committed atomically.
    """
    stored, live = (
        catalog.get_latest_entries(inputs.catalog(origin))
        for origin in ("stored", "live")
    )
    schema = live.select(*COLUMN_KEY, *catalog.SCHEMA_FIELDS)
    entries = stored.drop(*catalog.SCHEMA_FIELDS).join(schema, list(COLUMN_KEY))
    index = get_catalog_index(warehouse)
    return _index_report(index, index.sync(_to_index_entries(entries)))


def search_index(
    inputs: Inputs,
    warehouse: Warehouse,
    matches: int = 8,
    min_score: float = 0.7,
    where: str = "true",
    question_ids: Sequence[int] = (),
) -> Report:
    """Overwrite `index_matches` with the stored index's top matches for the given questions (all by default).

    `where` is a SQL predicate on the catalog's columns, such as "column_type = 'INT64'". Euclidean scores are
    negated distances.
    """
    questions = inputs.workspace("question").withColumnRenamed(
        "document_id", "question_id"
    )
    if question_ids:
        questions = questions.where(F.col("question_id").isin(*question_ids))
    hits = get_catalog_index(warehouse).search(
        questions, matches, min_score, F.expr(where)
    )
    return {
        "matches": warehouse["index_matches"].replace(
            hits.withColumnRenamed("entry_id", "catalog_id")
        )
    }


def get_catalog_index(warehouse: Warehouse) -> VectorIndex:
    return VectorIndex(warehouse.spark, warehouse.index_path("catalog"))


def load_column_vectors(
    inputs: Inputs, warehouse: Warehouse, table: str | None = None
) -> DataFrame:
    """Read `column_vectors` or one table's bucket, defaulting to all input catalog vectors before the first write."""
    entries = catalog.get_latest_entries(inputs.catalog("stored")).dropna(
        subset="embedding"
    )
    initial = catalog.build_column_documents(entries).select(
        *COLUMN_METADATA, "embedding"
    )
    return _read_bucket_or_default(warehouse["column_vectors"], table, initial)


def index_catalog(
    inputs: Inputs,
    warehouse: Warehouse,
    clear_namespace: str | None = None,
    encoder: Encoder | None = None,
) -> Report:
    """Embed one document per catalog column and upsert the results into `column_vectors`."""
    documents = catalog.build_column_documents(
        _load_stored_catalog(inputs, warehouse)
    ).select(*COLUMN_METADATA)
    encoder = encoder or make_hashing_encoder(CATALOG_VECTOR_SIZE)
    return _index_documents(
        warehouse["column_vectors"],
        documents,
        documents.select(*COLUMN_KEY),
        clear_namespace,
        encoder,
    )


def index_tables(
    inputs: Inputs,
    warehouse: Warehouse,
    clear_namespace: str | None = None,
    encoder: Encoder | None = None,
) -> Report:
    """Embed one document per catalog table and upsert the results into `table_vectors`."""
    documents = catalog.build_table_documents(_load_stored_catalog(inputs, warehouse))
    return _index_documents(
        warehouse["table_vectors"],
        documents,
        documents.select("related_table"),
        clear_namespace,
        encoder,
    )


def index_manuals(
    inputs: Inputs,
    warehouse: Warehouse,
    namespace: str = "manuals",
    clear_first: bool = False,
    encoder: Encoder | None = None,
) -> Report:
    """Embed each manual's sections into `manual_vectors`, replacing that manual's existing sections."""
    manuals = inputs.workspace("manual")
    namespace_col = F.lit(namespace).alias("index_space")
    sections = split_markdown_sections(manuals).select("*", namespace_col)
    keys = manuals.select("document_id", namespace_col)
    return _index_documents(
        warehouse["manual_vectors"],
        sections,
        keys,
        namespace if clear_first else None,
        encoder,
    )


def embed_collection(
    inputs: Inputs, warehouse: Warehouse, encoder: Encoder | None = None
) -> Report:
    """Overwrite `document_vectors` with an embedding for each non-blank text in `documents`."""
    observation = Observation()
    documents = inputs.read("documents").observe(
        observation, F.count_if(is_blank("text")).alias("blank_texts")
    )
    vectors = embed(documents, "text", encoder).select(
        "doc_id", F.length("text").alias("text_length"), "embedding"
    )
    return {
        "vectors": warehouse["document_vectors"].replace(vectors),
        **observation.get,
    }


def build_contexts(
    inputs: Inputs, warehouse: Warehouse, matches: int = 8, min_score: float = 0.3
) -> Report:
    """Overwrite `question_contexts` with each question and its most relevant catalog passages."""
    questions, entries = load_search_inputs(inputs)
    column_mapping = {
        "related_table": "source",
        "column_name": "section",
        "column_description": "passage",
    }
    contexts = _retrieve_contexts(
        inputs,
        questions,
        entries.withColumnsRenamed(column_mapping),
        matches,
        min_score,
    )
    return {"questions": warehouse["question_contexts"].replace(contexts)}


def build_manual_contexts(
    inputs: Inputs,
    warehouse: Warehouse,
    namespace: str = "manuals",
    matches: int = 8,
    min_score: float = 0.3,
    encoder: Encoder | None = None,
) -> Report:
    """Overwrite `manual_contexts` with each question and its most relevant sections from `manual_vectors`.

    The encoder must match the one used to index the manuals.
    """
    embedded = embed(_read_question_texts(inputs), "question", encoder).withColumn(
        "index_space", F.lit(namespace)
    )
    section_id = F.format_string("%d/%09d", "document_id", "section_index")
    sections = warehouse["manual_vectors"].read().withColumn("entry_id", section_id)
    sections = sections.withColumnsRenamed({"title": "section", "content": "passage"})
    contexts = _retrieve_contexts(
        inputs, materialize(embedded, "questions"), sections, matches, min_score
    )
    return {"questions": warehouse["manual_contexts"].replace(contexts)}


def load_search_inputs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the questions and stored catalog entries that have a valid embedding."""
    questions = inputs.workspace("question").withColumnRenamed(
        "document_id", "question_id"
    )
    entries = inputs.catalog("stored").withColumnRenamed("catalog_id", "entry_id")
    return questions.where(is_valid_embedding(CATALOG_VECTOR_SIZE)), entries.where(
        is_valid_embedding(CATALOG_VECTOR_SIZE)
    )


def _to_index_entries(entries: DataFrame) -> DataFrame:
    return entries.select(
        F.col("catalog_id").alias("entry_id"), *catalog.CATALOG_COLUMNS, "embedding"
    )


def _index_report(index: VectorIndex, change_counts: Report) -> Report:
    """Return the change counts plus a `namespaces` DataFrame with the current entry count per namespace."""
    return {
        **change_counts,
        "namespaces": index.entries()
        .groupBy("index_space")
        .agg(F.count("*").alias("entries")),
    }


def _read_question_texts(inputs: Inputs, *extra_cols: str) -> DataFrame:
    return (
        inputs.workspace("question")
        .select("document_id", "body", *extra_cols)
        .toDF("question_id", "question", *extra_cols)
    )


def _retrieve_contexts(
    inputs: Inputs,
    questions: DataFrame,
    entries: DataFrame,
    matches: int,
    min_score: float,
) -> DataFrame:
    passages = entries.select("entry_id", "source", "section", "passage")
    hits = join_texts(
        exact_search(questions, entries, matches, min_score), passages, "entry_id"
    )
    return assemble_contexts(_read_question_texts(inputs), hits)


def _load_stored_catalog(
    inputs: Inputs, warehouse: Warehouse, table: str | None = None
) -> DataFrame:
    initial = catalog.get_latest_entries(inputs.catalog("stored")).select(
        *catalog.CATALOG_COLUMNS
    )
    return _read_bucket_or_default(warehouse["column_catalog"], table, initial)


def _read_bucket_or_default(
    stored: Table, table: str | None, default: DataFrame
) -> DataFrame:
    """Like `read_or`, but prune the stored data to the bucket containing `table`, if given."""
    if table is None or not stored.exists():
        return stored.read_or(default)
    return stored.read(
        stored.partitions_of(
            create_literal_df(stored.spark, [(table,)], "related_table string")
        )
    )


def _matches_table(table: str | None) -> Column:
    return F.lit(True) if table is None else F.col("related_table") == table


def _merge_live_schema(
    inputs: Inputs, stored: DataFrame, run_time: datetime, table: str | None
) -> DataFrame:
    live = catalog.get_latest_entries(inputs.catalog("live"))
    return catalog.merge_schema(
        stored.where(_matches_table(table)), live.where(_matches_table(table)), run_time
    )


def _drop_removed(changes: DataFrame) -> DataFrame:
    return delete_where(changes, F.col("change") == "removed").drop("change")


def _refresh_catalog(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    encoder: Encoder | None,
    table: str | None,
) -> Report:
    vectors_before = load_column_vectors(inputs, warehouse, table)
    sync_catalog_vectors(inputs, warehouse, run_time, encoder, table)
    sync_catalog(inputs, warehouse, run_time, table)
    summary = catalog.summarize_refresh(
        warehouse["catalog_changes"].read(),
        warehouse["vector_changes"].read(),
        columns_after=_load_stored_catalog(inputs, warehouse, table),
        vectors_before=vectors_before,
        vectors_after=load_column_vectors(inputs, warehouse, table),
    )
    summary_table = warehouse["catalog_refresh"]
    other_summaries = delete_where(
        summary_table.read_or(summary.limit(0)), _matches_table(table)
    )
    summary_table.replace(
        other_summaries.unionByName(summary.where(_matches_table(table)))
    )
    return _sum_counts(summary_table.read().where(_matches_table(table)))


def _sum_counts(summary: DataFrame) -> Report:
    counts = summary.drop("related_table", "up_to_date")
    return (
        counts.agg(*(total(name).alias(name) for name in counts.columns))
        .first()
        .asDict()
    )


def _infer_vector_size(vectors: DataFrame) -> int | None:
    """Return the most common vector size, or None if there are no vectors."""
    return (
        vectors.agg(F.mode(F.array_size("embedding"), deterministic=True)).first()[0]
        or None
    )


def _with_size_metadata(vectors: DataFrame, size: int | None) -> DataFrame:
    """Store the vector size in column metadata, so incremental writes need not scan existing vectors to infer it."""
    return vectors.withMetadata("embedding", {"size": size} if size else {})


def _get_size_metadata(vectors: DataFrame) -> int | None:
    return vectors.schema["embedding"].metadata.get("size")


def _replace_vectors(table: Table, vectors: DataFrame) -> int:
    """Overwrite a table's vectors. Bucketed tables also store the vector size, which is only known after encoding."""
    if not table.layout.partition:
        return table.replace(_with_size_metadata(vectors, None))
    with Workspace(table.spark, "vectors") as workspace:
        materialized = workspace.keep(vectors, "encoded")
        return table.replace(
            _with_size_metadata(materialized, _infer_vector_size(materialized))
        )


def _index_documents(
    table: Table,
    documents: DataFrame,
    upsert_keys: DataFrame,
    clear_namespace: str | None,
    encoder: Encoder | None,
) -> Report:
    if not table.exists():
        return {
            "vectors": _replace_vectors(table, embed(documents, "content", encoder))
        }
    existing = delete_where(
        table.read(), F.col("index_space") == F.lit(clear_namespace)
    )
    retained = join_null_safe(existing, upsert_keys, upsert_keys.columns, "left_anti")
    size = _infer_vector_size(retained)
    vectors = union_all([retained, embed(documents, "content", encoder, size=size)])
    return {
        "vectors": (
            table.replace(_with_size_metadata(vectors, size))
            if size
            else _replace_vectors(table, vectors)
        )
    }
