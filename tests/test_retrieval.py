from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gamesift.operators.frames import create_literal_df
from gamesift.operators.retrieval import context, search
from gamesift.operators.retrieval.documents import split_overlapping_chunks
from gamesift.operators.retrieval.embedding import (
    embed,
    word_counts,
    make_hashing_encoder,
)
from gamesift.operators.retrieval.index import approximate_search
from gamesift.operators.retrieval.kernels import top_k_in_tile
from gamesift.plans.expected import load_expected_sql
from gamesift.plans.retrieval import jobs, queries
from gamesift.plans.steps import StepsFailed
from gamesift.sources.inputs import Inputs
from gamesift.sources.tables import Table
from tests.builders import at, collect_tuples, values
from tests.compare import collect_dicts, run_sql
from tests.scans import changed_partitions, files_by_partition

RUN_TIME = at("2026-01-20")


def make_vector_df(spark, vectors: np.ndarray, id_column: str):
    rows = [(id_, vector.tolist(), "all") for id_, vector in enumerate(vectors)]
    return create_literal_df(
        spark, rows, f"{id_column} bigint, embedding array<float>, index_space string"
    )


def compute_exact_scores(
    question: np.ndarray, entries: np.ndarray, metric: str
) -> np.ndarray:
    question = question.astype(float)
    entries = entries.astype(float)
    if metric == "euclidean":
        return -np.linalg.norm(entries - question, axis=1)
    dot = (entries * question).sum(axis=1)
    return (
        dot
        if metric == "dot"
        else dot / np.linalg.norm(entries, axis=1) / np.linalg.norm(question)
    )


def make_length_encoder():
    """Return a stub encoder that embeds text length, so each vector can be traced to its source text."""
    return lambda texts: [[len(text), 1] for text in texts]


@pytest.mark.parametrize("metric", search.METRICS)
def test_tiled_search_matches_brute_force_with_duplicates_and_filter(spark, metric):
    rng = np.random.default_rng(1)
    questions = rng.normal(size=(40, 8)).astype("f")
    entries = rng.normal(size=(150, 8)).astype("f")
    entries[50:100] = questions[0] = entries[0]
    dfs = make_vector_df(spark, questions, "question_id"), make_vector_df(
        spark, entries, "entry_id"
    )
    matches_df = search.exact_search(
        *dfs, k=5, metric=metric, where=F.col("entry_id") % 7 != 0, tile_rows=25
    )
    expected = []
    for question_id, question in enumerate(questions):
        ranked = sorted(
            (-score, id_)
            for id_, score in enumerate(compute_exact_scores(question, entries, metric))
            if id_ % 7
        )
        expected += [
            (question_id, rank, id_, pytest.approx(-score))
            for rank, (score, id_) in enumerate(ranked[:5], 1)
        ]
    assert (
        collect_tuples(matches_df, "question_id", "match_rank", "entry_id", "score")
        == expected
    )


@pytest.mark.parametrize("metric", search.METRICS)
@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_top_k_in_tile_distinguishes_scores_beyond_float32_precision(metric, scale):
    rng = np.random.default_rng(3)
    vectors = (scale * (rng.normal(size=32) + rng.normal(0, 1e-5, (400, 32)))).astype(
        "f"
    )
    questions, entries = vectors[:20], vectors[20:]
    question_table = pa.table(
        {"question_id": range(len(questions)), "embedding": list(questions)}
    )
    entry_table = pa.table(
        {"entry_id": range(len(entries)), "embedding": list(entries)}
    )
    actual = top_k_in_tile(question_table, entry_table, 3, metric, -np.inf)[
        "entry_id"
    ].to_pylist()
    assert actual == [
        id_
        for question in questions
        for id_ in np.argsort(-compute_exact_scores(question, entries, metric))[:3]
    ]


def test_approximate_search_has_high_recall_on_small_clusters_and_is_deterministic(
    spark,
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(400, 32))
    questions, entries = (
        (rng.choice(centroids, n) + rng.normal(0, 0.5, (n, 32))).astype("f")
        for n in (1000, 4000)
    )
    dfs = make_vector_df(spark, questions, "question_id"), make_vector_df(
        spark, entries, "entry_id"
    )
    matches = collect_tuples(approximate_search(*dfs, 32))
    scores = np.array(
        [compute_exact_scores(question, entries, "cosine") for question in questions]
    )
    expected_pairs = {
        (q, e)
        for q, row in enumerate(scores)
        for e in np.argsort(-row)[:8]
        if row[e] >= 0.7
    }
    assert len(expected_pairs & {row[:2] for row in matches}) >= 0.9 * len(
        expected_pairs
    )
    assert (
        collect_tuples(approximate_search(*(df.repartition(3) for df in dfs), 32))
        == matches
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_approximate_matches_have_exact_scores_and_high_recall(request, spark, data):
    data_dir = request.getfixturevalue(data)
    ranked_sql = f"""
        SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, catalog_id) AS true_rank
        FROM ({load_expected_sql("cosine_pairs")}) WHERE score >= 0.7"""
    exact = {
        (row["question_id"], row["catalog_id"]): row
        for row in run_sql(ranked_sql, data_dir)
    }
    approx = {
        (row["question_id"], row["catalog_id"]): row
        for row in collect_dicts(queries.similarity_search_approx(spark, data_dir))
    }
    assert all(
        row["score"] == pytest.approx(exact[pair]["score"]) and row["match_rank"] <= 8
        for pair, row in approx.items()
    )
    expected_pairs = {pair for pair, row in exact.items() if row["true_rank"] <= 8}
    assert len(expected_pairs & set(approx)) >= 0.9 * len(expected_pairs)


def test_reranking_keeps_five_of_ten_nearest_neighbors(spark, odd_dir):
    top_ten_sql = load_expected_sql("similarity_search").replace(
        "match_rank <= 8 AND score >= 0.3", "match_rank <= 10"
    )
    nearest = {
        (row["question_id"], row["catalog_id"], row["match_rank"])
        for row in run_sql(top_ten_sql, odd_dir)
    }
    reranked_df = queries.rerank_matches(spark, odd_dir)
    assert (
        set(collect_tuples(reranked_df, "question_id", "catalog_id", "match_rank"))
        < nearest
    )
    assert collect_tuples(reranked_df, "question_id", "rerank") == sorted(
        (question_id, rank) for question_id, _, rank in nearest if rank <= 5
    )


def test_reranking_uses_rare_shared_terms_or_custom_model(spark):
    passages = [
        "the level of the player",
        "the churn_risk score",
        "the install date",
        None,
    ]
    rows = [
        (1, rank, 0.9 - rank / 100, "What is the Churn risk?", text)
        for rank, text in enumerate(passages)
    ]
    df = create_literal_df(
        spark,
        rows,
        "question_id int, match_rank int, score double, question string, passage string",
    )
    assert values(
        context.most_relevant(context.add_lexical_relevance(df, df), 1), "passage"
    ) == [passages[1]]
    model_scored_df = context.add_model_relevance(
        df, lambda _, texts: ["date" in text for text in texts]
    )
    assert values(context.most_relevant(model_scored_df, 1), "passage") == [passages[2]]


def test_chunks_fully_cover_long_text(spark):
    body = "".join(
        f"w{number}😀{'. ' if number % 7 else ' '}" for number in range(60_000)
    )
    manuals_df = create_literal_df(spark, [(1, body)], "document_id int, body string")
    chunks = collect_tuples(
        split_overlapping_chunks(manuals_df), "start_offset", "chunk_text"
    )
    assert [start for start, _ in chunks] == list(range(0, len(body), 800))
    assert all(
        text.startswith(body[start : start + 800].strip()) and len(text) <= 1000
        for start, text in chunks
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_document_embeddings_have_unit_norm_and_preserve_similarity(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    texts = {
        row["doc_id"]: row["text"]
        for row in run_sql("FROM documents", data_dir)
        if (row["text"] or "").strip(" \t\r\n")
    }
    vectors = {
        row["doc_id"]: row
        for row in collect_dicts(queries.embed_documents(spark, data_dir))
    }
    assert {id_: row["text_length"] for id_, row in vectors.items()} == {
        id_: len(text) for id_, text in texts.items()
    }
    matrix = np.array([vectors[id_]["embedding"] for id_ in texts])
    assert np.allclose(np.linalg.norm(matrix, axis=1), 1)
    words = [set(text.split()) for text in texts.values()]
    cosines = matrix @ matrix.T
    pairs = (
        pair
        for pair in combinations(range(len(words)), 2)
        if 0.8 <= len(words[pair[0]]) / (len(words[pair[1]]) or 1) <= 1.25
    )
    similar_scores = [
        cosines[a, b]
        for a, b in pairs
        if len(words[a] & words[b]) >= 0.8 * len(words[a] | words[b])
    ]
    assert similar_scores and min(similar_scores) > np.median(cosines)


def test_embed_is_independent_of_batch_size_and_rejects_missing_vectors(spark, odd_dir):
    documents_df = Inputs(spark, odd_dir).read("documents")
    assert collect_tuples(embed(documents_df, "text", batch_size=1)) == collect_tuples(
        embed(documents_df, "text")
    )
    with pytest.raises(Exception, match="one finite vector"):
        embed(documents_df, "text", lambda texts: [[1.0]]).collect()


def test_reindexing_replaces_manual_sections_and_keeps_vectors_aligned_with_text(
    make_inputs, warehouse
):
    def reindex(bodies: dict[int, str], *args) -> list[tuple]:
        manuals = [
            {"document_id": id_, "kind": "manual", "body": body}
            for id_, body in bodies.items()
        ]
        jobs.index_manuals(
            make_inputs(workspace_docs=manuals),
            warehouse,
            *args,
            encoder=make_length_encoder(),
        )
        stored_rows = collect_tuples(
            warehouse["manual_vectors"].read(), "index_space", "content", "embedding"
        )
        assert all(
            vector[0] / vector[1] == pytest.approx(len(content))
            for _, content, vector in stored_rows
        )
        return [row[:2] for row in stored_rows]

    reindex({1: "# one\n# three", 2: "other", 3: "emptied"}, "a")
    assert reindex({1: "# shortened", 3: ""}, "a") == [
        ("a", "# shortened"),
        ("a", "other"),
    ]
    reindex({1: "elsewhere"}, "b")
    assert reindex({1: "only"}, "a", True) == [("a", "only"), ("b", "elsewhere")]


def test_question_retrieves_relevant_manual_section(make_inputs, warehouse):
    manual = "# Revenue\nSum the price of each purchase.\n# Retention\nPlayers who return on day seven."
    documents = [
        {"document_id": 1, "kind": "manual", "file_name": "metrics.md", "body": manual},
        {
            "document_id": 2,
            "kind": "question",
            "body": "Which players return on day seven?",
        },
        {"document_id": 3, "kind": "question", "body": " "},
    ]
    inputs = make_inputs(workspace_docs=documents)
    jobs.index_manuals(inputs, warehouse)
    jobs.build_manual_contexts(inputs, warehouse)
    empty_context, matched_context = values(
        warehouse["manual_contexts"].read(), "context"
    )
    assert empty_context == "" and matched_context.startswith(
        "[Context 1 - Source: metrics.md, Section: Retention,"
    )
    assert "Revenue" not in matched_context


def test_blank_documents_are_counted(spark, odd_dir, warehouse):
    report = jobs.embed_collection(
        Inputs(spark, odd_dir), warehouse, make_length_encoder()
    )
    assert report == {"vectors": 5, "blank_texts": 2}


@pytest.fixture
def catalog_inputs(make_inputs):
    stored_descriptions = {
        "same": "kept",
        "retyped": "described",
        "bare": " ",
        "dropped": "gone",
    }
    live_types = {
        "same": "INT64",
        "retyped": "STRING",
        "bare": "STRING",
        "new": "INT64",
    }
    rows = [
        *(
            {
                "origin": "stored",
                "column_name": name,
                "column_description": description,
                "embedding": [0.5, 2.0],
            }
            for name, description in stored_descriptions.items()
        ),
        *(
            {"origin": "live", "column_name": name, "column_type": dtype}
            for name, dtype in live_types.items()
        ),
        {
            "origin": "stored",
            "column_name": "elsewhere",
            "related_table": "other",
            "index_space": "other",
        },
    ]
    defaults = {"related_table": "t", "column_type": "INT64"}
    return make_inputs(
        column_catalog=[
            {"catalog_id": id_, **defaults, **row} for id_, row in enumerate(rows)
        ]
    )


def test_catalog_sync_supports_dry_run_interruption_table_filter_and_rerun(
    catalog_inputs, warehouse, stop_writing
):
    expected_counts = {"added": 1, "removed": 1, "unchanged": 1, "updated": 2}
    dry_run_report = jobs.sync_catalog(
        catalog_inputs, warehouse, RUN_TIME, "t", dry_run=True
    )
    changes = dict(
        collect_tuples(dry_run_report.pop("changes"), "column_name", "change")
    )
    assert dry_run_report == expected_counts
    assert changes == {
        "bare": "updated",
        "dropped": "removed",
        "new": "added",
        "retyped": "updated",
    }
    assert not warehouse["catalog_changes"].exists()
    with stop_writing("column_catalog"):
        jobs.sync_catalog(catalog_inputs, warehouse, RUN_TIME)
    assert (
        jobs.sync_catalog(catalog_inputs, warehouse, RUN_TIME, "t") == expected_counts
    )
    assert jobs.sync_catalog(catalog_inputs, warehouse, RUN_TIME, "t") == {
        "unchanged": 4
    }
    descriptions = dict(
        collect_tuples(
            warehouse["column_catalog"].read(), "column_name", "column_description"
        )
    )
    assert descriptions == {
        "same": "kept",
        "retyped": "described",
        "bare": " ",
        "new": "",
        "elsewhere": None,
    }


def test_vector_sync_embeds_only_changed_columns_with_descriptions(
    catalog_inputs, warehouse
):
    def encode(texts):
        assert all("retyped" in text and "STRING" in text for text in texts)
        return [[0, 3]] * len(texts)

    for expected_counts in ({"embedded": 1, "kept": 1}, {"kept": 2}):
        report = jobs.sync_catalog_vectors(catalog_inputs, warehouse, RUN_TIME, encode)
        assert report == {"deleted": 2, "skipped": 2, **expected_counts}
        vectors = dict(
            collect_tuples(
                warehouse["column_vectors"].read(), "column_name", "embedding"
            )
        )
        assert vectors == {"same": [0.5, 2], "bare": [0.5, 2], "retyped": [0, 1]}


def test_catalog_indexing_is_idempotent_and_can_clear_namespace(
    catalog_inputs, make_inputs, warehouse
):
    assert [
        jobs.index_catalog(catalog_inputs, warehouse)["vectors"] for _ in range(2)
    ] == [5, 5]
    assert jobs.index_catalog(make_inputs(), warehouse, clear_namespace="other") == {
        "vectors": 4
    }


def test_refresh_updates_stale_vectors_after_catalog_only_sync(
    catalog_inputs, warehouse
):
    jobs.sync_catalog(catalog_inputs, warehouse, RUN_TIME)
    with pytest.raises(Exception, match="the index has size 2"):
        jobs.refresh_catalog(
            catalog_inputs, warehouse, RUN_TIME, "t", encoder=word_counts(5)
        )
    report = jobs.refresh_catalog(
        catalog_inputs,
        warehouse,
        RUN_TIME,
        "t",
        encoder=lambda texts: [[0, 3]] * len(texts),
    )
    assert (
        report["columns_updated"],
        report["vectors_before"],
        report["vectors_after"],
    ) == (0, 4, 3)
    vectors = dict(
        collect_tuples(warehouse["column_vectors"].read(), "column_name", "embedding")
    )
    assert vectors == {"same": [0.5, 2], "bare": [0.5, 2], "retyped": [0, 1]}


def test_search_finds_newly_indexed_column_and_custom_scorer_overrides_ranking(
    make_inputs, warehouse
):
    column = {
        "origin": "live",
        "related_table": "t",
        "column_type": "INT64",
        "index_space": "s",
    }
    inputs = make_inputs(
        column_catalog=[
            {"catalog_id": n, "column_name": name, **column}
            for n, name in enumerate(["churn", "age"])
        ],
        workspace_docs=[
            {
                "document_id": 1,
                "kind": "question",
                "index_space": "s",
                "body": "Which column has churn?",
            }
        ],
    )
    jobs.index_and_search(
        inputs, warehouse, RUN_TIME, min_score=0.1, encoder=word_counts(500)
    )
    assert collect_tuples(
        warehouse["question_matches"].read(), "match_rank", "column_name"
    ) == [(1, "churn"), (2, "age")]
    jobs.search_catalog(
        inputs,
        warehouse,
        8,
        0.1,
        word_counts(500),
        lambda _, texts: ["age" in text for text in texts],
    )
    (matched_context,) = values(warehouse["question_contexts"].read(), "context")
    assert matched_context.startswith("[Context 1 - Source: t, Section: age")


def test_refresh_isolates_failed_table_and_retry_rewrites_only_its_partition(
    make_inputs, warehouse
):
    origin_fields = {
        "stored": {"column_type": "INT64", "embedding": [1.0, 0.0]},
        "live": {"column_type": "STRING"},
    }
    rows = [
        {
            "origin": origin,
            "related_table": table,
            "column_name": "c",
            "column_description": "text",
            **fields,
        }
        for table in ("first", "broken", "last")
        for origin, fields in origin_fields.items()
    ]
    inputs = make_inputs(
        column_catalog=[{"catalog_id": id_, **row} for id_, row in enumerate(rows)]
    )

    def encode_except_broken(texts):
        return [[0, 1] for text in texts if "broken" not in text]

    with pytest.raises(StepsFailed) as exc_info:
        jobs.refresh_catalog(inputs, warehouse, RUN_TIME, encoder=encode_except_broken)
    report = exc_info.value.report
    assert [name for name, outcome in report.items() if not outcome["succeeded"]] == [
        "table broken"
    ]
    assert report["totals"]["result"]["vectors_embedded"] == 2

    tables = [warehouse["column_catalog"], warehouse["column_vectors"]]
    before = list(map(files_by_partition, tables))
    jobs.refresh_catalog(
        inputs,
        warehouse,
        RUN_TIME,
        "broken",
        encoder=lambda texts: [[0, 1]] * len(texts),
    )
    assert [
        (len(files), len(changed_partitions(table, files)))
        for table, files in zip(tables, before)
    ] == [(3, 1)] * 2
    assert values(warehouse["catalog_refresh"].read(), "columns_updated") == [1, 1, 1]


@pytest.mark.parametrize("size", [2, 3])
def test_single_table_sync_reads_only_its_bucket_and_preserves_vector_dimension(
    make_inputs, warehouse, size
):
    def make_catalog_inputs(live_type: str) -> Inputs:
        common = {
            "column_name": "id",
            "column_description": "The id.",
            "embedding": [1.0, 0.0],
        }
        rows = enumerate(product("abc", (("stored", "INT64"), ("live", live_type))))
        return make_inputs(
            column_catalog=[
                {
                    "catalog_id": id_,
                    "related_table": table,
                    "origin": origin,
                    "column_type": dtype,
                    **common,
                }
                for id_, (table, (origin, dtype)) in rows
            ]
        )

    jobs.refresh_catalog(make_catalog_inputs("INT64"), warehouse, RUN_TIME)
    if size == 3:
        encoder = make_hashing_encoder(size)
        jobs.index_and_search(
            make_catalog_inputs("INT64"), warehouse, RUN_TIME, encoder=encoder
        )
    with patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy:
        report = jobs.refresh_catalog(
            make_catalog_inputs("STRING"), warehouse, RUN_TIME, "b"
        )
    read_args = [
        call.args[1:]
        for call in read_spy.call_args_list
        if call.args[0].layout.partition
    ]
    assert read_args and all(
        partitions and len(partitions[0]) == 1 for partitions in read_args
    )
    assert (report["vectors_embedded"], report["vectors_after"]) == (1, 1)
    vectors_df = (
        warehouse["column_vectors"]
        .read()
        .select("related_table", "column_type", F.size("embedding"))
    )
    assert collect_tuples(vectors_df) == [
        ("a", "INT64", size),
        ("b", "STRING", size),
        ("c", "INT64", size),
    ]


def test_passages_and_contexts_are_not_broadcast(make_inputs, warehouse, capsys):
    column = {
        "catalog_id": 1,
        "origin": "live",
        "related_table": "t",
        "column_name": "churn",
        "column_type": "INT64",
    }
    inputs = make_inputs(
        column_catalog=[{**column, "index_space": "s"}],
        workspace_docs=[
            {
                "document_id": 1,
                "kind": "question",
                "index_space": "s",
                "body": "Which column has churn?",
            }
        ],
    )
    with patch.object(
        Table, "replace", autospec=True, side_effect=Table.replace
    ) as replace_spy:
        report = jobs.index_and_search(
            inputs, warehouse, RUN_TIME, min_score=0.1, encoder=word_counts(500)
        )
    assert report == {"vectors": 1, "matches": 1, "questions": 1}
    written_dfs = {
        call.args[0].path: call.args[1] for call in replace_spy.call_args_list
    }
    for name in ("question_matches", "question_contexts"):
        written_dfs[warehouse[name].path].explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan
        assert (
            "BroadcastHashJoin [entry_id" not in plan
            and "BroadcastHashJoin [question_id" not in plan
        )


@pytest.mark.parametrize(
    "metric, namespace", [("cosine", "index_space"), ("euclidean", None)]
)
def test_packed_sparse_vectors_return_same_matches_as_dense(spark, metric, namespace):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(90, 43)) * (rng.random((90, 43)) < 0.3)
    dfs = make_vector_df(spark, vectors[:30], "question_id"), make_vector_df(
        spark, vectors[30:], "entry_id"
    )
    dense_matches, packed_matches = (
        collect_tuples(
            search.exact_search(
                *dfs,
                k=3,
                metric=metric,
                namespace=namespace,
                tile_rows=20,
                packed=is_packed,
            )
        )
        for is_packed in (False, True)
    )
    assert packed_matches == dense_matches and len(dense_matches) == 90
