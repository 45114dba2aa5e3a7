import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gamesift.operators.frames import create_literal_df
from tests.llm.corpus import documents, edge_case_rows, random_text

CLEAN_DOCS = [
    (doc_id, random_text(doc_id, 120, vocabulary=300)) for doc_id in range(60)
]
LOW_QUALITY_DOCS = [
    (doc_id, random_text(doc_id, 120, vocabulary=300).upper().replace(" ", "$$ "))
    for doc_id in range(100, 130)
]
BENCHMARK_ITEM = random_text(700, 14, vocabulary=300)
UNIQUE_TEXT = random_text(701, 200, vocabulary=300)
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[1][1] + " w1"),
    (202, f"{UNIQUE_TEXT}\n{CLEAN_DOCS[2][1]}"),
    (203, f"{random_text(702, 100, vocabulary=300)} {BENCHMARK_ITEM}"),
    (204, None),
    CLEAN_DOCS[3],
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in CLEAN_DOCS[:40] + LOW_QUALITY_DOCS[:20]
    ]
    tables = {
        "documents": documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS),
        "labels": create_literal_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_all_filters_and_preserves_clean_documents(
    spark, data_dir, tokenizer_file
):
    rows = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert [(row.doc_id, row.text) for row in rows] == [
        *CLEAN_DOCS,
        (202, f"{UNIQUE_TEXT}\n"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert all(
        row.ids == tokenizer.encode(row.text).ids and row.n_tokens == len(row.ids)
        for row in rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    docs_df = documents(spark, CLEAN_DOCS + edge_case_rows()).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result_df = stage(spark, docs_df, data_dir)
    rows = result_df.collect()
    assert {doc_id for doc_id, _ in CLEAN_DOCS} <= {row.doc_id for row in rows}
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
    assert name != "repeated_passages" or all(
        row.n_chars == len(row.text) for row in rows if row.text is not None
    )
    assert stage(spark, docs_df.limit(0), data_dir).isEmpty()


def test_non_numeric_length_column_is_unchanged(spark, data_dir):
    docs_df = documents(spark, CLEAN_DOCS[:1]).withColumn(
        "n_chars", F.array(F.lit("many"))
    )
    assert corpus_pipeline.cut_repeated_passages(
        spark, docs_df, data_dir
    ).first().n_chars == ["many"]
