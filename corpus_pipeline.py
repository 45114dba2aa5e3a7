"""Convert raw documents to training tokens: quality filtering, deduplication, decontamination and BPE encoding.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Empty input
produces empty output. See `gamesift.llm` for how null ids and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gamesift.llm.bpe import encode_documents
from gamesift.llm.decontamination import drop_contaminated
from gamesift.llm.near_duplicates import drop_near_duplicates
from gamesift.llm.queries import (
    read_table,
    train_default_quality_model,
    resolve_tokenizer_path,
)
from gamesift.llm.repeats import remove_repeated_spans
from gamesift.sources.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those whose text is null or has no words."""
    return train_default_quality_model(spark, sf_dir).keep_good(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster. Identical rows are kept once."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated 100-byte spans, drop documents left empty, and update `n_chars`.

    `n_chars` is updated only if it exists and is numeric. It is set to null where the length overflows its type.
    """
    deduplicated_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns or not isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").try_cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, token `ids`, `n_tokens` and the `text` decoded from the ids."""
    encoded_df = encode_documents(docs, resolve_tokenizer_path(), decode_again=True)
    return encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.col("decoded").alias("text"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/rows")
        docs = spark.read.parquet(f"{folder.path}/rows")
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
