"""Queries that run each operator on its full input table with default settings, reducing large outputs to hashes."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamesift.llm.bpe import encode_documents
from gamesift.llm.decontamination import contamination
from gamesift.llm.language_model import train_language_model
from gamesift.llm.licenses import scan_licenses
from gamesift.llm.near_duplicates import similarity_classes
from gamesift.llm.neighbors import nearest_neighbors
from gamesift.llm.quality import QUALITY_THRESHOLD, QualityModel, train_quality_model
from gamesift.llm.repeats import repeated_spans
from gamesift.llm.sharding import shard_documents
from gamesift.llm.token_files import read_token_files, write_token_files
from gamesift.sources.inputs import Inputs
from gamesift.sources.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
NUM_SHARDS = 8
QUERY_STRIDE = 20
NUM_NEIGHBORS = 20


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a model trained on 90% of the documents; the rest are `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, folds=10)
    model = train_language_model(docs.where(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality probability and `predicted` label. `held_out` labels are excluded from training."""
    scores = train_default_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licenses and notices in each document, and their most restrictive category."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text duplicates an earlier 100-byte passage, and a hash of the remaining bytes."""
    n_removed = F.col("n_bytes") - F.length("kept")
    return repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    path = f"{create_scratch_folder(spark, 'token-files').path}/tokens"
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(tokenizer_dir),
        END_ID,
    )
    tokenized_docs = read_token_files(spark, path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes. Assignments are not guaranteed stable if a shard is added."""
    manifest = shard_documents(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with the benchmark, and which items they match."""
    return contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of every 20th vector, with recall measured against a brute-force search."""
    is_query = F.col("vec_id") % QUERY_STRIDE == 0
    result = nearest_neighbors(
        read_table(spark, data_dir, "embeddings"), is_query, NUM_NEIGHBORS
    )
    return result.neighbors.withColumn("measured_recall", F.lit(result.recall))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return similarity_classes(read_table(spark, data_dir, "documents")).drop(
        "first_copy_id"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning hashes of the comma-separated token ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(tokenizer_dir), decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(Inputs(spark, data_dir).path(table))


def train_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the documents in `data_dir` and 75% of their labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~_label_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path under `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _label_is_held_out() -> Column:
    return _in_fold(2, folds=4)


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `folds` equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
