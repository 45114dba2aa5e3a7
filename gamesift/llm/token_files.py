"""Write a corpus as compact token ids for training, and read it back.

A token directory holds two Parquet tables, so Spark can commit the files on any storage, even after executor loss:

- `ranking` maps each `rank` to its `token_id`. The most frequent token has rank 0, so most tokens take one byte.
- `blocks/part=N` holds consecutive documents in each row: their `doc_ids` and `lengths` in tokens, their global
  token offset (`start`), and their ranks encoded as `varbyte` `control` and `data` bytes.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamesift.llm import varbyte
from gamesift.llm.arrays import Ragged, lengths_to_offsets
from gamesift.llm.documents import KEY_COLUMNS
from gamesift.llm.tasks import Batches, Columns, block_writer, map_partitions, workspace
from gamesift.llm.vocabulary import PieceCache, Vocabulary, sanitize_texts

PIECES_PER_CALL = 256

_LOCATION_SCHEMA = "part int, start long, doc_ids array<long>, lengths array<long>"
_BLOCK_SCHEMA = f"{_LOCATION_SCHEMA}, control binary, data binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Encode every row with the tokenizers library, append `end_id`, and write all ids in document order.

    Null and empty texts produce only `end_id`, and duplicate rows are preserved. The output directory must be new.
    The ranking is written last, so the partial output of a failed job cannot be read.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(tokenizer_file)
    id_count = max(len(vocabulary.tokens), end_id + 1)
    id_type = np.min_scalar_type(id_count)
    sort_columns = [F.asc_nulls_last(name) for name in KEY_COLUMNS]
    sorted_docs = (
        sanitize_texts(docs)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    tokenize = partial(
        _tokenize,
        vocabulary,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id,
        id_type,
    )
    schema = f"{_LOCATION_SCHEMA}, ids binary, token_id array<int>, uses array<long>"
    tokenized = map_partitions(
        sorted_docs.withColumn("part", F.spark_partition_id()), tokenize, schema
    )
    with workspace(spark, "tokens") as scratch:
        staged_path = scratch.new_path("ids")
        block_writer(tokenized).parquet(staged_path)
        staged = spark.read.schema(schema).parquet(staged_path)

        # Only one row per token id and one per partition are collected to the driver.
        counts = (
            staged.select(F.inline(F.arrays_zip("token_id", "uses")))
            .groupBy("token_id")
            .sum("uses")
            .toArrow()
        )
        ranking = np.asarray(
            counts.sort_by([("sum(uses)", "descending"), ("token_id", "ascending")])[
                "token_id"
            ]
        )
        block_size = F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda total, length: total + length
        )
        part_sizes = dict(
            sorted(staged.groupBy("part").agg(F.sum(block_size)).collect())
        )
        ranks = np.zeros(id_count, np.uint32)
        ranks[ranking] = np.arange(len(ranking))
        reencode = partial(
            _reencode_blocks,
            ranks,
            id_type,
            dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0))),
        )

        blocks = map_partitions(
            staged.drop("token_id", "uses"), reencode, _BLOCK_SCHEMA
        ).sortWithinPartitions("part", "start")
        block_writer(blocks).parquet(
            f"{path}/blocks", partitionBy="part", compression="none"
        )
    ranking_table = pa.table(
        {"rank": np.arange(len(ranking), dtype=np.int32), "token_id": ranking}
    )
    spark.createDataFrame(ranking_table).coalesce(1).write.parquet(f"{path}/ranking")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start`, `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is true, a binary value of little-endian unsigned 32-bit integers.
    """
    ranking = spark.read.parquet(f"{path}/ranking").toArrow().sort_by("rank")
    token_ids = np.asarray(ranking["token_id"]).astype("<u4")

    def decode_blocks(batches: Batches) -> Iterator[Columns]:
        for block in _rows(batches):
            offsets = lengths_to_offsets(block["lengths"])
            ids = Ragged(
                token_ids[varbyte.decode(block["control"], block["data"], offsets[-1])],
                offsets,
            )
            yield {
                "doc_id": block["doc_ids"],
                "start": block["start"] + offsets[:-1],
                "n_tokens": block["lengths"],
                "ids": ids.to_binary() if packed else ids.to_lists(),
            }

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_partitions(
        spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks"),
        decode_blocks,
        schema,
    )


def _tokenize(
    vocabulary: Vocabulary,
    tokenizer_json: str,
    end_id: int,
    id_type: np.dtype,
    batches: Batches,
) -> Iterator[Columns]:
    """Yield one block of raw token ids per batch, with its offset in the partition and the count of each id."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = PieceCache(vocabulary, partial(_encode_pieces, vocabulary, tokenizer))
    start = 0
    for batch in batches:
        ids = cache.encode(batch["text"]).append(end_id)
        counts = np.bincount(ids.values)
        yield {
            "part": batch["part"][:1],
            "start": [start],
            "doc_ids": [batch["doc_id"].to_pylist()],
            "lengths": [ids.lengths],
            "ids": [ids.values.astype(id_type).tobytes()],
            "token_id": [np.flatnonzero(counts).astype(np.int32)],
            "uses": [counts[counts > 0]],
        }
        start += len(ids.values)


def _encode_pieces(
    vocabulary: Vocabulary, tokenizer: Tokenizer, pieces: list[bytes]
) -> list[bytes]:
    """Return each piece's token ids. Pieces are concatenated where safe, as the library is twice as fast on long texts."""
    piece_bytes = Ragged.of_bytes(pa.array(pieces, pa.binary()))
    can_concat = vocabulary.safe_cuts(piece_bytes.values)[piece_bytes.offsets[:-1]] & (
        piece_bytes.lengths > 1
    )
    can_concat[::PIECES_PER_CALL] = False
    texts = (
        b"".join(pieces[start:end]).decode()
        for start, end in pairwise([*np.flatnonzero(~can_concat), len(pieces)])
    )
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
    offsets = np.searchsorted(
        lengths_to_offsets(vocabulary.tokens.lengths[ids]), piece_bytes.offsets
    )
    return Ragged(ids, offsets).to_binary().to_numpy(zero_copy_only=False).tolist()


def _reencode_blocks(
    ranks: np.ndarray, id_type: np.dtype, part_starts: dict[int, int], batches: Batches
) -> Iterator[Columns]:
    for block in _rows(batches):
        control, data = varbyte.encode(ranks[np.frombuffer(block.pop("ids"), id_type)])
        block |= {
            "start": part_starts[block["part"]] + block["start"],
            "control": control,
            "data": data,
        }
        yield {name: [value] for name, value in block.items()}


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
