"""BPE encoding and decoding of documents, matching the output of the tokenizers library.

Each task runs a streaming transducer. It returns to its initial state after each piece (roughly a word), so results
for recent pieces are cached. Added tokens are emitted where their strings appear in the text and are never inserted
otherwise.
"""

from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import Ragged
from gamesift.llm.tasks import Batches, Columns, map_batches, map_partitions
from gamesift.llm.transducer import (
    StreamingDecoder,
    StreamingEncoder,
    build_merge_rules,
)
from gamesift.llm.vocabulary import PieceCache, Vocabulary, sanitize_texts

CHUNK_SIZE = 1 << 16


def encode_documents(
    docs: DataFrame, tokenizer_file: str, decode_again: bool = False
) -> DataFrame:
    """Tokenize documents and return `doc_id` and token `ids`. Null or empty text produces an empty list.

    If `decode_again` is set, also decode the ids in the same pass and return the text in a `decoded` column.
    """
    vocabulary = Vocabulary.load(tokenizer_file)
    merge_rules = build_merge_rules(vocabulary)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        cache = PieceCache(
            vocabulary,
            partial(map, partial(_encode_piece, StreamingEncoder(merge_rules))),
        )
        for batch in batches:
            ids = cache.encode(batch["text"])
            decoded = _decode_all(vocabulary.tokens, ids) if decode_again else None
            yield {"doc_id": batch["doc_id"], "ids": ids.to_lists(), "decoded": decoded}

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_partitions(
        sanitize_texts(docs).select("doc_id", "text"), encode_partition, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null and out-of-vocabulary ids are skipped, a null list decodes to an empty string, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    tokens = Vocabulary.load(tokenizer_file).tokens
    return map_batches(
        encoded_df.select("doc_id", F.col("ids").cast("array<long>").alias("ids")),
        lambda batch: {
            "doc_id": batch["doc_id"],
            "text": _decode_all(tokens, Ragged.of_lists(batch["ids"])),
        },
        "doc_id long, text string",
    )


def _encode_piece(encoder: StreamingEncoder, piece: bytes) -> bytes:
    text, ids = piece.decode(), array("I")
    for start in range(0, len(text), CHUNK_SIZE):
        ids.fromlist(
            encoder.feed(
                text[start : start + CHUNK_SIZE], final=start + CHUNK_SIZE >= len(text)
            )
        )
    return ids.tobytes()


def _decode_all(tokens: Ragged, id_sequences: Ragged) -> list[str]:
    decoder = StreamingDecoder(tokens)

    def decode(ids: np.ndarray) -> str:
        starts = range(0, len(ids), CHUNK_SIZE)
        return "".join(
            decoder.feed(
                ids[start : start + CHUNK_SIZE], final=start + CHUNK_SIZE >= len(ids)
            )
            for start in starts
        )

    return [decode(ids) for ids in id_sequences]
