import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gamesift.llm import varbyte
from gamesift.llm.bpe import decode_documents, encode_documents
from gamesift.llm.queries import read_table, token_file_round_trip
from gamesift.llm.token_files import read_token_files, write_token_files
from gamesift.llm.transducer import (
    StreamingDecoder,
    StreamingEncoder,
    build_merge_rules,
    compute_lookahead,
)
from gamesift.llm.vocabulary import PieceCache, Vocabulary
from gamesift.operators.frames import create_literal_df
from tests.llm.corpus import to_multiset, documents, edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *"'slrevd a1!<\n\t\r\x1c\x85\xa0 　é漢🙂Ᲊ",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|end",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file) -> Vocabulary:
    return Vocabulary.load(tokenizer_file)


@pytest.fixture(scope="module")
def rules(vocabulary):
    return build_merge_rules(vocabulary)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=80)))
        for doc_id in range(400)
    ] + edge_case_rows()


def get_reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_varbyte_control_byte_stores_lengths_of_four_integers():
    assert varbyte.encode(np.array([1, 256, 65_536, 2**24, 255])) == (
        bytes([0b11_10_01_00, 0]),
        bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_varbyte_round_trip(numbers):
    assert (
        varbyte.decode(*varbyte.encode(np.array(numbers)), len(numbers)).tolist()
        == numbers
    )


@settings(deadline=None, database=None, max_examples=400)
@given(edge_case_texts, st.integers(1, 9))
def test_streaming_encoder_matches_reference_for_any_chunk_size(
    library, rules, text, chunk_size
):
    encoder = StreamingEncoder(rules)
    ids = [
        token
        for start in range(0, len(text), chunk_size)
        for token in encoder.feed(text[start : start + chunk_size])
    ]
    assert ids + encoder.feed("", final=True) == get_reference_token_ids(library, text)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123456789", "-=_*.'", " \n", "ÃÂ", "漢字"]
)
def test_streaming_encoder_uses_constant_memory_for_long_words(
    library, rules, alphabet
):
    text = "".join(
        random.Random(0).choices(
            [*alphabet, *(letter * 40 for letter in alphabet)], k=400
        )
    )
    encoder, ids = StreamingEncoder(rules), []
    for start in range(0, len(text), 50):
        ids += encoder.feed(text[start : start + 50])
        assert encoder.held <= 2 * rules.lookahead + 150 < len(text) / 2
    assert ids + encoder.feed("", final=True) == get_reference_token_ids(library, text)


def test_lookahead_accounts_for_merge_chains():
    a, b, c, d = range(4)
    lengths = [1, 1, 1, 1, 2, 2, 2]
    assert compute_lookahead([(c, d, 4), (b, c, 5), (a, b, 6)], lengths) == 3
    assert compute_lookahead([(a, b, 4), (b, c, 5), (c, d, 6)], lengths) == 1
    with pytest.raises(ValueError):
        compute_lookahead([(a, 5, 4), (b, c, 5)], lengths)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(94, 187) | st.integers(0, 50_300), max_size=20))
def test_streaming_decoder_matches_reference(library, vocabulary, ids):
    decoder = StreamingDecoder(vocabulary.tokens)
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.feed(
        np.array([]), final=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_piece_cache_encodes_correctly_after_eviction(
    library, vocabulary, rows, monkeypatch
):
    monkeypatch.setattr("gamesift.llm.vocabulary.CACHE_BYTES", 2000)
    cache = PieceCache(
        vocabulary,
        lambda misses: (
            np.uint32(get_reference_token_ids(library, piece.decode())).tobytes()
            for piece in misses
        ),
    )
    for _, text in rows[:50]:
        assert cache.encode(
            pa.array([text.encode()])
        ).values.tolist() == get_reference_token_ids(library, text)


def test_rejects_unsupported_tokenizer_config(tokenizer_file, tmp_path):
    config = json.loads(Path(tokenizer_file).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary.load(str(tmp_path / "other.json"))


def test_encode_documents_matches_reference_and_round_trips(
    spark, fine_grained, library, tokenizer_file, rows
):
    encoded_df = encode_documents(
        documents(spark, rows), tokenizer_file, decode_again=True
    )
    actual = to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in encoded_df.collect()
    )
    assert actual == to_multiset(
        (doc_id, tuple(get_reference_token_ids(library, text)), text or "")
        for doc_id, text in rows
    )
    assert encode_documents(documents(spark, []), tokenizer_file).collect() == []


def test_handles_invalid_utf8_and_invalid_token_ids(spark, tokenizer_file):
    # The invalid UTF-8 byte is synthetic test data.
    invalid_text_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string").alias("text")
    )
    invalid_ids_df = create_literal_df(
        spark,
        [(1, None), (2, []), (None, [64, None, -1, 10**6, 65])],
        "doc_id long, ids array<int>",
    )
    decoded_df = decode_documents(
        encode_documents(invalid_text_df, tokenizer_file).union(invalid_ids_df),
        tokenizer_file,
    )
    assert dict(decoded_df.collect()) == {0: "a�", 1: "", 2: "", None: "ab"}


def test_token_files_store_all_ids_in_document_order(
    spark, fine_grained, library, tokenizer_file, rows, tmp_path
):
    write_token_files(documents(spark, rows), str(tmp_path), tokenizer_file, end_id=2)
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = to_multiset(
        (doc_id, (*get_reference_token_ids(library, text), 2)) for doc_id, text in rows
    )
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in stored_rows) == expected
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows), initial=0)
    )[:-1]

    files = sorted(
        tmp_path.glob("blocks/*/*.parquet"),
        key=lambda file: int(file.parent.name.removeprefix("part=")),
    )
    blocks = [
        block for file in files for block in pq.ParquetFile(file).read().to_pylist()
    ]
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert (
        [doc_id for block in blocks for doc_id in block["doc_ids"]]
        == [row.doc_id for row in stored_rows]
        == sorted_doc_ids
    )
    ranks = [
        varbyte.decode(block["control"], block["data"], sum(block["lengths"]))
        for block in blocks
    ]
    assert len(files) > 1 and (np.diff(np.bincount(np.concatenate(ranks))) <= 0).all()


def test_empty_input_writes_empty_token_files_that_cannot_be_overwritten(
    spark, tokenizer_file, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, end_id=2)
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            documents(spark, [(1, "late")]), str(tmp_path), tokenizer_file, end_id=2
        )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_sample_checksums_match_reference_token_ids(spark, sample_dir, library):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: zlib.crc32(
            np.array([*get_reference_token_ids(library, text), 2], "<u4")
        )
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            token_file_round_trip(spark, sample_dir)
            .select("doc_id", "ids_crc32")
            .collect()
        )
        == expected
    )
