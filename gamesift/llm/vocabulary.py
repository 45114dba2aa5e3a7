"""Byte-level BPE vocabularies, and text encoding with a cache of recently encoded pieces."""

import json
from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import Ragged
from gamesift.llm.documents import select_keyed_texts
from gamesift.llm.words import WHITESPACE, dictionary_encode_words

# Bytes stored unescaped in a vocabulary file. All others are mapped to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

CACHE_BYTES = 96 << 20
BYTES_PER_CACHE_ENTRY = 140


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, ordered (left, right, result) merges, and added token ids."""

    tokens: Ragged
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def load(cls, tokenizer_file: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Raise ValueError unless it is a plain byte-level BPE tokenizer."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        ids = config["model"]["vocab"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        escapes = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100))
        bytes_by_id = {
            token_id: token.translate(escapes).encode("latin-1", "ignore")
            for token, token_id in ids.items()
        }
        bytes_by_id |= {token_id: token.encode() for token, token_id in added.items()}
        tokens = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        vocabulary = cls(
            Ragged.of_bytes(tokens), np.array(merges, np.int32).reshape(-1, 3), added
        )
        if np.count_nonzero(vocabulary.tokens.lengths == 1) != 256:
            raise ValueError(f"{tokenizer_file} does not have one token for each byte")
        return vocabulary

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which a text can be split without changing its tokenization.

        A split is safe before whitespace if the next byte cannot start whitespace or an added token. It is also safe
        before punctuation that follows an ASCII letter and does not appear in any added token.
        """
        added_tokens = [token.encode() for token in self.added]
        text = data.tobytes()

        def byte_mask(byte_values: Container[int]) -> np.ndarray:
            return np.frombuffer(
                text.translate(bytes(code in byte_values for code in range(256))), bool
            )

        is_ambiguous = byte_mask(
            WHITESPACE
            + MULTIBYTE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in added_tokens)
        )
        is_split = np.zeros(len(data), bool)
        is_split[:-1] = byte_mask(WHITESPACE)[:-1] & ~is_ambiguous[1:]
        is_split[1:] |= (
            byte_mask(ascii_letters.encode())[:-1]
            & byte_mask(set(punctuation.encode()).difference(*added_tokens))[1:]
        )
        return is_split


class PieceCache:
    """Encodes texts by splitting them into roughly word-sized pieces and caching the token ids of recent pieces.

    `encode_pieces` returns the token ids of each uncached piece as a buffer of unsigned 32-bit integers.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        encode_pieces: Callable[[list[bytes]], Iterable[bytes]],
    ):
        self._vocabulary = vocabulary
        self._encode_pieces = encode_pieces
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, column: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        texts = Ragged.of_bytes(column)
        is_split = np.append(self._vocabulary.safe_cuts(texts.values), True)
        # Never split before a text's last byte, since its lookahead byte belongs to the next text.
        is_split[texts.offsets - 1] = False
        is_split[texts.offsets] = True
        boundaries = np.flatnonzero(is_split)
        pieces = dictionary_encode_words(
            Ragged(texts.values, boundaries), np.searchsorted(boundaries, texts.offsets)
        )
        encoded = self._look_up(pieces.distinct.to_numpy(zero_copy_only=False).tolist())
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids = Ragged.of_lengths(
            np.frombuffer(b"".join(encoded), np.uint32), lengths
        ).take(pieces.codes.values)
        return Ragged(ids.values, ids.offsets[pieces.codes.offsets])

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if self._size > CACHE_BYTES:
            self._known, self._size = {}, 0
        misses = [piece for piece in pieces if piece not in self._known]
        encoded = list(self._encode_pieces(misses))
        self._known.update(zip(misses, encoded))
        self._size += (
            BYTES_PER_CACHE_ENTRY * len(misses)
            + sum(map(len, misses))
            + sum(map(len, encoded))
        )
        return list(map(self._known.__getitem__, pieces))


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_keyed_texts` after replacing invalid UTF-8 sequences with U+FFFD."""
    return select_keyed_texts(
        docs.select(
            "doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text")
        )
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )
