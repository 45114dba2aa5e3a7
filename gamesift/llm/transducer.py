"""Byte-pair encoding as a streaming transducer with bounded lookahead (after Berglund and van der Merwe, 2023)."""

import codecs
import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import repeat

import numpy as np
from tokenizers import Regex, normalizers

from gamesift.llm.arrays import Ragged, changes
from gamesift.llm.vocabulary import Vocabulary

NO_MERGE = sys.maxsize
# Pre-tokenization pattern for byte-level BPE. L, N and S are placeholders for letters, numbers and whitespace.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Maximum number of characters the pattern needs to detect the end of a word, or to resume correctly mid-word.
WORD_LOOKAHEAD = 3


@dataclass(frozen=True)
class MergeRules:
    """BPE lookup tables precomputed from a vocabulary. `lookahead` is in bytes."""

    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    results: list[int]
    token_lengths: list[int]
    lookahead: int
    words: re.Pattern
    added: dict[str, int]

    def merge(self, data: bytes) -> list[int]:
        """Tokenize a whole word by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        get_rank = self.ranks.get
        ids = [self.byte_ids[byte] for byte in data]
        ranks = list(map(get_rank, zip(ids, ids[1:]), repeat(NO_MERGE)))
        while ranks and (rank := min(ranks)) != NO_MERGE:
            idx = ranks.index(rank)
            del ids[idx], ranks[idx]
            ids[idx] = merged = self.results[rank]
            if idx > 0:
                ranks[idx - 1] = get_rank((ids[idx - 1], merged), NO_MERGE)
            if idx < len(ranks):
                ranks[idx] = get_rank((merged, ids[idx + 1]), NO_MERGE)
        return ids


def build_merge_rules(vocabulary: Vocabulary) -> MergeRules:
    tokens = vocabulary.tokens
    merges = vocabulary.merges.tolist()
    single_byte_ids = np.flatnonzero(tokens.lengths == 1)
    lengths = tokens.lengths.tolist()
    return MergeRules(
        byte_ids=single_byte_ids[
            np.argsort(tokens.take(single_byte_ids).values)
        ].tolist(),
        ranks={(left, right): rank for rank, (left, right, _) in enumerate(merges)},
        results=[result for _, _, result in merges],
        token_lengths=lengths,
        lookahead=compute_lookahead(merges, lengths),
        words=_word_pattern(),
        added=vocabulary.added,
    )


def compute_lookahead(merges: list[tuple[int, int, int]], lengths: list[int]) -> int:
    """Return an upper bound on the bytes that must follow a token before further input can no longer change it.

    Instability propagates backward from the end of the input. A merge makes its left token unstable if its right
    token could start with the latest unstable token. Merges apply in order, so the longest such chain is the bound.
    Raises ValueError unless each merged token is produced by exactly one merge of previously defined tokens.
    """
    lookaheads: dict[int, int] = {}
    prefix_tokens = {
        token: (token,) for token, length in enumerate(lengths) if length == 1
    }
    for left, right, result in merges:
        if (
            left not in prefix_tokens
            or right not in prefix_tokens
            or result in prefix_tokens
        ):
            raise ValueError("the merges are not in an order in which they can apply")
        chain_length = lengths[left] + max(
            lookaheads.get(token, 0) for token in prefix_tokens[right]
        )
        lookaheads[left] = max(lookaheads.get(left, 0), chain_length)
        prefix_tokens[result] = (*prefix_tokens[left], result)
    return max(lookaheads.values(), default=0)


class StreamingEncoder:
    """Incremental encoder that takes text in chunks and emits tokens once further input cannot change them.

    Regardless of word length, only a window of twice the lookahead plus the longest token is buffered and merged.
    """

    def __init__(self, rules: MergeRules):
        self._rules = rules
        self._window = 2 * rules.lookahead + max(rules.token_lengths)
        added_tokens = sorted(rules.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._longest_added = max(map(len, added_tokens), default=0)
        self._characters = ""
        self._open_word = b""

    @property
    def held(self) -> int:
        """The number of characters and bytes buffered until more input arrives."""
        return len(self._characters) + len(self._open_word)

    def feed(self, chunk: str, final: bool = False) -> list[int]:
        """Consume a chunk and return the newly stable token ids. A final chunk resets the encoder for the next text."""
        ids = []
        text = self._characters + chunk
        while added_match := self._added.search(text):
            for word in self._rules.words.findall(text, 0, added_match.start()):
                self._close_word(word, ids)
            ids.append(self._rules.added[added_match[0]])
            text = text[added_match.end() :]
        # The trailing characters may start an added token, and the words just before them may be incomplete.
        scan_end = len(text) if final else max(len(text) - self._longest_added, 0)
        stable_end = scan_end if final else scan_end - WORD_LOOKAHEAD
        offset = 0
        for word in self._rules.words.findall(text, 0, scan_end):
            if offset + len(word) > stable_end:
                self._open_word = self._unstable_bytes(word[:-WORD_LOOKAHEAD], ids)
                offset += len(word[:-WORD_LOOKAHEAD])
                break
            self._close_word(word, ids)
            offset += len(word)
        self._characters = text[offset:]
        return ids

    def _close_word(self, suffix: str, ids: list[int]) -> None:
        ids += self._rules.merge(self._unstable_bytes(suffix, ids))
        self._open_word = b""

    def _unstable_bytes(self, suffix: str, ids: list[int]) -> bytes:
        """Append the stable tokens of the buffered word plus `suffix` to `ids`, and return the remaining bytes."""
        data = self._open_word + suffix.encode()
        offset = 0
        while len(data) - offset > self._window:
            stable_end = offset + self._window - self._rules.lookahead
            for token in self._rules.merge(data[offset : offset + self._window]):
                if offset + self._rules.token_lengths[token] > stable_end:
                    break
                ids.append(token)
                offset += self._rules.token_lengths[token]
        return data[offset:]


class StreamingDecoder:
    """Incremental decoder that takes token ids in chunks and buffers only the bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, tokens: Ragged):
        self._tokens = tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Decode a chunk and return the complete characters. A final chunk resets the decoder for the next text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))].astype(np.int64)
        return self._utf8.decode(self._tokens.take(valid_ids).values.tobytes(), final)


@cache
def _word_pattern() -> re.Pattern:
    """Compile the pattern with the tokenizers library's character classes, as its Unicode version differs from Python's."""
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def expand_class(char_class: str) -> str:
        matched = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            characters
        )
        codes = np.frombuffer(matched.encode("utf-32-le"), "<u4")
        starts = np.flatnonzero(changes(codes - np.arange(len(codes))))
        return "".join(
            f"\\U{low:08x}-\\U{high:08x}"
            for low, high in zip(codes[starts], np.roll(codes[starts - 1], -1))
        )

    return re.compile(
        WORD_PATTERN.format(
            L=expand_class(r"\p{L}"), N=expand_class(r"\p{N}"), S=expand_class(r"\s")
        )
    )
