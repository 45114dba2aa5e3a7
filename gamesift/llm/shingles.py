"""Word shingling and Jaccard similarity comparison of two bounded blocks within a Spark task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gamesift.llm.arrays import Ragged, changes, hash_spans, concat_ranges, mix_bits
from gamesift.llm.words import split_words


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold that links two texts whose shingle sets have a Jaccard similarity of at least `percent`.

    `words` is the shingle width. The methods accept NumPy arrays or Spark columns and use integer arithmetic.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage lies above 0 and up to 100"
            )

    def room(self, size, overlap):
        """Return the maximum size of a set that can match with `overlap` shared shingles, scaled by `percent`."""
        return (100 + self.percent) * overlap - self.percent * size

    def fits(self, size, size_bound):
        return self.percent * size <= size_bound

    def links(self, size, other_size, overlap):
        return self.fits(other_size, self.room(size, overlap))


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words = split_words(texts)
    word_bytes = Ragged.of_bytes(words.distinct)
    word_hashes = hash_spans(
        word_bytes.values, word_bytes.offsets[:-1], word_bytes.offsets[1:]
    ).view(np.uint64)
    padded = words.codes.look_up(word_hashes).append(0, width - 1)
    lengths = words.codes.lengths
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(padded.offsets[:-1], counts)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        shingle_hashes = mix_bits(shingle_hashes + padded.values[starts + offset])
    shingles = Ragged.of_lengths(shingle_hashes.view(np.int64), counts)
    for text_shingles in shingles:
        text_shingles.sort()
    return shingles.where(changes(shingles.values, shingles.owners()))


class Block:
    """A block of shingle sets and their `node` ids, grouped by set size and prefix."""

    def __init__(self, members: pa.StructArray, rule: SimilarityRule):
        self.nodes = np.asarray(members.field("node"))
        self.sets = Ragged.of_lists(members.field("shingles"))
        _, first, self.groups = np.unique(
            np.asarray(members.field("group")), return_index=True, return_inverse=True
        )
        self.sizes = self.sets.lengths[first]
        self.prefixes = Ragged.of_lists(members.field("prefix")).take(first)
        self.owners = self.prefixes.owners()
        max_overlap = (
            np.asarray(members.field("n_shared"))[first][self.owners]
            - self.prefixes.places()
        )
        self.rooms = Ragged(
            rule.room(self.sizes[self.owners], max_overlap), self.prefixes.offsets
        )


def find_block_links(
    left: Block, right: Block, rule: SimilarityRule, skip_connected: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield the matching node pairs of two blocks with their Jaccard similarity.

    Candidate group pairs are filtered first, then their members are verified. With `skip_connected`, members already
    connected by earlier links are not compared.
    """
    labels = np.concatenate([left.nodes, right.nodes])
    right_labels = labels[len(left.nodes) :]
    for group in range(len(left.sizes)):
        candidates = np.flatnonzero(
            _find_candidate_groups(left, group, right, rule)[right.groups]
        )
        for left_idx in np.flatnonzero(left.groups == group):
            unconnected = candidates[right_labels[candidates] != labels[left_idx]]
            if not len(unconnected):
                continue
            left_set = left.sets[left_idx]
            right_sets = right.sets.take(unconnected)
            overlap = right_sets.sums(
                left_set[np.searchsorted(left_set[:-1], right_sets.values)]
                == right_sets.values
            )
            linked = rule.links(len(left_set), right_sets.lengths, overlap)
            for right_idx, similarity in zip(
                unconnected[linked],
                (overlap / (len(left_set) + right_sets.lengths - overlap))[linked],
            ):
                if right_labels[right_idx] != labels[left_idx]:
                    yield left.nodes[left_idx], right.nodes[right_idx], similarity
                    if skip_connected:
                        labels[labels == right_labels[right_idx]] = labels[left_idx]
        if skip_connected and labels.min() == labels.max():
            return


def _find_candidate_groups(
    left: Block, group: int, right: Block, rule: SimilarityRule
) -> np.ndarray:
    """Return a mask of the right groups that pass the prefix and positional filters for the left `group`.

    A candidate shares a prefix shingle from which both groups have enough shingles left to reach the threshold.
    """
    order = np.argsort(left.prefixes[group])
    prefix = left.prefixes[group][order]
    size_bounds = left.rooms[group][order]
    indices = np.searchsorted(prefix[:-1], right.prefixes.values)
    is_candidate = (prefix[indices] == right.prefixes.values) & rule.fits(
        left.sizes[group], right.rooms.values
    )
    is_candidate &= rule.fits(right.sizes[right.owners], size_bounds[indices])
    return np.bincount(right.owners[is_candidate], minlength=len(right.sizes)) > 0
