"""A trie of letter frequency vectors for finding word pairs at edit distance 1.

A word's path is its length followed by its letter count in each letter group. A single edit decrements at most one
group's count and increments at most one other. A search therefore has a budget of two deviations from the query
word's path: one where the word has a surplus of one, and one where it has a deficit of one. Each pair is searched in
one direction only, from the word whose surplus comes first.

The top levels identify the subtrees that Spark distributes across tasks; `Subtree` indexes the remaining levels.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from gamesift.llm.arrays import Ragged, slice_by_weight, mix_bits

NUM_LETTER_GROUPS = 13
# Letters in English frequency order, assigned to groups round-robin. Other characters are assigned by code point.
LETTERS = b"etaoinshrdlcumwfgypbvkjxqz"
# Bit flags for the search budget. The lower bit is consumed first.
SURPLUS, DEFICIT = 1, 2
SEARCHES_PER_STEP = 1 << 15
LETTERS_PER_COMPARISON = 1 << 18

Pairs = tuple[np.ndarray, np.ndarray]


def frequency_vectors(words: Ragged) -> np.ndarray:
    """Return a matrix of letter counts with one row per letter group and one column per word."""
    ascii_groups = np.arange(128) % NUM_LETTER_GROUPS
    ascii_groups[list(LETTERS)] = np.arange(len(LETTERS)) % NUM_LETTER_GROUPS
    groups = np.where(
        words.values < 128,
        ascii_groups[words.values % 128],
        words.values % NUM_LETTER_GROUPS,
    )
    return np.bincount(
        groups * len(words) + words.owners(), minlength=NUM_LETTER_GROUPS * len(words)
    ).reshape(NUM_LETTER_GROUPS, -1)


def compute_path_nodes(words: Ragged) -> list[np.ndarray]:
    """Return the node id on each word's path at every depth from 0 to `NUM_LETTER_GROUPS`."""
    nodes = [_hash_child_nodes(np.int64(0), words.lengths)]
    for counts in frequency_vectors(words):
        nodes.append(_hash_child_nodes(nodes[-1], counts))
    return nodes


def route_searches(
    words: Ragged, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand each word's searches to `depth`. Return the word index, node id and remaining budget of each search."""
    query_indices = np.tile(np.arange(len(words)), 2)
    nodes = _hash_child_nodes(
        np.int64(0), np.concatenate([words.lengths, words.lengths - 1])
    )
    budgets = np.repeat([SURPLUS | DEFICIT, SURPLUS], len(words))
    for group_counts in frequency_vectors(words)[:depth]:
        parent_indices, counts, budgets = _expand_searches(
            group_counts[query_indices], budgets
        )
        query_indices = query_indices[parent_indices]
        nodes = _hash_child_nodes(nodes[parent_indices], counts)
    return query_indices, nodes, budgets


class Subtree:
    """An index of the distinct words under one trie node, all of the same length.

    A leaf can contain many anagrams. Words at edit distance 1 share their first or second half, so each leaf's words
    are indexed by both halves, and only words with a matching half are compared.
    """

    def __init__(self, words: Ragged, depth: int):
        self._depth = depth
        self._letters = words.values.reshape(len(words), -1)
        self._children = []
        nodes = np.zeros(len(words), np.int64)
        for counts in frequency_vectors(words)[depth:]:
            # Map (node, count) to a child node, or -1 if absent. The last column covers all larger counts.
            exists = np.zeros((nodes.max() + 1, counts.max() + 2), bool)
            exists[nodes, counts] = True
            self._children.append(
                np.where(
                    exists, exists.cumsum(dtype=np.int32).reshape(exists.shape) - 1, -1
                )
            )
            nodes = self._children[-1][nodes, counts]
        self._by_half = []
        for half_hashes in self._halves(self._letters, self._letters):
            codes, keys = pd.factorize(_hash_child_nodes(half_hashes, nodes))
            self._by_half.append(
                (pd.Index(keys), Ragged.of_lengths(codes.argsort(), np.bincount(codes)))
            )

    def near(self, words: Ragged, budgets: np.ndarray) -> Iterator[Pairs]:
        """Yield (query, subtree word) index pairs at edit distance 1 for words routed here by `route_searches`."""
        length = self._letters.shape[1]
        windows = sliding_window_view(words.values, length)
        prefixes = windows[words.offsets[:-1]]
        suffixes = windows[words.offsets[1:] - length]
        hashes_by_half = self._halves(prefixes, suffixes)
        is_longer = words.lengths > length
        for query_indices, leaves, remaining_budgets in self._leaves(
            frequency_vectors(words)[self._depth :], budgets
        ):
            for half, half_hashes in enumerate(hashes_by_half):
                for searches, candidates in self._in_leaves(
                    half, _hash_child_nodes(half_hashes[query_indices], leaves)
                ):
                    queries = query_indices[searches]
                    letters = self._letters[candidates]
                    prefix_length = _common_prefix_length(prefixes[queries], letters)
                    common_length = prefix_length + _common_prefix_length(
                        suffixes[queries][:, ::-1], letters[:, ::-1]
                    )
                    is_match = np.where(
                        is_longer[queries],
                        common_length >= length,
                        common_length == length - 1,
                    )
                    # Deduplicate pairs: words in the same leaf match in both directions, and both halves may match.
                    edit_position = np.minimum(prefix_length, length - 1)
                    has_deviated = remaining_budgets[searches] != SURPLUS | DEFICIT
                    is_canonical = has_deviated | (
                        prefixes[queries, edit_position]
                        < self._letters[candidates, edit_position]
                    )
                    should_emit = (
                        is_match
                        & is_canonical
                        & ((prefix_length < length // 2) == half)
                    )
                    yield queries[should_emit], candidates[should_emit]

    def _leaves(
        self, vectors: np.ndarray, budgets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run a batched depth-first search, yielding query indices, leaf ids and remaining budgets."""
        stack = [
            (0, np.arange(len(budgets)), np.zeros(len(budgets), np.int64), budgets)
        ]
        while stack:
            level, query_indices, nodes, budgets = stack.pop()
            if level == len(self._children):
                yield query_indices, nodes, budgets
                continue
            parent_indices, counts, budgets = _expand_searches(
                vectors[level][query_indices], budgets
            )
            child_table = self._children[level]
            children = child_table[
                nodes[parent_indices], np.minimum(counts, child_table.shape[1] - 1)
            ]
            valid_indices = np.flatnonzero(children >= 0)
            for start in range(0, len(valid_indices), SEARCHES_PER_STEP):
                batch = valid_indices[start : start + SEARCHES_PER_STEP]
                stack.append(
                    (
                        level + 1,
                        query_indices[parent_indices[batch]],
                        children[batch],
                        budgets[batch],
                    )
                )

    def _in_leaves(self, half: int, keys: np.ndarray) -> Iterator[Pairs]:
        """Look up words by leaf and half hash, yielding (key index, word index) pairs in batches of bounded size."""
        key_index, words = self._by_half[half]
        buckets = key_index.get_indexer(keys)
        hits = np.flatnonzero(buckets >= 0)
        for batch in slice_by_weight(
            words.lengths[buckets[hits]] * self._letters.shape[1],
            LETTERS_PER_COMPARISON,
        ):
            candidates = words.take(buckets[hits[batch]])
            yield hits[batch][candidates.owners()], candidates.values

    @staticmethod
    def _halves(prefixes: np.ndarray, suffixes: np.ndarray) -> list[np.ndarray]:
        """Hash the first half of each prefix and the second half of each suffix."""
        midpoint = prefixes.shape[1] // 2
        weights = _hash_child_nodes(np.int64(0), np.arange(prefixes.shape[1]))
        return [
            prefixes[:, :midpoint] @ weights[:midpoint],
            suffixes[:, midpoint:] @ weights[midpoint:],
        ]


def _expand_searches(
    counts: np.ndarray, budgets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Branch each search on its exact count and, if budget remains, on the adjacent count using its next budget bit.

    Return the parent search index, count and remaining budget of each branch.
    """
    adjacent_counts = counts + np.where(budgets & SURPLUS, -1, 1)
    branch_indices = np.flatnonzero((budgets > 0) & (adjacent_counts >= 0))
    return (
        np.concatenate([np.arange(len(counts)), branch_indices]),
        np.concatenate([counts, adjacent_counts[branch_indices]]),
        np.concatenate(
            [budgets, budgets[branch_indices] & budgets[branch_indices] - 1]
        ),
    )


def _hash_child_nodes(parents: np.ndarray, edge_labels: np.ndarray) -> np.ndarray:
    return mix_bits((parents + edge_labels + 1).view(np.uint64)).view(np.int64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)
