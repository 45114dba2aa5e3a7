"""Tests for spelling correction. All words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, permutations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamesift.llm.arrays import to_code_points
from gamesift.llm.count_trie import (
    NUM_LETTER_GROUPS,
    Subtree,
    compute_path_nodes,
    route_searches,
)
from gamesift.llm.spelling import extract_corpus_words, group_spellings
from gamesift.operators.frames import create_literal_df
from tests.llm.corpus import to_multiset, documents, edge_case_rows


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    mismatch_index = next(
        (i for i, pair in enumerate(zip(shorter, longer)) if pair[0] != pair[1]),
        len(shorter),
    )
    return (
        left != right
        and longer[mismatch_index + 1 :]
        == shorter[mismatch_index + (len(shorter) == len(longer)) :]
    )


def brute_force_corrections(
    counts: Counter, min_length: int = 7, min_count: int = 2
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_candidates = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in best_candidates.items()
        if counts[candidate] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def pairs_in_trie(words: list[str], depth: int) -> list[list[str]]:
    code_points = to_code_points(pa.array(words))
    word_nodes, (routed_word_ids, search_nodes, budgets) = compute_path_nodes(
        code_points
    )[depth], route_searches(code_points, depth)
    pairs = []
    for node in np.unique(word_nodes):
        candidate_ids, query_ids = (
            np.flatnonzero(word_nodes == node),
            routed_word_ids[search_nodes == node],
        )
        for query_indices, match_indices in Subtree(
            code_points.take(candidate_ids), depth
        ).near(code_points.take(query_ids), budgets[search_nodes == node]):
            pairs += [
                sorted([words[left], words[right]])
                for left, right in zip(
                    query_ids[query_indices], candidate_ids[match_indices]
                )
            ]
    return sorted(pairs)


@settings(max_examples=60, deadline=None)
@given(
    st.sets(st.text("emtaé🙂", min_size=1, max_size=5), min_size=1, max_size=60),
    st.integers(0, NUM_LETTER_GROUPS),
)
def test_trie_finds_each_single_edit_pair_once_at_any_split_depth(words, depth):
    words = sorted(words)
    assert pairs_in_trie(words, depth) == [
        list(pair) for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    ]


def test_search_verifies_only_visited_leaves():
    words = ["speling", "spelling", "spellinq"]
    assert len(pairs_in_trie(words, 0)) == 2
    with patch.object(Subtree, "_leaves", return_value=[]):
        assert pairs_in_trie(words, 0) == []


@pytest.mark.parametrize("words_per_subtree", [50_000, 20])
def test_groups_match_brute_force_with_many_anagrams_in_one_leaf(
    spark, fine_grained, words_per_subtree
):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aBÉ", [6, 6, 1], k=rng.randint(6, 9))) for _ in range(400)
    ]
    words += ["ab" + "".join(letters) for letters in permutations("abemt")] + [
        "ababeet",
        "ababemtt",
    ]
    texts = ["-".join([word] * rng.choice([1, 2, 2, 3, 20, 25, 300])) for word in words]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (7, "x" * 70_000),
        *[(8, "x" * 70_001)] * 2,
    ]
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    expected = brute_force_corrections(
        Counter(token.encode().lower().decode() for token in tokens)
    )
    assert any(
        correction and correction != root for _, correction, root, *_ in expected
    )
    grouped_df = group_spellings(
        extract_corpus_words(documents(spark, rows)),
        words_per_subtree=words_per_subtree,
    )
    assert to_multiset(grouped_df) == to_multiset(expected)


def test_handles_ties_thresholds_and_long_correction_chains(spark):
    counts = {"a" * length: 2**length for length in range(1, 8)} | {
        "xy": 2,
        "xz": 4,
        "xé": 4,
        "pq": 3,
        "pr": 5,
        "x": 1,
    }
    rows = [[word] for word, n in (counts | {None: 2, "": 2}).items() for _ in range(n)]
    grouped_df = group_spellings(
        create_literal_df(spark, rows, "word string"), min_length=1, dominance=2
    )
    actual = {word: tuple(rest) for word, *rest in grouped_df.collect()}
    assert set(actual) == set(counts) - {"x"}
    assert actual["a"] == ("aa", "a" * 7, 2, 1, 4)
    assert actual["xy"] == ("xz", "xz", 2, 2, 4)
    assert actual["pq"] == (None, "pq", 3, 1, None)


def test_empty_input_returns_no_words(spark):
    grouped_df = group_spellings(extract_corpus_words(documents(spark, [])))
    assert (grouped_df.columns, grouped_df.count()) == (
        ["word", "form", "root", "n", "n_near", "form_n"],
        0,
    )
