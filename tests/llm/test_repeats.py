import os
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from gamesift.llm.repeats import remove_repeated_spans, repeated_spans
from gamesift.llm.suffixes import find_anchor_changes, longest_previous_factors
from tests.llm.corpus import (
    Row,
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    multiset_with_conflicting_columns,
)


def brute_force(rows: list[Row], min_bytes: int) -> list[tuple]:
    def get_sort_key(row: Row) -> tuple:
        fingerprint = xxhash.xxh64_digest((row[1] or "").encode(), seed=42)
        return row[0] is None, row[0] or 0, int.from_bytes(fingerprint, signed=True)

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=get_sort_key):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[row] for row in rows]


def report(spark, rows: list[Row], **options) -> list[tuple]:
    result_rows = repeated_spans(documents(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60).map(bytes),
    st.randoms(),
)
def test_longest_previous_factors_match_brute_force(data, rng):
    starts = np.arange(len(data) - 5)
    positions = np.array([rng.randrange(40) for _ in starts])
    prefixes = [data[start : start + 6] for start in starts]
    expected = [
        max(
            (
                len(os.path.commonprefix([prefix, prefixes[other]]))
                for other in starts[positions < position]
            ),
            default=0,
        )
        for prefix, position in zip(prefixes, positions)
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), starts, positions, 6
        ).tolist()
        == expected
    )


def test_anchor_depends_only_on_its_window():
    data = np.frombuffer(random_text(1, 300, vocabulary=3).encode(), np.uint8)
    change_offsets, anchors = find_anchor_changes(data, 100)
    expected = [
        find_anchor_changes(data[start : start + 100], 100)[1][0]
        for start in range(len(data) - 99)
    ]
    assert (
        np.repeat(anchors, np.diff(change_offsets, append=len(expected))).tolist()
        == expected
    )


def test_repeated_span_requires_100_bytes_within_one_document(spark):
    a, b, c = (random_text(seed, 40)[:100] for seed in range(3))
    rows = [
        (5, f"[{a}]"),
        (1, f"({a})"),
        (2, b[:99] + "!"),
        (3, b[:99] + "?"),
        (6, c[:50]),
        (7, c[50:]),
        (8, c),
    ]
    spans_by_doc = {
        doc_id: spans
        for doc_id, _, spans, _ in report(spark, [*rows, (9, "z" * 101)])
        if spans
    }
    assert spans_by_doc == {5: ((1, 101),), 9: ((1, 101),)}


@pytest.mark.parametrize("length, runs_per_group", [(100, 4096), (100, 2), (9, 5)])
def test_spans_match_brute_force(spark, fine_grained, length, runs_per_group):
    rng = random.Random(length)
    passages = [
        random_text(seed, rng.randrange(5, 60), vocabulary=30) for seed in range(12)
    ] + ["é" * 70, "ab" * 90]

    def make_text() -> str:
        parts = (
            rng.choice(passages)[rng.randrange(20) :] for _ in range(rng.randrange(6))
        )
        return random_text(rng.random(), rng.randrange(3)).join(parts)

    rows = [(doc_id, make_text()) for doc_id in rng.sample(range(1000), 150)]
    rows += [*rows[:9], *edge_case_rows(), (9010, random_text(905, 40_000)[777:])]
    assert to_multiset(
        report(spark, rows, min_bytes=length, runs_per_group=runs_per_group)
    ) == to_multiset(brute_force(rows, length))


def test_removes_only_exact_duplicates_without_longest_previous_factors(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "gamesift.llm.repeats.longest_previous_factors",
        lambda data, starts, *_: 0 * starts,
    )
    passage = random_text(1, 80)
    rows = [
        *((doc_id, f"{doc_id} {passage}") for doc_id in range(20)),
        (20, "ab" * 200),
        (21, "ab" * 200),
    ]
    assert [
        (doc_id, spans)
        for doc_id, _, spans, _ in report(spark, rows, runs_per_group=8)
        if spans
    ] == [(21, ((0, 400),))]


def test_span_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = random_text(1, 30)
    unchanged_rows = [(1, f"é{passage}é"), (4, None), (5, ""), (None, "short")]
    result_df = remove_repeated_spans(
        documents(spark, [*unchanged_rows, (2, f"aĩ{passage}èb"), (3, passage)])
    )
    assert to_multiset(result_df) == multiset_with_conflicting_columns(
        [*unchanged_rows, (2, "ab")]
    )


def test_empty_input_returns_no_spans(spark):
    assert report(spark, []) == []
