import random
import re
from unittest.mock import patch

import numpy as np
import pytest

from gamesift.llm import phrase_index
from gamesift.llm.arrays import Ragged
from gamesift.llm.decontamination import contamination, drop_contaminated
from gamesift.llm.expected import BENCHMARK_CONTAMINATION
from gamesift.llm.phrase_index import PhraseIndex
from gamesift.llm.queries import benchmark_contamination
from gamesift.operators.frames import create_literal_df
from tests.compare import assert_rows_equal, collect_dicts, run_sql
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    multiset_with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int, slop: int
) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    positions_by_word = {}
    for position, word in enumerate(words):
        positions_by_word.setdefault(word, []).append(position)
    for item_id, item in items:
        item = tokenize(item)
        for phrase in filter(
            None, (item[i : i + window] for i in range(max(len(item) - window + 1, 1)))
        ):
            for start in positions_by_word.get(phrase[0], ()):
                candidates = enumerate(words[start : start + len(phrase) + slop], start)
                term_positions = [
                    next(
                        (position for position, word in candidates if word == term),
                        None,
                    )
                    for term in phrase
                ]
                if None not in term_positions:
                    matched_positions.update(range(start, term_positions[-1] + 1))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_item_ids - {None}))),
    )


@pytest.mark.parametrize("window, slop, block_bytes", [(10, 0, 1 << 20), (4, 2, 1500)])
def test_contamination_matches_brute_force(
    spark, fine_grained, monkeypatch, window, slop, block_bytes
):
    monkeypatch.setattr("gamesift.llm.phrase_index.ITEM_BYTES_PER_BLOCK", block_bytes)
    monkeypatch.setattr("gamesift.llm.phrase_index.CANDIDATES_PER_STEP", 500)
    rng = random.Random(window)
    items = [
        (item_id, random_text(item_id, rng.randrange(3, 25), vocabulary=8))
        for item_id in range(20)
    ]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (None, random_text(904, 30)),
        (22, "la " * 12),
        (23, "ß, 漢字"),
        (1, "ONE"),
    ]

    def generate_text() -> str:
        parts = (
            rng.choice(items[:20])[1][rng.randrange(9) : rng.randrange(80)]
            for _ in range(3)
        )
        return (
            f" {random_text(rng.random(), 9, vocabulary=12)} ".join(parts)
            .upper()
            .replace(" ", rng.choice(" _\n-"))
        )

    rows = [(doc_id, generate_text()) for doc_id in range(120)] + edge_case_rows()
    report = contamination(
        documents(spark, rows),
        create_literal_df(spark, items, ITEM_SCHEMA),
        window,
        slop,
    ).collect()
    expected = to_multiset(
        (doc_id, *brute_force_contamination(text, items, window, slop))
        for doc_id, text in rows
    )
    assert to_multiset((*row[:3], tuple(row["items"])) for row in report) == expected


def test_item_blocks_with_common_prompt_share_one_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrase_index, "ITEM_BYTES_PER_BLOCK", 4000)
    monkeypatch.setattr(phrase_index, "CANDIDATES_PER_STEP", 500)
    rows = [(doc_id, f"{random_text(1, 10)} {doc_id}") for doc_id in range(300)]
    index = PhraseIndex.build(documents(spark, rows), str(tmp_path / "index"))
    with patch.object(
        phrase_index, "materialize", wraps=phrase_index.materialize
    ) as materialize_spy:
        matches = index.search(create_literal_df(spark, rows, ITEM_SCHEMA), 10)
    assert materialize_spy.call_count == 1
    assert dict(matches.groupBy("end").count().collect()) == {10: 300 * 299, 11: 300}


def test_joins_common_prompt_matches_to_items_in_bounded_batches():
    items = Ragged.of_lengths(np.arange(4000), [4000])
    matches = np.arange(4000)
    batch_sizes = [
        len(batch)
        for _, batch in phrase_index._join_matches_to_items(items, 0 * matches, matches)
    ]
    assert (
        sum(batch_sizes) == 4000 * 4000
        and max(batch_sizes) <= phrase_index.CANDIDATES_PER_STEP + 4000
    )


def test_persisted_index_supports_exact_and_proximity_search(spark, tmp_path):
    rows = [
        (1, "so to be, or not"),
        (2, "to be maybe or not"),
        (3, "not or be to be"),
        (4, "or not"),
    ]
    PhraseIndex.build(
        create_literal_df(spark, rows, "doc_id long, text string").coalesce(1),
        str(tmp_path / "index"),
    )
    index = PhraseIndex(spark, str(tmp_path / "index"))
    items = create_literal_df(spark, [(7, "To be or not")], ITEM_SCHEMA)
    assert to_multiset(index.search(items, 10).drop("fingerprint")) == to_multiset(
        [(1, "7", 1, 5, 0)]
    )
    assert to_multiset(
        index.search(items, 10, slop=1).drop("fingerprint")
    ) == to_multiset([(1, "7", 1, 5, 0), (2, "7", 0, 5, 1)])


def test_drops_only_documents_with_10_gram_overlap(spark):
    item = random_text(1, 30).split()
    clean = [(1, " ".join(item[5:14])), *edge_case_rows()]
    docs = documents(
        spark,
        [
            *clean,
            (2, " ".join(item[5:15])),
            (None, " ".join(item)),
            (9005, " ".join(item)),
        ],
    )
    assert to_multiset(
        drop_contaminated(
            docs, create_literal_df(spark, [(1, " ".join(item))], ITEM_SCHEMA)
        )
    ) == multiset_with_conflicting_columns(clean)


def test_empty_inputs_have_no_matches(spark):
    assert contamination(
        documents(spark, []), create_literal_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    report = contamination(
        documents(spark, [(1, "a"), (2, None)]),
        create_literal_df(spark, [], ITEM_SCHEMA),
    )
    assert sorted(map(tuple, report.collect())) == [(1, 1, 0, []), (2, 0, 0, [])]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    actual = collect_dicts(benchmark_contamination(spark, sample_dir))
    assert any(row["contaminated"] for row in actual)
    assert_rows_equal(actual, run_sql(BENCHMARK_CONTAMINATION, sample_dir))
