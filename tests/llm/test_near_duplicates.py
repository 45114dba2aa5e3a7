import random
from itertools import combinations

import pytest

from gamesift.llm.components import connected_components
from gamesift.llm.expected import NEAR_DUPLICATE_CLASSES
from gamesift.llm.near_duplicates import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from gamesift.llm.queries import near_duplicate_classes
from gamesift.llm.shingles import SimilarityRule
from gamesift.llm.tasks import workspace
from gamesift.operators.frames import create_literal_df
from tests.compare import assert_rows_equal, collect_dicts, run_sql
from tests.llm.corpus import (
    Row,
    to_multiset,
    documents,
    tokenize_lowercase,
    edge_case_rows,
    random_text,
    multiset_with_conflicting_columns,
)


def get_shingles(text: str | None, shingle_size: int) -> set:
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def find_similar_pairs(
    rows: list[Row], rule: SimilarityRule
) -> dict[tuple[str, str], float]:
    shingle_sets = {
        text: shingles
        for _, text in rows
        if (shingles := get_shingles(text, rule.words))
    }
    overlaps = (
        (left, right, len(shingle_sets[left] & shingle_sets[right]))
        for left, right in combinations(shingle_sets, 2)
    )
    return {
        (left, right): intersection / union
        for left, right, intersection in overlaps
        if 100 * intersection
        >= rule.percent
        * (union := len(shingle_sets[left]) + len(shingle_sets[right]) - intersection)
    }


def brute_force_clusters(rows: list[Row], rule: SimilarityRule) -> list[tuple]:
    clusters = {text: {text} for _, text in rows}
    for left, right in find_similar_pairs(rows, rule):
        merged = clusters[left] | clusters[right]
        clusters.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(texts: set) -> int | None:
        return min(
            (doc_id for doc_id, text in rows if text in texts and doc_id is not None),
            default=None,
        )

    return [
        (
            (
                doc_id,
                num_shingles,
                get_min_doc_id(clusters[text]),
                get_min_doc_id({text}),
            )
            if (num_shingles := len(get_shingles(text, rule.words)))
            else (doc_id, 0, doc_id, doc_id)
        )
        for doc_id, text in rows
    ]


def make_near_duplicate_docs(seed: int) -> list[Row]:
    """Generate documents by randomly editing earlier ones, so that many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    footer = random_text(99, 25).split()
    texts = [
        random_text(i, num_words, vocabulary=400).split()
        for i, num_words in enumerate((3, 6, 20, 60, 60, 150))
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        inserted = rng.choice(
            [[], ["new"], [f"x{rng.random()}"], footer[: rng.randrange(25)]]
        )
        words[position : position + rng.randrange(3)] = inserted
        texts.append(words)
    doc_ids = rng.sample(range(1000), len(texts))
    return [
        (doc_id, rng.choice([" ", " ", "\n"]).join(words))
        for doc_id, words in zip(doc_ids, texts)
    ]


@pytest.mark.parametrize(
    "rule, block_size",
    [(SimilarityRule(), 4000), (SimilarityRule(words=2, percent=93), 1 << 17)],
)
def test_clusters_match_brute_force(spark, fine_grained, rule, block_size):
    rows = make_near_duplicate_docs(rule.percent) + edge_case_rows()
    assert to_multiset(
        similarity_classes(documents(spark, rows), rule, block_size)
    ) == to_multiset(brute_force_clusters(rows, rule))


def test_similar_pairs_match_brute_force(spark):
    rows = make_near_duplicate_docs(1)
    rule = SimilarityRule(words=3, percent=70)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    expected = (
        (*sorted(map(min_id_by_text.get, pair)), similarity)
        for pair, similarity in find_similar_pairs(rows, rule).items()
    )
    assert to_multiset(
        similar_pairs(documents(spark, rows), rule, block_size=1500)
    ) == to_multiset(expected)


def test_deduplication_keeps_lowest_id_per_cluster_with_inclusive_threshold(spark):
    words = random_text(1, 30).split()
    cluster_rows = [
        (3, " ".join(words[:12])),
        (2, " ".join(words[:14]).upper()),
        (4, " ".join(words[:16])),
    ]
    singleton_rows = [
        (5, " ".join(words[:20])),
        (5, "same id"),
        (None, "no id"),
        (6, None),
        (7, None),
        (8, " "),
    ]
    docs_df = documents(
        spark,
        [
            *cluster_rows,
            *singleton_rows,
            cluster_rows[1],
            singleton_rows[3],
            (None, cluster_rows[0][1]),
        ],
    )
    assert to_multiset(
        drop_near_duplicates(docs_df)
    ) == multiset_with_conflicting_columns([cluster_rows[1], *singleton_rows])


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()


def test_connected_components_separates_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(100)]
        + [(500, node) for node in range(400, 600)]
        + [(900, 900)]
    )
    with workspace(spark, "test") as scratch:
        labels = dict(
            connected_components(
                create_literal_df(spark, edges, "left long, right long"), scratch
            ).collect()
        )
    assert labels == {
        **dict.fromkeys(range(101), labels[0]),
        **dict.fromkeys(range(400, 600), labels[500]),
    }
    assert labels[0] != labels[500]


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    assert_rows_equal(
        collect_dicts(near_duplicate_classes(spark, sample_dir)),
        run_sql(NEAR_DUPLICATE_CLASSES, sample_dir),
    )
