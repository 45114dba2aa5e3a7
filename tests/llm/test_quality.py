from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gamesift.llm.documents import select_keyed_texts
from gamesift.llm.network import fit_temperature, fit_network
from gamesift.llm.quality import train_quality_model
from gamesift.llm.queries import quality_scores, read_table
from gamesift.llm.word_vectors import (
    SHAPE_BITS,
    decode_vectors,
    index_components,
    learn_word_vectors,
    to_term_ids,
)
from gamesift.operators.frames import create_literal_df
from gamesift.sources.scratch import Workspace
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    multiset_with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def term(word: str) -> int:
    return int(to_term_ids(pa.array([word.encode()]))[0])


def get_word_vectors(embeddings, words: list[str]) -> np.ndarray:
    encoded_by_term = {
        row.term: np.frombuffer(row.vector, np.uint8)
        for row in embeddings.table.collect()
    }
    vectors = decode_vectors(np.array([encoded_by_term[term(word)] for word in words]))
    return vectors / (2 * np.sqrt(vectors.shape[1]))


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1200, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:1000], labels[:1000])
    assert np.mean((network.probabilities(points[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    lines = [
        "the cat sleeps here",
        "the dog sleeps here",
        "we add two numbers",
        "we add six numbers",
    ]
    embeddings = learn_word_vectors(documents(spark, enumerate(lines * 10)))
    cat, dog, six = (
        vector / np.linalg.norm(vector)
        for vector in get_word_vectors(embeddings, ["cat", "dog", "six"])
    )
    assert cat @ dog == pytest.approx(1)
    assert cat @ six < 0.3


@pytest.mark.parametrize("held_words", [20, 1000])
def test_pooled_vectors_match_brute_force_for_any_broadcast_vocabulary_size(
    spark, fine_grained, monkeypatch, held_words
):
    monkeypatch.setattr("gamesift.llm.word_vectors.TERMS_PER_BUCKET", 30)
    monkeypatch.setattr("gamesift.llm.word_vectors.WORDS_PER_CHUNK", 500)
    texts = [random_text(i, 40, vocabulary=3 + 4 * i) for i in range(60)] + [
        f"{'é' * 99} " * 400
    ]
    terms_per_doc = [list(map(term, text.split())) for text in texts]
    counts = Counter(term_id for terms in terms_per_doc for term_id in terms)
    index_vectors = {
        t: sum(
            sign * np.eye(8)[dims[0]]
            for sign, dims in index_components(np.array([t]), 8, 0)
        )
        for t in counts
    }
    mean_index_vector = (
        sum(index_vectors[term_id] * count for term_id, count in counts.items())
        / counts.total()
    )
    context_sums = defaultdict(float)
    for terms in terms_per_doc:
        for position, term_id in enumerate(terms):
            for neighbor in (
                terms[max(position - 2, 0) : position]
                + terms[position + 1 : position + 3]
            ):
                for key in (term_id, term_id & SHAPE_BITS):
                    context_sums[key] = (
                        context_sums[key] + index_vectors[neighbor] - mean_index_vector
                    )
    vectors = {
        key: np.sign(total) * np.where(total**2 > np.mean(total**2), 3, 1)
        for key, total in context_sums.items()
    }
    expected = [
        np.mean([vectors[t if counts[t] >= 5 else t & SHAPE_BITS] for t in terms], 0)
        for terms in terms_per_doc
    ]

    docs_df = documents(spark, enumerate(texts))
    embeddings = learn_word_vectors(
        docs_df, min_count=5, dimensions=8, held_words=held_words
    )
    assert (
        embeddings.table.dropna().count()
        == sum(count >= 5 for count in counts.values())
        > 100
    )
    assert embeddings.held.others.bits.any() == (held_words == 20)
    with Workspace(spark, "test") as scratch:
        pooled = [
            row.features[:8]
            for row in sorted(
                embeddings.pool(select_keyed_texts(docs_df), scratch).collect()
            )
        ]
    assert np.array(pooled) * 2 * np.sqrt(8) == pytest.approx(np.array(expected))


def test_edge_case_rows_and_labels_produce_valid_scores(spark, fine_grained):
    def make_text(doc_id: int) -> str:
        return (
            random_text(doc_id, 40, 50)
            if doc_id % 3
            else random_text(doc_id, 40, 50).upper().replace(" ", "!! ")
        )

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(150)]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100)]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (5, 0),
        (9001, 1),
        (9004, 1),
        (777, 0),
    ]
    docs_df = documents(spark, [*rows, *edge_case_rows(), (500, make_text(1))])
    model = train_quality_model(
        docs_df, create_literal_df(spark, labels, LABELS_SCHEMA), max_examples=80
    )
    scored_rows = model.score(docs_df).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[9001] == scores[9002] == scores[9003] == 0
    assert scores[500] == scores[1]
    unlabeled_rows = rows[100:]
    assert to_multiset(
        model.keep_good(documents(spark, unlabeled_rows))
    ) == multiset_with_conflicting_columns(row for row in unlabeled_rows if row[0] % 3)


def test_score_matches_forward_pass_on_mean_vector_and_repetition_features(spark):
    rows = [
        (doc_id, random_text(doc_id, 30, vocabulary=4 + 8 * (doc_id % 2)))
        for doc_id in range(60)
    ]
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    embeddings = learn_word_vectors(documents(spark, rows), min_count=1, dimensions=8)
    model = train_quality_model(
        documents(spark, rows), labels_df, word_vectors=embeddings
    )
    words = "w1 w1 w9 w2 w1".split()
    features = [
        *get_word_vectors(embeddings, words).mean(axis=0),
        1 / 5,
        2 / 5,
        np.log(6),
    ]
    network = model.network
    hidden = np.maximum(
        np.append((features - network.center) / network.spread, 1) @ network.hidden, 0
    )
    expected = 1 / (
        1 + np.exp(-np.append(hidden, 1) @ network.output / network.temperature)
    )
    assert model.score(
        documents(spark, [(1, " ".join(words))])
    ).first().score == pytest.approx(expected, abs=1e-9)


def test_model_without_training_data_rejects_only_blank_texts(spark):
    model = train_quality_model(
        documents(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert dict(
        model.score(documents(spark, [(1, "some words"), (2, None)])).collect()
    ) == {1: 1, 2: 0}


def test_blank_texts_produce_only_word_shape_vectors(spark):
    embeddings = learn_word_vectors(
        documents(spark, [(1, None), (None, ""), (3, " \n")])
    )
    assert embeddings.table.select("count", "vector").distinct().collect() == [
        (None, bytes(16))
    ]


def test_predicts_held_out_labels(spark, sample_dir):
    labeled_df = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labeled_df.where("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
