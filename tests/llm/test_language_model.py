import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from gamesift.llm.language_model import (
    NUM_SUFFIX_CLASSES,
    TrainingSettings,
    train_language_model,
)
from gamesift.llm.log_bilinear import LogBilinear
from gamesift.llm.queries import language_model_scores
from gamesift.llm.words import get_frequent_words, lookup_frequent_word_indices
from gamesift.operators.frames import create_literal_df
from tests.llm.corpus import documents, tokenize_lowercase, edge_case_rows, random_text

SMALL_TRAINING_SETTINGS = TrainingSettings(
    own_classes=30, listed_words=60, minibatch=64, rounds=2
)


@pytest.fixture
def network() -> LogBilinear:
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(
        rng.dirichlet(np.ones(9)), context=2, dimensions=4, seed=0
    )
    return replace(untrained, weights=rng.normal(0, 0.5, untrained.weights.shape))


@pytest.mark.parametrize("scale", [1, 30])
def test_probabilities_sum_to_one_for_every_history(network, scale):
    network = replace(network, weights=scale * network.weights)
    trigrams = np.indices((9, 9, 9)).reshape(3, -1).T
    probabilities = np.exp(network.log_probabilities(trigrams[:, :2], trigrams[:, 2]))
    assert probabilities.reshape(81, 9).sum(axis=1) == pytest.approx(1)


@pytest.mark.parametrize("scale", [1, 5, 30])
def test_precomputed_normalizers_preserve_probabilities(network, scale):
    network = replace(network, weights=scale * network.weights)
    histories, tokens = np.hsplit(np.indices((9, 9, 9)).reshape(3, -1).T, [2])
    tabulated = network.tabulated()
    assert np.isfinite(tabulated.normalizers).any()
    expected = network.log_probabilities(histories, tokens.ravel())
    assert tabulated.log_probabilities(histories, tokens.ravel()) == pytest.approx(
        expected, abs=1e-9
    )


def test_longer_context_is_normalized_without_lookup_table():
    network = LogBilinear.untrained(
        np.full(4, 0.25), context=3, dimensions=4, seed=0
    ).tabulated()
    assert network.normalizers is None
    assert np.exp(
        network.log_probabilities(np.ones((4, 3), int), np.arange(4))
    ).sum() == pytest.approx(1)


def test_noise_contrastive_gradient_matches_finite_differences(network):
    histories = np.array([[0, 1], [1, 1], [4, 2]])
    tokens = np.array([2, 2, 7])
    noise = np.array([2, 5, 5])

    def objective(weights: np.ndarray) -> float:
        predicted = weights[histories].reshape(3, -1) @ weights[18:]
        predicted[:, 0] = 1
        logits = predicted @ weights[9:18].T - np.log(len(noise))
        return (
            -np.logaddexp(0, -logits[np.arange(3), tokens]).sum()
            - np.logaddexp(0, logits[:, noise]).sum()
        )

    deltas = 1e-6 * np.eye(network.weights.size).reshape(-1, *network.weights.shape)
    expected = [
        (objective(network.weights + delta) - objective(network.weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert network.noise_contrast_gradient(
        histories, tokens, noise
    ).ravel() == pytest.approx(expected, abs=1e-5)


def test_counts_and_base_scores_are_exact_beyond_broadcast_vocabulary(
    spark, fine_grained
):
    train_rows = [
        (doc_id, random_text(doc_id, 50, vocabulary=doc_id + 1).upper())
        for doc_id in range(80)
    ] + edge_case_rows()
    eval_rows = [*train_rows, (100, "unseen w1 words w2")]
    counts = Counter(
        token for _, text in train_rows for token in (*tokenize_lowercase(text), None)
    )
    model = train_language_model(documents(spark, train_rows), SMALL_TRAINING_SETTINGS)
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert model.classes.masses.sum() == pytest.approx(
        counts.total() + 0.1 * (len(counts) + NUM_SUFFIX_CLASSES)
    )

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        frequencies = [counts[token] for token in (*tokenize_lowercase(text), None)]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in frequencies
        )
        return str(doc_id), len(frequencies), np.count_nonzero(frequencies), base_score

    rows = model.score(documents(spark, eval_rows)).collect()
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in rows
    )
    expected = sorted(build_expected_row(*row) for row in eval_rows)
    assert actual == [
        (*exact_fields, pytest.approx(base_score, rel=1e-10))
        for *exact_fields, base_score in expected
    ]
    assert all(-math.inf < row.score < 0 for row in rows)


def test_model_learns_word_order(spark):
    def make_sequence(start: int) -> list[str]:
        return [f"n{(start + step) % 20}" for step in range(40)]

    model = train_language_model(
        documents(spark, [(n, " ".join(make_sequence(n))) for n in range(600)]),
        SMALL_TRAINING_SETTINGS,
    )
    eval_rows = [
        (1, " ".join(make_sequence(7))),
        (2, " ".join(random.Random(0).sample(make_sequence(7), 40))),
    ]
    ordered, shuffled = sorted(model.score(documents(spark, eval_rows)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 < 20 < shuffled.perplexity


def test_training_is_independent_of_partitioning_and_batching(spark, request):
    rows = [
        (doc_id, random_text(doc_id, 60, vocabulary=5 + doc_id % 50))
        for doc_id in range(400)
    ]
    settings = replace(SMALL_TRAINING_SETTINGS, shard_tokens=3000)
    single_partition_weights = train_language_model(
        documents(spark, rows, 1), settings
    ).network.weights
    request.getfixturevalue("fine_grained")
    multi_partition_weights = train_language_model(
        documents(spark, rows[::-1], 32), settings
    ).network.weights
    assert multi_partition_weights == pytest.approx(single_partition_weights, abs=1e-4)


def test_score_combines_class_softmax_with_within_class_probability(spark):
    train_rows = [
        (doc_id, random_text(doc_id, 40, vocabulary=150)) for doc_id in range(100)
    ]
    model = train_language_model(documents(spark, train_rows), SMALL_TRAINING_SETTINGS)
    counts = Counter(
        token for _, text in train_rows for token in (*tokenize_lowercase(text), None)
    )
    top_words = sorted(filter(None, counts), key=lambda word: (-counts[word], word))[
        : SMALL_TRAINING_SETTINGS.own_classes
    ]

    def get_class_id(token: bytes | None) -> int:
        if token in top_words:
            return 1 + NUM_SUFFIX_CLASSES + top_words.index(token)
        return (
            0 if token is None else 1 + int.from_bytes(token[-2:]) % NUM_SUFFIX_CLASSES
        )

    class_counts = np.bincount(
        list(map(get_class_id, counts)), np.add(list(counts.values()), 0.1)
    )
    class_counts[1 : 1 + NUM_SUFFIX_CLASSES] += 0.1
    input_embeddings, output_embeddings, position_weights = np.split(
        model.network.weights.astype(float), [len(class_counts), 2 * len(class_counts)]
    )
    text = f"{random_text(7, 30, vocabulary=150)} unseen"
    history = [0, 0]
    expected = 0.0
    for token in (*tokenize_lowercase(text), None):
        class_scores = class_counts * np.exp(
            output_embeddings
            @ np.append(1, (input_embeddings[history].ravel() @ position_weights)[1:])
        )
        history = [get_class_id(token), history[0]]
        expected += math.log10(
            class_scores[history[0]]
            / class_scores.sum()
            * (counts[token] + 0.1)
            / class_counts[history[0]]
        )
    assert model.score(documents(spark, [(1, text)])).first().score == pytest.approx(
        expected, rel=1e-5
    )


def test_vocabulary_limit_breaks_ties_and_supports_long_words(spark):
    words = [b"z" * 5000, *(b"w%02d" % i for i in range(20))]
    counts_df = create_literal_df(
        spark, zip(words, [99] + [7] * 20), "word binary, count long"
    ).repartition(3)
    vocabulary, frequencies = get_frequent_words(counts_df, 6)
    assert frequencies.tolist() == [99] + [7] * 5
    assert lookup_frequent_word_indices(
        pa.array([*words[:7], b"z" * 4999]), vocabulary
    ).tolist() == [0, 1, 2, 3, 4, 5, -1, -1]


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_language_model(documents(spark, []), SMALL_TRAINING_SETTINGS)
    assert model.score(documents(spark, [])).isEmpty()
    row = model.score(documents(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert row.perplexity == pytest.approx(1 + NUM_SUFFIX_CLASSES, rel=1e-4)


def test_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).where("held_out").collect()
    assert (
        sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out) > 50
    )
