"""Tests for URL classification and filtering. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gamesift.llm.url_model import NGRAM_SIZES, Features, fit_url_model
from gamesift.llm.urls import (
    ALLOW,
    BLOCK,
    classify_urls,
    filter_allowed_pages,
    train_url_model,
)
from gamesift.operators.frames import create_literal_df
from tests.llm.corpus import to_multiset

TOPICS = {
    BLOCK: ["casino", "pills", "jackpot", "loans"],
    ALLOW: ["library", "garden", "museum", "weather"],
}
CONFLICTING_COLUMNS = (
    "row",
    "host",
    "path",
    "address",
    "rule",
    "verdict",
    "score",
    "a.b",
)
RULES = [
    ("org", "/", ALLOW),
    ("Example.org", "/es/", BLOCK),
    ("example.org", "/es/", ALLOW),
    ("a.example.org", "/e", ALLOW),
    ("net", None, BLOCK),
    ("com", "/", "perhaps"),
    (None, "/", BLOCK),
    ("", "", BLOCK),
]
# Each URL with its expected host, path, rule and verdict, given a model that blocks nothing.
CASES = [
    (
        "https://WWW.Example.ORG/es/Á?x=/1#y",
        "www.example.org",
        "/es/Á",
        "example.org/es/",
        BLOCK,
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("https://a.example.org/es/", "a.example.org", "/es/", "a.example.org/e", ALLOW),
    ("https://example.org?next=/es/", "example.org", "", None, ALLOW),
    ("ftp://É.NET#/", "É.net", "", "net", BLOCK),
    ("a?b://net/x\ny://org/", "net", "/x\ny://org/", "net", BLOCK),
    ("http://site.net:80/", "site.net:80", "/", None, ALLOW),
    ("http://site.com/", "site.com", "/", None, ALLOW),
    (
        f"http://{'a.' * 30_000}net/{'é' * 50_000}",
        f"{'a.' * 30_000}net",
        f"/{'é' * 50_000}",
        "net",
        BLOCK,
    ),
    ("file:///es/", "", "/es/", None, ALLOW),
    *((url, "", "", None, ALLOW) for url in ("example.org/es/", "", None)),
]


def labelled(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate random (url, verdict) pairs with a topic keyword appended alternately to the host and the path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        verdict = rng.choice([ALLOW, BLOCK])
        parts = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(2)]
        parts[i % 2] += rng.choice(TOPICS[verdict])
        rows.append((f"https://{parts[0]}.example/{parts[1]}", verdict))
    return rows


def make_pages_df(spark, rows: list[tuple]):
    df = create_literal_df(spark, rows, "page_id long, url string").repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def rules(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "host string, path string, verdict string")


def train(spark, rows: list[tuple], **options):
    return train_url_model(
        create_literal_df(spark, rows, "url string, verdict string"), **options
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    args = (
        make_pages_df(spark, [(id_, url) for id_, (url, *_) in rows]),
        rules(spark, RULES),
        train(spark, []),
    )
    assert to_multiset(classify_urls(*args)) == to_multiset(
        (id_, *expected, 0.0) for id_, (_, *expected) in rows
    )
    assert to_multiset(filter_allowed_pages(*args)) == to_multiset(
        (id_, case[0], *CONFLICTING_COLUMNS) for id_, case in rows if case[-1] == ALLOW
    )


def test_model_classifies_held_out_urls_unless_overridden_by_rule(spark, fine_grained):
    invalid_rows = [
        (None, BLOCK),
        ("no scheme", BLOCK),
        ("https://library.example/", None),
    ] * 50
    model = train(spark, labelled(1, 600) + invalid_rows, max_examples=400)
    held_out = labelled(2, 300)
    urls = [url for url, _ in held_out] + ["https://casino.example/", None]
    classified_df = classify_urls(
        make_pages_df(spark, list(enumerate(urls))),
        rules(spark, [("casino.example", "/", ALLOW)]),
        model,
    )
    *predictions, allowlisted_row, null_url_row = sorted(classified_df.collect())
    assert (
        sum(row.verdict == verdict for row, (_, verdict) in zip(predictions, held_out))
        >= 294
    )
    assert (allowlisted_row.verdict, null_url_row.verdict, null_url_row.score) == (
        ALLOW,
        ALLOW,
        0,
    ) and allowlisted_row.score > 0.5


def test_empty_pages_and_rules_return_no_rows(spark):
    classified_df = classify_urls(
        make_pages_df(spark, []), rules(spark, []), train(spark, labelled(3, 10))
    )
    assert (classified_df.columns, classified_df.count()) == (
        ["page_id", "host", "path", "rule", "verdict", "score"],
        0,
    )


def test_features_are_distinct_ngrams_per_field():
    hosts = ["abababab", "abé", "", "xabé"]
    paths = ["abé", "abé", "", "/"]
    features = Features.of([pa.array(hosts), pa.array(paths)])
    matrix = np.zeros((len(hosts), features.columns.max() + 1))
    matrix[features.rows, features.columns] = features.values

    def cosine_similarity(*texts: str) -> float:
        left, right = (
            {
                f"|{text}|"[start : start + size]
                for size in NGRAM_SIZES
                for start in range(len(text) + 3 - size)
            }
            for text in texts
        )
        return len(left & right) / max(len(left) * len(right), 1) ** 0.5

    expected = sum(
        np.array(
            [[cosine_similarity(left, right) for left in field] for right in field]
        )
        for field in (hosts, paths)
    )
    assert matrix @ matrix.T == pytest.approx(expected)


def test_training_minimizes_l2_regularized_loss():
    urls, verdicts = zip(*labelled(4, 200))
    features = Features.of([pa.array(urls)])
    labels = np.array(verdicts) == BLOCK
    model = fit_url_model(features, labels, penalty=1e-3)
    residuals = (model.probabilities(features) - labels) / len(labels)
    gradient = np.bincount(
        features.columns, features.values * residuals[features.rows], len(model.weights)
    )
    assert (
        np.abs(gradient + 1e-3 * model.weights).max() < 1e-6
        and abs(residuals.sum()) < 1e-6
    )
