"""Document quality classification using a small calibrated network over pooled word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import Ragged
from gamesift.llm.documents import KEY_COLUMNS, join_results_to_docs, select_keyed_texts
from gamesift.llm.network import Network, NetworkSettings, fit_network
from gamesift.llm.tasks import bounded_sample, workspace
from gamesift.llm.word_vectors import WordVectors, learn_word_vectors
from gamesift.operators.frames import broadcast_if_small
from gamesift.sources.scratch import materialize

QUALITY_THRESHOLD = 0.7
MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document is high quality. Scores depend only on the text.

    Texts without words score 0. If the model was trained without labelled examples, all other texts score 1.
    """

    word_vectors: WordVectors
    network: Network | None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `score` of each document."""
        return self._judged(docs).select("doc_id", "score")

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least `threshold`."""
        rejected_keys = (
            self._judged(docs).where(F.col("score") < threshold).select(*KEY_COLUMNS)
        )
        return join_results_to_docs(
            docs, broadcast_if_small(rejected_keys, MAX_BROADCAST_KEYS), "left_anti"
        ).select("row.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        network = self.network

        def predict(features: np.ndarray) -> np.ndarray:
            # Round so that identical texts score the same: floating-point error in a matrix product varies by batch.
            return np.round(
                network.probabilities(features) if network else np.ones(len(features)),
                10,
            )[:, None]

        score = (
            F.when(F.col("n_words") > 0, F.col("features")[0])
            .otherwise(0.0)
            .alias("score")
        )
        with workspace(docs.sparkSession, "quality") as ws:
            return materialize(
                self.word_vectors.pool(select_keyed_texts(docs), ws, predict).select(
                    *KEY_COLUMNS, score
                ),
                "quality",
            )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: NetworkSettings = NetworkSettings(),
    word_vectors: WordVectors | None = None,
) -> QualityModel:
    """Train word vectors on all documents and the network on at most `max_examples` labelled documents.

    `labels` has `doc_id` and `quality` columns, where 1 is high quality and 0 is low. Other values, null ids and
    unmatched ids are ignored, and labels for duplicate ids are averaged. Examples are sampled by a hash of their
    key, and only their pooled vectors are collected to the driver. To use a non-default vocabulary or vector
    dimension, pass the result of `learn_word_vectors` as `word_vectors`.
    """
    word_vectors = word_vectors or learn_word_vectors(docs)
    texts = select_keyed_texts(docs)
    mean_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labelled_keys = texts.select(*KEY_COLUMNS).distinct().join(mean_labels, "doc_id")
    with workspace(docs.sparkSession, "quality") as ws:
        sample = ws.keep(
            bounded_sample(
                ws.keep(labelled_keys, "labelled"), KEY_COLUMNS, max_examples
            ),
            "sample",
        )
        pooled = word_vectors.pool(
            texts.join(F.broadcast(sample), list(KEY_COLUMNS), "left_semi"), ws
        )
        pooled = pooled.where(F.col("n_words") > 0).join(
            F.broadcast(sample), list(KEY_COLUMNS)
        )
        examples = (
            pooled.dropDuplicates(list(KEY_COLUMNS))
            .toArrow()
            .sort_by([(name, "ascending") for name in KEY_COLUMNS])
        )
    if not examples.num_rows:
        return QualityModel(word_vectors, None)
    return QualityModel(
        word_vectors,
        fit_network(
            _to_feature_matrix(examples), np.asarray(examples["label"]), settings
        ),
    )


def _to_feature_matrix(pooled: pa.Table | pa.RecordBatch) -> np.ndarray:
    return Ragged.of_lists(pooled["features"]).values.reshape(len(pooled), -1)
