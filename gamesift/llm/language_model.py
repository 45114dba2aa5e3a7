"""Text likelihood scoring with a neural language model trained on the corpus itself.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A log-bilinear
network predicts the next token's class. The end-of-text token and each frequent word have a dedicated class; other
words are assigned a class by their last two bytes. Within a class, probability is proportional to smoothed word
counts, with extra mass reserved for unseen words. Probabilities therefore sum to one for a vocabulary of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.llm.arrays import Ragged, lengths_to_offsets
from gamesift.llm.documents import KEY_COLUMNS, select_keyed_texts
from gamesift.llm.log_bilinear import LogBilinear
from gamesift.llm.tasks import (
    Batches,
    Columns,
    group_batches_by_key,
    map_batches,
    sum_matrices,
    workspace,
)
from gamesift.llm.words import (
    Words,
    count_words,
    get_frequent_words,
    lookup_frequent_word_indices,
    split_words,
)
from gamesift.sources.scratch import materialize

SMOOTHING = 0.1
END = 0
NUM_SUFFIX_CLASSES = 509
# Initial sum of squared gradients, which keeps updates small for classes seen only once or twice.
ADAGRAD_INITIAL_ACCUMULATOR = 1.0
SHUFFLE_BUFFER_BYTES = 2 << 20


@dataclass(frozen=True)
class TrainingSettings:
    """Language model hyperparameters.

    The `own_classes` most frequent words each get a dedicated class. Tasks keep the counts of the `listed_words` most
    frequent words in memory; the remaining counts are looked up with a join.
    """

    own_classes: int = 1536
    listed_words: int = 200_000
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 32
    minibatch: int = 1024
    learning_rate: float = 0.1
    rounds: int = 4
    shard_tokens: int = 1 << 20
    seed: int = 0


@dataclass(frozen=True)
class _WordClasses:
    """The most frequent words with their counts, and the smoothed count of every class."""

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    context: int

    def events(
        self, words: Words, frequent_indices: np.ndarray
    ) -> tuple[np.ndarray, Ragged]:
        """Return each token's history and class. `frequent_indices` maps the batch's words to the frequent words."""
        word_bytes = Ragged.of_bytes(words.distinct)
        last = word_bytes.offsets[1:] - 1
        suffix = (
            np.where(word_bytes.lengths > 1, word_bytes.values[last - 1], 0).astype(int)
            * 256
            + word_bytes.values[last]
        )
        dedicated_ids = 1 + NUM_SUFFIX_CLASSES + frequent_indices
        classes = np.where(
            (frequent_indices >= 0) & (dedicated_ids < len(self.masses)),
            dedicated_ids,
            1 + suffix % NUM_SUFFIX_CLASSES,
        )
        tokens = words.codes.look_up(classes).append(END)
        positions = tokens.places()
        lagged_tokens = [
            np.where(positions >= lag, np.roll(tokens.values, lag), END)
            for lag in range(1, self.context + 1)
        ]
        return np.column_stack(lagged_tokens), tokens


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `word_counts` grows with the vocabulary; all other fields are bounded in size."""

    word_counts: DataFrame
    tokens: int
    distinct_tokens: int
    classes: _WordClasses
    network: LogBilinear

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute each text's log10 probability.

        Columns: `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (smoothed unigram baseline),
        and the model's `score` and `perplexity`. An empty text consists of only the end-of-text token.
        """
        schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_shares double, rare array<binary>"
        scored = map_batches(
            select_keyed_texts(docs),
            partial(_score_batch, self.classes, self.network),
            schema,
        )
        with workspace(docs.sparkSession, "scoring") as work:
            scored = work.keep(
                scored.withColumn("row", F.monotonically_increasing_id()), "scored"
            )
            corrections = (
                scored.select("row", F.explode("rare").alias("word"))
                .join(self.word_counts, "word")
                .groupBy("row")
                .agg(
                    F.count("*").alias("found"),
                    F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
                )
            )
            log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
            log_total = float(
                np.log10(self.tokens + SMOOTHING * (self.distinct_tokens + 1))
            )
            score = log_counts + F.col("log_shares")
            report = scored.join(corrections, "row", "left").select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            )
            return materialize(report, "text-scores")


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a language model on every token of every row, including duplicate rows.

    Texts are hash-partitioned into rounds, then into shards of about `shard_tokens`, and sorted by the same hash.
    Each shard starts from the previous round's weights and Adagrad state. Each weight is then updated by the mean of
    the shards' updates, weighted by their squared gradients. The model therefore depends only on the rows, not on
    their partitioning or the cluster. With empty input, all classes are equally likely.
    """
    texts = select_keyed_texts(docs).select(
        F.shiftrightunsigned(F.xxhash64(*KEY_COLUMNS), 1).alias("lot"), "text"
    )
    with workspace(docs.sparkSession, "training"):
        word_counts = materialize(count_words(texts), "word-counts")
        num_docs = texts.count()
        num_words, vocab_size = word_counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        classes = _build_word_classes(word_counts, num_docs, settings)
        prior = classes.masses / classes.masses.sum()
        network = LogBilinear.untrained(
            prior, settings.context, settings.dimensions, settings.seed
        )
        squares = np.full_like(network.weights, ADAGRAD_INITIAL_ACCUMULATOR)
        num_shards = max(
            math.ceil(
                (num_words + num_docs) / (settings.rounds * settings.shard_tokens)
            ),
            1,
        )
        sharded_texts = texts.withColumn(
            "shard", F.expr(f"int(lot div {settings.rounds} % {num_shards})")
        )
        for round_index in range(settings.rounds):
            round_texts = sharded_texts.where(
                F.col("lot") % settings.rounds == round_index
            ).repartitionById(num_shards, "shard")
            train = partial(_train_shards, classes, network, squares, settings)
            sums = sum_matrices(
                round_texts.sortWithinPartitions("shard", "lot"),
                train,
                np.tile(squares, (3, 1)).shape,
            )
            squared_grads, weighted_updates, weighted_squares = np.split(sums, 3)
            squared_grads[squared_grads == 0] = 1
            network = replace(
                network,
                weights=(network.weights + weighted_updates / squared_grads).astype(
                    np.float32
                ),
            )
            squares = (squares + weighted_squares / squared_grads).astype(np.float32)
    return LanguageModel(
        word_counts,
        num_words + num_docs,
        vocab_size + min(num_docs, 1),
        classes,
        network.tabulated(),
    )


def _build_word_classes(
    word_counts: DataFrame, num_docs: int, settings: TrainingSettings
) -> _WordClasses:
    words, frequencies = get_frequent_words(word_counts, settings.listed_words)
    dedicated_masses = frequencies[: settings.own_classes] + SMOOTHING
    suffix_class = (
        F.conv(F.hex(F.substring("word", -2, 2)), 16, 10).cast("int")
        % NUM_SUFFIX_CLASSES
    )
    suffix_masses = np.full(NUM_SUFFIX_CLASSES, SMOOTHING)
    for class_index, num_tokens, num_distinct in (
        word_counts.groupBy(suffix_class).agg(F.sum("count"), F.count("*")).collect()
    ):
        suffix_masses[class_index] += num_tokens + SMOOTHING * num_distinct
    for word, mass in zip(words[: len(dedicated_masses)].to_pylist(), dedicated_masses):
        suffix_masses[int.from_bytes(word[-2:]) % NUM_SUFFIX_CLASSES] -= mass
    masses = np.concatenate([[num_docs + SMOOTHING], suffix_masses, dedicated_masses])
    return _WordClasses(words, frequencies, masses, settings.context)


def _train_shards(
    classes: _WordClasses,
    network: LogBilinear,
    squares: np.ndarray,
    settings: TrainingSettings,
    batches: Batches,
) -> np.ndarray:
    """Train on each of a task's shards and return three stacked sums over them.

    The first sums the squared gradients. The other two sum the weight updates and the Adagrad accumulator updates,
    each weighted by the squared gradients.
    """
    sums = np.zeros((3, *squares.shape))
    for _, shard in group_batches_by_key(batches, ["shard"]):
        shard_network = replace(network, weights=network.weights.copy())
        shard_squares = squares.copy()
        for texts in _rebatch_by_size(shard):
            _run_adagrad_epoch(classes, shard_network, shard_squares, settings, texts)
        squared_grads = (shard_squares - squares).astype(float)
        sums += (
            squared_grads,
            squared_grads * (shard_network.weights - network.weights),
            squared_grads * squared_grads,
        )
    return np.vstack(sums)


def _rebatch_by_size(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch texts by cumulative byte size, so the result is independent of Spark's batch boundaries."""

    def assign_chunk_ids() -> Batches:
        offset = 0
        for batch in batches:
            *starts, offset = offset + lengths_to_offsets(
                Ragged.of_bytes(batch["text"]).lengths + 1
            )
            yield batch.append_column(
                "chunk", pa.array(np.floor_divide(starts, SHUFFLE_BUFFER_BYTES))
            )

    return (
        pa.concat_batches(list(parts))
        for _, parts in group_batches_by_key(assign_chunk_ids(), ["chunk"])
    )


def _run_adagrad_epoch(
    classes: _WordClasses,
    network: LogBilinear,
    squares: np.ndarray,
    settings: TrainingSettings,
    texts: pa.RecordBatch,
) -> None:
    """Run one Adagrad pass over the shuffled tokens, updating the weights and the `squares` accumulator in place."""
    weights = network.weights
    buffer = np.empty_like(squares)
    cumulative_masses = np.cumsum(classes.masses)
    rng = np.random.default_rng([settings.seed, texts["lot"][0].as_py()])
    words = split_words(texts["text"])
    histories, tokens = classes.events(
        words,
        lookup_frequent_word_indices(
            words.distinct, classes.words[: settings.own_classes]
        ),
    )
    order = rng.permutation(len(histories))
    for start in range(0, len(order), settings.minibatch):
        batch_indices = order[start : start + settings.minibatch]
        noise = np.searchsorted(
            cumulative_masses,
            rng.random(settings.noise_samples) * cumulative_masses[-1],
        )
        gradient = network.noise_contrast_gradient(
            histories[batch_indices], tokens.values[batch_indices], noise
        )
        squares += np.square(gradient, out=buffer)
        gradient /= np.sqrt(squares, out=buffer)
        weights += np.multiply(gradient, settings.learning_rate, out=buffer)


def _score_batch(
    classes: _WordClasses, network: LogBilinear, batch: pa.RecordBatch
) -> Columns:
    """Score the texts, treating words outside the frequent word list as unseen and returning them in `rare`."""
    words = split_words(batch["text"])
    frequent_indices = lookup_frequent_word_indices(words.distinct, classes.words)
    histories, tokens = classes.events(words, frequent_indices)
    log_shares = (
        network.log_probabilities(histories, tokens.values)
        - np.log(classes.masses)[tokens.values]
    )
    log_counts = np.log10(np.append(classes.counts, 0)[frequent_indices] + SMOOTHING)
    rare_codes = words.codes.where((frequent_indices < 0)[words.codes.values])
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": tokens.lengths,
        "n_known": words.codes.lengths
        - rare_codes.lengths
        + (classes.masses[END] > SMOOTHING),
        "log_counts": words.codes.sums(log_counts[words.codes.values])
        + np.log10(classes.masses[END]),
        "log_shares": tokens.sums(log_shares) / np.log(10),
        "rare": pa.LargeListArray.from_arrays(
            rare_codes.offsets, words.distinct.take(rare_codes.values)
        ),
    }
