"""Encode texts as embedding vectors."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamesift.functions.text import is_blank
from gamesift.operators.retrieval.kernels import (
    count_words,
    hash_words,
    to_lists,
    normalize_rows,
)

# Takes a batch of texts and returns one vector per text, in the same order.
Encoder = Callable[[Sequence[str]], ArrayLike]

DEFAULT_EMBEDDING_DIM = 128


def make_hashing_encoder(size: int = DEFAULT_EMBEDDING_DIM) -> Encoder:
    """Return a feature-hashing encoder whose similarity reflects word overlap. It needs no model or network access."""
    return partial(hash_words, size=size)


def word_counts(size: int) -> Encoder:
    """Return an offline encoder that counts words in MD5 hash buckets, which other systems can reproduce."""
    return partial(count_words, size=size)


def embed(
    df: DataFrame,
    text_column: str,
    encoder: Encoder | None = None,
    batch_size: int = 512,
    size: int | None = None,
    normalize: bool = True,
) -> DataFrame:
    """Drop rows with blank text and add an `embedding` of the full text to the remaining rows.

    With `normalize`, embeddings are L2-normalized and a zero vector raises an error. If `size` is given,
    a vector of any other dimension raises an error.
    """
    encode = encoder or make_hashing_encoder()

    def encode_batch(texts: list[str]) -> np.ndarray:
        vectors = np.asarray(encode(texts), dtype=np.float64)
        if (
            vectors.ndim != 2
            or len(vectors) != len(texts)
            or not np.isfinite(vectors).all()
        ):
            raise ValueError(
                f"the encoder must return one finite vector for each of the {len(texts)} texts"
            )
        if size not in (None, vectors.shape[1]):
            raise ValueError(
                f"the encoder gives vectors of size {vectors.shape[1]}, but the index has size {size}"
            )
        if normalize and not vectors.any(axis=1).all():
            raise ValueError("the encoder returned a vector without a direction")
        return (normalize_rows(vectors) if normalize else vectors).astype(np.float32)

    @F.arrow_udf("array<float>")
    def embed_texts(texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + batch_size].to_pylist()
            for start in range(0, len(texts), batch_size)
        )
        vectors = np.concatenate([encode_batch(batch) for batch in batches])
        return to_lists(vectors.ravel(), np.full(len(vectors), vectors.shape[1]))

    return df.where(~is_blank(text_column)).withColumn(
        "embedding", embed_texts(text_column)
    )
