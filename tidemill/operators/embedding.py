"""Compute text embeddings with a pluggable model."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tidemill.functions.batches import iter_text_slices, release_memory
from tidemill.functions.text import WORD_CHARACTERS
from tidemill.functions.vectors import from_matrix, normalize_rows

# An embedder maps a batch of texts to a matrix with one row per text. Its loader runs once per task.
Embedder = Callable[[list[str]], np.ndarray]
EmbedderLoader = Callable[[], Embedder]

HASHED_DIMENSIONS = 256

# Embedders use many times their input size in memory, but very small batches repeat work on common words.
EMBEDDER_BATCH_BYTES = 4 << 20


class WordOccurrences(NamedTuple):
    """The text index and vocabulary index of every word occurrence in a batch of texts."""

    text_no: np.ndarray
    word_no: np.ndarray
    vocabulary: pa.Array


def tokenize_texts(texts: list[str]) -> WordOccurrences:
    """Tokenize texts into lowercase words. The slow regex runs only on distinct whitespace-delimited tokens."""
    tokens = pc.ascii_split_whitespace(
        pa.array([text.lower() for text in texts], pa.large_string())
    )
    encoded_tokens = pc.dictionary_encode(tokens.flatten())
    words = pc.split_pattern_regex(encoded_tokens.dictionary, f"[^{WORD_CHARACTERS}]+")
    encoded_words = pc.dictionary_encode(words.flatten())
    words_per_token = pa.ListArray.from_arrays(
        words.offsets, encoded_words.indices
    ).take(encoded_tokens.indices)
    text_no = np.asarray(
        pc.list_parent_indices(tokens).take(pc.list_parent_indices(words_per_token))
    )
    word_no = np.asarray(words_per_token.flatten())
    non_empty = word_no != pc.index(encoded_words.dictionary, "").as_py()
    return WordOccurrences(
        text_no[non_empty], word_no[non_empty], encoded_words.dictionary
    )


def hashed_words() -> Embedder:
    """Return an offline feature-hashing embedder: L2-normalized word counts, bucketed by the first MD5 byte."""

    def embedder(texts: list[str]) -> np.ndarray:
        text_no, word_no, vocabulary = tokenize_texts(texts)
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        buckets = np.array(
            [
                hashlib.md5(word, usedforsecurity=False).digest()[0]
                for word in word_bytes
            ],
            np.uint8,
        )
        counts = np.bincount(
            text_no * HASHED_DIMENSIONS + buckets[word_no],
            minlength=len(texts) * HASHED_DIMENSIONS,
        )
        return normalize_rows(counts.reshape(-1, HASHED_DIMENSIONS).astype(np.float64))

    return embedder


def embed(
    df: DataFrame, load_embedder: EmbedderLoader = hashed_words, text: str = "text"
) -> DataFrame:
    """Add an ``embedding`` of the full text, or null for null text. Duplicates within a batch are embedded once."""

    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embedder = load_embedder()
        for texts in batches:
            yield from _embed_batch(texts, embedder)
            release_memory()

    return df.withColumn("embedding", arrow_udf(embed_batches, "array<double>")(text))


def _embed_batch(texts: pa.Array, embedder: Embedder) -> Iterator[pa.Array]:
    """Embed a batch's distinct texts in sub-batches, then yield the vectors in input order."""
    encoded = pc.dictionary_encode(texts)
    matrix = np.empty((0, 0))
    for batch_slice in iter_text_slices(encoded.dictionary, EMBEDDER_BATCH_BYTES):
        embeddings = np.asarray(
            embedder(encoded.dictionary[batch_slice].to_pylist()), np.float64
        )
        if not len(matrix):
            matrix = np.empty((len(encoded.dictionary), embeddings.shape[1]))
        if embeddings.shape != matrix[batch_slice].shape:
            raise ValueError(
                "An embedder must return one vector for each text, all of one length"
            )
        matrix[batch_slice] = embeddings
    vectors = from_matrix(matrix)
    for batch_slice in iter_text_slices(texts):
        yield vectors.take(encoded.indices[batch_slice])
