"""Text embeddings trained on the input corpus with latent semantic analysis (LSA).

The top singular vectors of the TF-IDF matrix are computed by randomised subspace iteration (Halko,
Martinsson and Tropp, 2011). Each iteration is one pass over the corpus, and the full matrix is never materialised.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from tidemill.functions.text import has_word
from tidemill.functions.vectors import from_matrix, normalize_rows
from tidemill.operators.embedding import Embedder, EmbedderLoader, tokenize_texts
from tidemill.operators.matrices import sum_over_batches

DIMENSIONS = 64
OVERSAMPLING_DIMENSIONS = 16
POWER_ITERATIONS = 2

# Number of slots for feature hashing, which caps the model size at about 80 MB.
WORD_SLOTS = 1 << 17
_TEXT_COUNT_SLOT = -1

MODEL_SCHEMA = "slot bigint, marks bigint, weight double, vector array<double>"


class _TfidfMatrix(NamedTuple):
    """A batch's sparse TF-IDF matrix in coordinate (COO) format, with L2-normalised rows."""

    text_no: np.ndarray
    word_no: np.ndarray
    value: np.ndarray


def fit(texts: DataFrame, seed: int = 0) -> DataFrame:
    """Fit a model on the ``text`` column, returning one row per used hash slot with its IDF ``weight`` and ``vector``.

    Each word also sets one bit in its slot's ``marks`` bitmask, which filters out nearly all out-of-vocabulary
    words that hash to the same slot.
    """
    spark = texts.sparkSession
    texts = texts.select("text").where(has_word(col("text")))
    by_slot = texts.mapInArrow(
        _count_document_frequencies, "slot bigint, count bigint, marks bigint"
    ).groupBy("slot")
    slot_stats = (
        by_slot.agg(F.sum("count").alias("count"), bit_or("marks").alias("marks"))
        .toArrow()
        .sort_by("slot")
    )
    if not len(slot_stats):
        return spark.createDataFrame([], MODEL_SCHEMA)
    vocabulary = slot_stats["slot"].combine_chunks()[1:]
    doc_counts = np.asarray(slot_stats["count"])
    idf = np.log((doc_counts[0] + 1) / doc_counts[1:])

    basis = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), DIMENSIONS + OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.svd(
            _gram_product(texts, vocabulary, idf, basis), full_matrices=False
        ).U
    basis = np.pad(basis, ((0, 0), (0, DIMENSIONS)))[:, :DIMENSIONS]
    model = {
        "slot": vocabulary,
        "marks": slot_stats["marks"][1:],
        "weight": idf,
        "vector": from_matrix(basis),
    }
    return spark.createDataFrame(pa.table(model), MODEL_SCHEMA)


def make_embedder_loader(model: DataFrame) -> EmbedderLoader:
    """Broadcast a fitted model and return a loader for its embedder.

    Out-of-vocabulary words are ignored, so a text with no known words gets a zero vector.
    """
    model_bc = model.sparkSession.sparkContext.broadcast(model.toArrow())

    def load() -> Embedder:
        vocabulary = model_bc.value["slot"].combine_chunks()
        idf = np.asarray(model_bc.value["weight"])
        basis = np.asarray(pc.list_flatten(model_bc.value["vector"])).reshape(
            -1, DIMENSIONS
        )

        def embed(texts: list[str]) -> np.ndarray:
            text_no, word_no, values = _compute_tfidf(
                texts, vocabulary, idf, np.asarray(model_bc.value["marks"])
            )
            return normalize_rows(
                _sparse_product(text_no, word_no, values, basis, len(texts))
            )

        return embed

    return load


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch, yield the document frequency and bitmask per slot, followed by the total document count."""
    for batch in filter(len, batches):
        text_no, word_no, vocabulary = tokenize_texts(batch["text"].to_pylist())
        slots, bits = _slots_and_bits(vocabulary)
        used_slots, doc_counts = np.unique(
            np.unique(text_no * WORD_SLOTS + slots[word_no]) % WORD_SLOTS,
            return_counts=True,
        )
        bitmasks = np.zeros(WORD_SLOTS, np.int64)
        np.bitwise_or.at(bitmasks, slots, bits)
        yield pa.record_batch(
            {"slot": used_slots, "count": doc_counts, "marks": bitmasks[used_slots]}
        )
        yield pa.record_batch(
            {"slot": [_TEXT_COUNT_SLOT], "count": [len(batch)], "marks": [0]}
        )


def _slots_and_bits(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = pd.util.hash_array(
        words.to_numpy(zero_copy_only=False), categorize=False
    ).view(np.int64)
    return hashes % WORD_SLOTS, 1 << hashes // WORD_SLOTS % 64


def _gram_product(
    texts: DataFrame, vocabulary: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` is the TF-IDF matrix."""
    model_bc = texts.sparkSession.sparkContext.broadcast((vocabulary, idf, basis))

    def compute_batch_product(batch: pa.RecordBatch) -> np.ndarray:
        local_vocabulary, local_idf, local_basis = model_bc.value
        text_no, word_no, values = _compute_tfidf(
            batch["text"].to_pylist(), local_vocabulary, local_idf
        )
        projected = _sparse_product(text_no, word_no, values, local_basis, len(batch))
        return _sparse_product(
            word_no, text_no, values, projected, len(local_vocabulary)
        )

    product = sum_over_batches(texts, compute_batch_product, basis.shape)
    model_bc.destroy()
    return product


def _compute_tfidf(
    texts: list[str],
    vocabulary: pa.Array,
    idf: np.ndarray,
    bitmasks: np.ndarray | None = None,
) -> _TfidfMatrix:
    tokens = tokenize_texts(texts)
    slots, bits = _slots_and_bits(tokens.vocabulary)
    vocab_indices = np.asarray(pc.index_in(slots, vocabulary).fill_null(-1))
    if bitmasks is not None:
        vocab_indices = np.where(
            np.append(bitmasks, 0)[vocab_indices] & bits, vocab_indices, -1
        )
    word_no = vocab_indices[tokens.word_no]
    num_cols = max(1, len(vocabulary))
    flat_indices, term_counts = np.unique(
        (tokens.text_no * num_cols + word_no)[word_no >= 0], return_counts=True
    )
    text_no, word_no = np.divmod(flat_indices, num_cols)
    values = (1 + np.log(term_counts)) * idf[word_no]
    return _TfidfMatrix(
        text_no, word_no, values / np.sqrt(np.bincount(text_no, values**2))[text_no]
    )


def _sparse_product(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(row_idx, values * column[col_idx], num_rows)
            for column in np.ascontiguousarray(dense.T)
        ],
        axis=1,
    )
