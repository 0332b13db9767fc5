"""NumPy and Arrow helpers for transformations that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.batches import MAX_SLICE_BYTES, iter_text_slices, release_memory

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchIterator = Iterator[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order. ``codes`` indexes ``vocabulary``; ``owners`` holds the text indices."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    text_count: int

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word ``values`` for each text, or count its words if no values are given."""
        return np.bincount(self.owners, values, self.text_count)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace and dictionary-encode, so per-word features can be computed once per vocabulary entry."""
    word_lists = pc.utf8_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = np.asarray(encoded.indices)
    text_indices = np.repeat(
        np.arange(len(texts)), np.asarray(word_lists.value_lengths())
    )
    non_empty = np.asarray(pc.binary_length(encoded.dictionary))[codes] > 0
    return TokenizedTexts(
        encoded.dictionary, codes[non_empty], text_indices[non_empty], len(texts)
    )


def map_text_batches(
    df: DataFrame, func: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, slicing batches by ``text`` size to limit memory use."""

    def process_partition(batches: BatchIterator) -> BatchIterator:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )
        release_memory()

    set_default_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def set_default_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is already configured, since each is held in memory several times."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * MAX_SLICE_BYTES)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def derive_hashes(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the hash at the given index of each seed's SplitMix64 stream."""
    return splitmix64(
        seeds
        + (indices.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with ``j < counts[i]`` as two arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices],
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )
