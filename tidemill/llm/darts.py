"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each shingle's hash seeds a unit-rate Poisson process of points ("darts") on a weight-by-rank plane.
A dart hits a text if its weight is below the text's weight for that shingle. Each dart maps to one
signature coordinate, which keeps its lowest-ranked hit. Two texts then match in a coordinate with
probability equal to their weighted Jaccard similarity. Only low ranks are searched, so a text with n
shingles needs about n + k log k darts for k coordinates, compared with n * k hashes for plain MinHash.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm import arrays

# Probability that a unit square contains at most 0, 1, 2, ... darts.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])


class ShingleSets(NamedTuple):
    """Distinct shingles per text, as parallel arrays of text index, hash and occurrence count, ordered by text."""

    owners: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    text_count: int

    @property
    def weights(self) -> np.ndarray:
        return compute_tf_weights(self.counts)

    @property
    def text_weights(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.text_count)


def compute_tf_weights(counts: np.ndarray) -> np.ndarray:
    """Compute sublinear term frequency weights, so that one repeated line cannot dominate a text."""
    return 1 + np.log(counts)


def build_shingles(texts: pa.Array, size: int) -> ShingleSets:
    """Build lowercase shingles of ``size`` words. A shorter text, even an empty one, yields a single shingle."""
    words = arrays.split_words(texts)
    word_counts = words.total()
    # Zero-pad after each text so that short texts still produce a full shingle.
    padded = np.zeros(len(words.codes) + size * (len(texts) + 1), np.uint64)
    word_hashes = arrays.hash_strings(pc.utf8_lower(words.vocabulary))
    padded[np.arange(len(words.codes)) + size * words.owners] = word_hashes[words.codes]
    rolling_hashes = padded[:-size].copy()
    for offset in range(1, size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[offset : offset - size]

    starts = np.cumsum(word_counts + size) - word_counts - size
    shingle_counts = np.maximum(word_counts - size + 1, 1)
    hashes = np.concatenate(
        [
            np.sort(rolling_hashes[start:end])
            for start, end in zip(starts, starts + shingle_counts)
        ]
    )
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    run_starts = np.flatnonzero(
        np.r_[
            True, (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
        ]
    )
    return ShingleSets(
        text_indices[run_starts],
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        len(texts),
    )


def compute_minhash_signatures(
    shingle_sets: ShingleSets, num_hashes: int
) -> np.ndarray:
    """Return one signature row per text, holding the hash of the lowest-ranked dart in each coordinate."""
    text_indices = shingle_sets.owners
    hashes = shingle_sets.hashes
    weights = shingle_sets.weights
    text_weights = shingle_sets.text_weights
    min_ranks = np.full(shingle_sets.text_count * num_hashes, np.inf)
    signatures = np.zeros(len(min_ranks), np.uint64)
    expected_hits = num_hashes * (math.log(num_hashes) + 3)
    while len(text_indices):
        shingle_indices, darts, ranks = _generate_darts(
            hashes, weights, (expected_hits / text_weights)[text_indices]
        )
        flat_indices = text_indices[shingle_indices] * num_hashes + (
            arrays.splitmix64(darts) % np.uint64(num_hashes)
        ).astype(np.int64)
        np.minimum.at(min_ranks, flat_indices, ranks)
        is_min_rank = ranks == min_ranks[flat_indices]
        signatures[flat_indices[is_min_rank]] = darts[is_min_rank]
        # Retry the few texts that still have an empty coordinate with double the rank limit.
        needs_retry = np.isinf(min_ranks.reshape(-1, num_hashes)).any(axis=1)[
            text_indices
        ]
        text_indices = text_indices[needs_retry]
        hashes = hashes[needs_retry]
        weights = weights[needs_retry]
        expected_hits *= 2
    return signatures.reshape(-1, num_hashes)


def _generate_darts(
    hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the shingle index, hash and rank of every dart within each shingle's weight and rank limit.

    The darts in a unit square depend only on the shingle and the square, so they are identical across texts.
    """
    shingle_indices, grid_cols = arrays.expand_counts(np.ceil(weights).astype(np.int64))
    strip_seeds = arrays.derive_hashes(hashes[shingle_indices], grid_cols)
    widths = weights[shingle_indices] - grid_cols
    limits = rank_limits[shingle_indices]
    strip_indices, grid_rows = arrays.expand_counts(np.ceil(limits).astype(np.int64))
    square_seeds = arrays.derive_hashes(strip_seeds[strip_indices], grid_rows)
    square_indices, dart_indices = arrays.expand_counts(
        np.searchsorted(_POISSON_CDF, square_seeds * 2.0**-64)
    )

    darts = arrays.derive_hashes(square_seeds[square_indices], dart_indices)
    strip_indices = strip_indices[square_indices]
    ranks = grid_rows[square_indices] + (darts >> np.uint64(32)) * 2.0**-32
    hits = np.flatnonzero(
        (ranks < limits[strip_indices])
        & (darts.astype(np.uint32) * 2.0**-32 < widths[strip_indices])
    )
    return shingle_indices[strip_indices[hits]], darts[hits], ranks[hits]
