"""Pack token chunks into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Chunks of equal length are interchangeable, so the plan is built from a length histogram, whose row count
is bounded by the sequence capacity. The plan matches packing all chunks on a single machine, and avoids
leaving a partially filled sequence per partition. Each chunk is then assigned to a slot in the plan by
its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tidemill.llm import corpus
from tidemill.workspace import spooled

SEQUENCE_TOKENS = 2048

_PLACEMENT_SCHEMA = "length bigint, _first_rank bigint, _repeats bigint, _first_sequence bigint, offset bigint"


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk from :func:`tidemill.llm.tokens.pieces` a zero-based ``sequence_id`` and an ``offset`` in it.

    Other columns are preserved. Every row gets its own slot, including duplicates. Chunks of
    equal length are ordered by a hash of their id, and empty input produces no sequences.
    """
    chunks = spooled(chunks.drop("sequence_id", "offset"))
    length_counts = dict(chunks.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    placements = corpus.create_literal_df(
        chunks.sparkSession,
        _iter_placements(plan_packing(length_counts, capacity)),
        _PLACEMENT_SCHEMA,
    )
    ranked = corpus.add_row_number_by_key(
        chunks, "length", ["doc_id", "piece"], "_rank"
    )
    repeat_index = col("_rank") - col("_first_rank")
    assigned = ranked.join(broadcast(placements), "length").filter(
        (repeat_index >= 0) & (repeat_index < col("_repeats"))
    )
    return assigned.select(
        *chunks.columns,
        (col("_first_sequence") + repeat_index).alias("sequence_id"),
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .withColumns(
            {
                "ids": token_ids,
                "doc_ids": col("parts.doc_id"),
                "offsets": col("parts.offset"),
            }
        )
        .drop("parts")
    )


def plan_packing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns (the chunk lengths in a sequence) and their repeat counts until all chunks are used.

    Each pattern is repeated until too few chunks of one of its lengths remain, so the number of patterns
    depends on the capacity and not on the number of chunks.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(length_counts)] = list(length_counts.values())
    while remaining_counts.any():
        pattern = _fill_sequence(remaining_counts, capacity)
        lengths, pattern_counts = np.unique(pattern, return_counts=True)
        extra_repeats = int((remaining_counts[lengths] // pattern_counts).min())
        remaining_counts[lengths] -= extra_repeats * pattern_counts
        yield pattern, extra_repeats + 1


def _fill_sequence(remaining_counts: np.ndarray, capacity: int) -> list[int]:
    """Greedily fill a sequence with the longest chunks that fit, then swap the shortest for a better-fitting pair."""
    pattern, free_space = [], capacity
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])):
        pattern.append(int(candidate_lengths[-1]))
        remaining_counts[pattern[-1]] -= 1
        free_space -= pattern[-1]
    # Swapping out a sequence's only chunk would just defer a long chunk and use up short ones.
    if (
        free_space
        and len(pattern) > 1
        and sum(pair := _find_best_fit_pair(remaining_counts, free_space + pattern[-1]))
        > pattern[-1]
    ):
        remaining_counts[pattern.pop()] += 1
        np.subtract.at(remaining_counts, pair, 1)
        pattern += pair
    return pattern


def _find_best_fit_pair(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum within ``free_space``. Ties go to the most balanced pair."""
    lengths = np.flatnonzero(remaining_counts[:free_space])
    shorter = lengths[lengths <= free_space // 2][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where(
        (longer > shorter) | (remaining_counts[shorter] > 1), shorter + longer, 0
    )
    return (
        [int(longer[sums.argmax()]), int(shorter[sums.argmax()])] if sums.any() else []
    )


def _iter_placements(
    patterns: Iterator[tuple[list[int], int]],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (length, first chunk rank, repeat count, first sequence id, offset) for each slot in each pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, repeats in patterns:
        offset = 0
        for length in pattern:
            yield length, assigned_counts[length], repeats, sequence_id, offset
            assigned_counts[length] += repeats
            offset += length
        sequence_id += repeats
