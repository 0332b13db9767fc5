"""Helpers for processing text batches in Python workers with low memory usage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of roughly this size so memory usage does not depend on Spark's batch size.
MAX_SLICE_BYTES = 1 << 20


def iter_text_slices(
    texts: pa.Array, target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of roughly ``target_bytes``. Texts are never split, even if they are larger."""
    slice_ids = (
        np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)) + 1024)
        // target_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS. The worker would otherwise retain memory that the JVM needs."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()
