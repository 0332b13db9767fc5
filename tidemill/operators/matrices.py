"""Fixed-size matrix aggregation over a DataFrame, used as the distributed step of model fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from tidemill.workspace import get_task_count

BLOCK_SIZE = 1 << 15


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Return the sum of ``batch_fn(batch)`` over all record batches.

    Each task computes a partial sum over several input splits, and a shuffle combines the partial sums
    block by block. Only the final matrix is collected to the driver, regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(batch) for batch in batches if len(batch)), np.zeros(shape)
        ).ravel()
        blocks = pa.ListArray.from_arrays(
            [*range(0, len(total), BLOCK_SIZE), len(total)], total
        )
        yield pa.record_batch({"block": np.arange(len(blocks)), "values": blocks})

    partials = df.coalesce(get_task_count(df.sparkSession)).mapInArrow(
        sum_partition, "block bigint, values array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector(partials["values"]))).alias(
        "values"
    )
    blocks = partials.groupBy("block").agg(total).toArrow().sort_by("block")
    return (
        np.asarray(pc.list_flatten(blocks["values"])).reshape(shape)
        if len(blocks)
        else np.zeros(shape)
    )
