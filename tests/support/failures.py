"""Fault injection for simulating executor loss."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@contextmanager
def losing_shuffle_output(spark):
    """Run the shuffles before each Parquet write and discard their output, then assert that stages were recomputed."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    executor_id = spark._jsc.sc().env().executorId()
    original_write = DataFrameWriter.parquet
    recomputed = []

    def write_with_shuffle_loss(writer, path, partitionBy=None):
        shuffled_rdd = writer._df._jdf.javaRDD()
        tracker.removeOutputsOnExecutor(executor_id)
        df = type(writer._df)(
            spark._jsparkSession.createDataFrame(
                shuffled_rdd, writer._df._jdf.schema()
            ),
            spark,
        )
        original_write(df.write, path, partitionBy=partitionBy)
        shuffle_ids = tracker.shuffleStatuses().keySet().mkString(" ").split()
        recomputed.append(
            tracker.getNumAvailableOutputs(max(map(int, shuffle_ids), default=0)) > 0
        )

    with patch.object(DataFrameWriter, "parquet", write_with_shuffle_loss):
        yield
    assert any(recomputed)
