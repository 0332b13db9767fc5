"""Per-row model inference results. Calls are slow and may fail, so successes are cached and failures retried."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tidemill.sources.keyed_table import KeyedTable
from tidemill.sources.statements import filter_new_rows
from tidemill.workspace import spooled


class ModelResults:
    """A table with one result per ``key``. The ``error`` column is null on success."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._key = key
        self._table = KeyedTable(spark, path, [key], ["attempt"])

    def fill_in(
        self, df: DataFrame, inference_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run ``inference_fn`` on rows without a successful result, store its output, and return all results.

        ``inference_fn`` may receive duplicate rows and must return at most one result per key.
        """
        if not self._table.is_empty():
            df = spooled(
                filter_new_rows(df, self._table, self._key, among=isnull("error"))
            )
            if df.isEmpty():
                return self.read()
        self._table.append(
            inference_fn(df).withColumn("attempt", lit(self._table.head().number))
        )
        return self.read()

    def read(self) -> DataFrame:
        return self._table.read().drop("attempt")
