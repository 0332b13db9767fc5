"""A persistent todo store with auto-incrementing IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidemill.operators import records, todos
from tidemill.sources.commit_log import Step
from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.keyed_table import AggregateTable
from tidemill.sources.statements import filter_new_rows
from tidemill.sources.table import Table


class TodoStore:
    """A todo store that commits IDs to ``numbered`` before using them, so a replayed batch gets the same IDs."""

    def __init__(self, spark: SparkSession, path: str):
        self.numbered = Table(spark, f"{path}/numbered_requests").create_if_missing(
            SCHEMAS["todo_requests"]
        )
        self.marks = AggregateTable(spark, f"{path}/todos", todos.combine_marks)
        self.marks.create_if_missing(todos.marks(self.numbered.read()).schema)
        self.invalid = Table(spark, f"{path}/invalid_requests")
        self._highest = Table(spark, f"{path}/highest_id").create_if_missing(
            "highest_id bigint"
        )

    def highest_id(self) -> int:
        return records.highest_id("highest_id", self._highest.read())

    def reserve_ids(self, max_id: int) -> None:
        """Reserve all IDs up to and including ``max_id`` so that only higher IDs are assigned."""
        if self._highest.is_empty() or max_id > self.highest_id():
            self._highest.save(
                self._highest.spark.range(1).select(
                    lit(max_id).cast("bigint").alias("highest_id")
                )
            )

    def apply(self, requests: DataFrame, step: Step | None = None) -> None:
        """Apply a batch of requests, which may be late or duplicated. New todos get IDs in ``request_id`` order."""
        self.invalid.append(
            filter_new_rows(
                todos.invalid_requests(requests), self.invalid, "request_id"
            ),
            step,
        )
        creates = requests.filter(todos.IS_UNNUMBERED)
        new_df = filter_new_rows(creates, self.numbered, "request_id")
        self.numbered.append(
            records.with_new_ids(
                new_df, "todo_id", ["request_id"], self.highest_id(), creates
            ),
            step,
        )

        min_request_id, max_request_id = creates.agg(
            F.min("request_id"), F.max("request_id")
        ).first()
        assigned_df = self.numbered.read().filter(
            col("request_id").between(min_request_id, max_request_id)
        )
        self.marks.append(
            todos.marks(
                requests.filter("todo_id IS NOT NULL").unionByName(assigned_df)
            ),
            step,
        )
        if min_request_id is not None:
            self.reserve_ids(records.highest_id("todo_id", assigned_df))

    def live_todos(self) -> DataFrame:
        assigned_df = self.numbered.read().select(
            "todo_id", lit(True).alias("numbered")
        )
        active_df = todos.live_todos(self.marks.read()).drop("requested_at")
        return active_df.join(assigned_df, "todo_id", "left").fillna(
            False, ["numbered"]
        )
