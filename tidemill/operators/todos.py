"""Todo list state derived from a log of create, update and delete requests.

A todo's state depends only on its latest create, update and delete events (its *marks*). These are
max aggregates, so they support partial aggregation before the shuffle and give the same result for
late or duplicate requests, in both batch and streaming queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from tidemill.functions.time import utc_date
from tidemill.operators.sequences import with_running_columns

ORDER = ["requested_at", "request_id"]

IS_CREATE = "op = 'create' AND todo_id IS NOT NULL AND text IS NOT NULL"
IS_UNNUMBERED = "op = 'create' AND todo_id IS NULL AND text IS NOT NULL"
IS_UPDATE = "op = 'update' AND todo_id IS NOT NULL AND completed IS NOT NULL"
IS_DELETE = "op = 'delete' AND todo_id IS NOT NULL"

_POSITION = "struct(requested_at, request_id) AS position"
_EVENT_EXPRESSIONS = {
    "created": f"if({IS_CREATE}, struct({_POSITION}, text), NULL)",
    "updated": f"if({IS_UPDATE}, struct({_POSITION}, completed), NULL)",
    "deleted": f"if({IS_DELETE}, struct({_POSITION}), NULL)",
}
_IS_LIVE = (
    "created IS NOT NULL AND (deleted IS NULL OR deleted.position < created.position)"
)
_IS_COMPLETED = (
    "coalesce(updated.position > created.position AND updated.completed, false)"
)


def mask_texts(requests: DataFrame) -> DataFrame:
    """Replace non-null ``text`` with true to reduce shuffle size when only its presence matters."""
    return requests.withColumn("text", F.expr("if(text IS NULL, NULL, true)"))


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that fail validation, each with a rejection ``reason``."""
    return (
        requests.withColumn("reason", _rejection_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def marks(requests: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the latest valid create, update and delete event for each todo."""
    aggregations = [
        F.expr(f"max({expr}) AS {name}") for name, expr in _EVENT_EXPRESSIONS.items()
    ]
    return requests.groupBy("todo_id", *extra_keys).agg(*aggregations)


def combine_marks(marked: DataFrame) -> DataFrame:
    """Merge partial :func:`marks` results into the latest events per todo across the whole log."""
    return marked.groupBy("todo_id").agg(
        *[F.max(name).alias(name) for name in _EVENT_EXPRESSIONS]
    )


def live_todos(marked: DataFrame) -> DataFrame:
    """Return the todos that currently exist, each with the timestamp and id of its create request."""
    return marked.filter(_IS_LIVE).selectExpr(
        "todo_id", "created.text", f"{_IS_COMPLETED} AS completed", "created.position.*"
    )


def get_request_outcomes(requests: DataFrame) -> DataFrame:
    """Return each request's outcome and the resulting todo state, evaluating requests in log order."""
    todo_state = F.expr(
        f"CASE WHEN {IS_CREATE} THEN struct(text) WHEN {IS_DELETE} THEN struct(NULL AS text) END"
    )
    history = with_running_columns(
        requests.distinct(),
        ["todo_id"],
        ORDER,
        previous={"_todo": todo_state},
        spread_like=requests,
    )
    outcome = f"""CASE WHEN {IS_CREATE} THEN if(_todo.text IS NULL, 'created', 'replaced')
                       WHEN {IS_UPDATE} THEN if(_todo.text IS NULL, 'not_found', 'updated')
                       WHEN {IS_DELETE} THEN if(_todo.text IS NULL, 'not_found', 'deleted')
                       WHEN {IS_UNNUMBERED} THEN 'unnumbered'
                       ELSE 'invalid' END"""
    is_new = "outcome IN ('created', 'replaced')"
    return history.withColumn("outcome", F.expr(outcome)).selectExpr(
        "request_id",
        "todo_id",
        "outcome",
        f"CASE WHEN {is_new} THEN text WHEN outcome = 'updated' THEN _todo.text END AS text",
        f"CASE WHEN {is_new} THEN false WHEN outcome = 'updated' THEN completed END AS completed",
    )


def not_found_requests(requests: DataFrame) -> DataFrame:
    """Return the updates and deletes whose todo did not exist at the time of the request."""
    return (
        get_request_outcomes(mask_texts(requests))
        .filter("outcome = 'not_found'")
        .select("request_id", "todo_id")
    )


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Count open and completed todos at the end of each day with at least one request."""
    daily_events = marks(
        mask_texts(requests), utc_date("requested_at").alias("request_date")
    )
    # Each todo now has at most one row per day.
    window = Window.partitionBy("todo_id").orderBy("request_date")
    snapshots = daily_events.withColumns(
        {name: F.max(name).over(window) for name in _EVENT_EXPRESSIONS}
    )
    status_flags = {
        "open_count": F.expr(f"int({_IS_LIVE} AND NOT {_IS_COMPLETED})"),
        "completed_count": F.expr(f"int({_IS_LIVE} AND {_IS_COMPLETED})"),
    }
    deltas = snapshots.withColumns(
        {
            name: flag - lag(flag, 1, 0).over(window)
            for name, flag in status_flags.items()
        }
    )
    daily_deltas = deltas.groupBy("request_date").agg(
        *[F.sum(name).alias(name) for name in status_flags]
    )
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("request_date"))
            for name in status_flags
        }
    )


def _rejection_reason() -> Column:
    return F.expr(
        """CASE WHEN op IS NULL OR op NOT IN ('create', 'update', 'delete') THEN 'unknown op'
                WHEN op = 'create' THEN if(text IS NULL, 'missing text', NULL)
                WHEN todo_id IS NULL THEN 'missing todo_id'
                WHEN op = 'update' AND completed IS NULL THEN 'missing completed' END"""
    )
