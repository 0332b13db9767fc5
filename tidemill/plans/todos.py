"""Todo list jobs: request log replay, bulk changes by id, and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from tidemill.operators import records, todos
from tidemill.operators.ranking import latest_per_key
from tidemill.operators.sequences import numbered
from tidemill.operators.todos import ORDER
from tidemill.sources import datasets
from tidemill.sources.keyed_table import AggregateTable
from tidemill.sources.statements import filter_new_rows
from tidemill.sources.table import Table
from tidemill.sources.todo_store import TodoStore
from tidemill.streaming.batches import StreamConfig, for_each_batch
from tidemill.streaming.state import todo_stream
from tidemill.workspace import spooled, resolve_work_folder

TODO_COLUMNS = ["todo_id", "text", "completed"]


def todo_replay(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the request log into the todos table, assigning missing ids and quarantining failed requests.

    Requests are applied in event-time order, not arrival order. Generated ids start above the maximum id
    in the log, so ids are never reused. Malformed requests are written to ``invalid_requests``, and
    requests for a todo that did not exist at the time to ``missing_todos``.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    log = _read_requests(spark, data_dir)
    Table(spark, f"{work_dir}/invalid_requests").save(todos.invalid_requests(log))

    # Replay with the text column masked, then join the text back for the remaining todos only.
    masked_log = spooled(todos.mask_texts(log).distinct())
    max_id = records.highest_id("todo_id", masked_log)
    creates_with_ids = records.with_new_ids(
        masked_log.filter(todos.IS_UNNUMBERED), "todo_id", ORDER, max_id
    )
    requests = masked_log.filter("todo_id IS NOT NULL").unionByName(
        spooled(creates_with_ids)
    )
    Table(spark, f"{work_dir}/missing_todos").save(
        todos.not_found_requests(masked_log.filter("todo_id IS NOT NULL"))
    )

    ranked_todos = numbered(
        spooled(todos.live_todos(todos.marks(requests)).drop("text")),
        ORDER,
        "list_position",
    )
    texts = (
        log.filter("op = 'create'")
        .select("request_id", "text")
        .dropDuplicates(["request_id"])
    )
    table = Table(spark, f"{work_dir}/todos")
    table.save(
        ranked_todos.join(texts, "request_id").select(*TODO_COLUMNS, "list_position")
    )
    return table.read()


def todo_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each request: the resulting todo, a deletion, or the reason it was not applied.

    The outcome is 'created', 'replaced', 'updated', 'deleted', 'not_found', 'invalid', or 'unnumbered'
    for a create that still needs an id.
    """
    return todos.get_request_outcomes(_read_requests(spark, data_dir))


def append_with_ids(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign sequential ids to create requests that lack one and append them. Existing records keep their ids.

    New ids start above the highest id ever used. This high-water mark is stored in ``highest_id``.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    log = _read_requests(spark, data_dir)
    table = Table(spark, f"{work_dir}/todos")
    creates = log.filter(todos.IS_UNNUMBERED).select(*ORDER, "text")
    max_id = records.highest_id(
        "todo_id", log, *([table.read()] if table.exists() else [])
    )
    new_todos = records.with_new_ids(
        filter_new_rows(creates, table, "request_id"),
        "todo_id",
        ORDER,
        max_id,
        spread_like=creates,
    )
    table.append(
        new_todos.select("request_id", "todo_id", "text", lit(False).alias("completed"))
    )
    high_water_mark = table.read().agg(
        greatest(F.max("todo_id"), lit(max_id)).alias("highest_id")
    )
    Table(spark, f"{work_dir}/highest_id").save(high_water_mark)
    return table.read()


def update_by_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bulk update the created todos, save the result, and report the outcome per id, including ids not found.

    The latest update for each todo determines ``completed``. Delete requests are ignored.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    log = _read_requests(spark, data_dir)
    updates = (
        log.filter(todos.IS_UPDATE).select(*ORDER, "todo_id", "completed").distinct()
    )
    report = spooled(
        records.update_by_key(
            _get_created_todos(log), updates, "todo_id", ["completed"], ORDER
        )
    )
    Table(spark, f"{work_dir}/todos").save(
        report.filter("outcome != 'not_found'").select(*TODO_COLUMNS)
    )
    return report.select("todo_id", "outcome", "text", "completed", "request_count")


def delete_by_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bulk delete from the created todos, save the remaining rows, and return the result of each request.

    Only the first delete request for an existing id is reported as ``deleted``.
    """
    log = _read_requests(spark, data_dir)
    deletes = log.filter("op = 'delete'").select(*ORDER, "todo_id")
    Table(spark, f"{resolve_work_folder(spark, work_dir)}/todos").save(
        records.delete_by_key(_get_created_todos(log), deletes, "todo_id")
    )
    delete_results = records.get_delete_results(
        _get_created_todos(log), deletes.distinct(), "todo_id", ORDER
    )
    return delete_results.select("request_id", "todo_id", "deleted")


def todo_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open and completed todos at the end of each day.

    Days are UTC dates with at least one request. Create requests without an id are excluded.
    """
    return todos.daily_backlog(_read_requests(spark, data_dir))


def stream_apply_mutations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the request stream to the todos table and return the live todos.

    The final state matches a replay in event-time order. Deletes are retained as tombstones, so a
    late-arriving create cannot restore a deleted todo.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    requests = datasets.read_stream(spark, data_dir, "todo_requests")
    table = AggregateTable(spark, f"{work_dir}/todos", todos.combine_marks)
    todo_stream(
        requests, table, StreamConfig(f"{work_dir}/progress")
    ).awaitTermination()
    return todos.live_todos(table.read()).select(*TODO_COLUMNS)


def stream_todo_numbering(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the request stream to the todo store, assigning sequential ids to create requests that lack one.

    Ids follow arrival order, start above the maximum id in the log, and never change. Each live todo includes
    the id of its create request and a ``numbered`` flag indicating whether its own id was generated.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    store = TodoStore(spark, work_dir)
    store.reserve_ids(records.highest_id("todo_id", _read_requests(spark, data_dir)))
    # Files are not in arrival order, so process all pending files in a single micro-batch.
    requests = datasets.read_stream(
        spark, data_dir, "todo_requests", bytes_per_core=None
    )
    for_each_batch(
        requests, StreamConfig(f"{work_dir}/progress"), store.apply
    ).awaitTermination()
    return store.live_todos()


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read(spark, data_dir, "todo_requests")


def _get_created_todos(log: DataFrame) -> DataFrame:
    latest_creates = latest_per_key(log.filter(todos.IS_CREATE), ["todo_id"], ORDER)
    return latest_creates.select("todo_id", "text", lit(False).alias("completed"))
