"""Test that reruns, incremental loads and restarts between commits produce the same results as a single run."""

from itertools import count

import pytest

from tests.support.failures import losing_shuffle_output
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_dataset,
)
from tidemill.plans import (
    employees,
    graph,
    history,
    indexing,
    retrieval,
    specimens,
    todos,
    uploads,
    uploads_sql,
    vaults,
)
from tidemill.sources.model_results import ModelResults
from tidemill.sources.table import Table
from tidemill.sources.upload_store import UploadStore

STREAMING_JOBS = {
    specimens.stream_merge_into: ("specimen_updates", "specimens"),
    employees.stream_keyed_upsert: ("employee_writes",),
    todos.stream_apply_mutations: ("todo_requests",),
    uploads.stream_file_status: ("upload_log",),
    uploads.stream_session_registry: ("upload_log",),
    vaults.stream_code_windows: ("vault_events", "vault_files"),
    indexing.stream_document_index: ("team_notes",),
    retrieval.stream_question_retrieval: ("questions", "passages"),
    graph.stream_graph_upsert: ("graph_replies",),
}

RERUNNABLE_JOBS = [
    specimens.versioned_table_run,
    history.version_rollback,
    employees.keyed_table_load,
    todos.todo_replay,
    todos.append_with_ids,
    uploads.upload_run,
    graph.knowledge_graph_build,
    graph.graph_upsert,
]


def read_stored_tables(spark, base_dir):
    tables = {
        log_dir.parent.relative_to(base_dir): Table(spark, str(log_dir.parent))
        for log_dir in base_dir.rglob("log")
    }
    return {name: table.read().drop("committed_at") for name, table in tables.items()}


@pytest.mark.parametrize(
    "job",
    [
        todos.todo_replay,
        uploads.object_sink,
        vaults.vault_enrolment_run,
        graph.graph_components,
    ],
    ids=lambda job: job.__name__,
)
def test_recomputing_lost_shuffle_output_preserves_results(spark, awkward_dir, job):
    with losing_shuffle_output(spark):
        recomputed_rows = collect_rows(job(spark, awkward_dir))
    assert_rows_equal(job(spark, awkward_dir), recomputed_rows)


def test_late_arriving_file_does_not_overwrite_newer_object(
    spark, awkward_dir, awkward_rows, tmp_path
):
    newest_first = sorted(
        awkward_rows["upload_log"], key=lambda event: event[1], reverse=True
    )
    for batch in newest_first[100:300], newest_first[:100], newest_first[300:]:
        uploads.stream_file_status(
            spark, write_dataset(tmp_path, "upload_log", batch), tmp_path / "work"
        )
    stored = (
        UploadStore(spark, f"{tmp_path}/work")
        .inventory()
        .select("object_key", "size_bytes", "sha256", "event_id")
    )
    assert_matches_sql(
        stored,
        uploads_sql.STORED_OBJECTS.replace("admitted AND status", "status"),
        awkward_dir,
    )


def test_appended_records_get_ids_above_stored_maximum(spark, awkward_rows, tmp_path):
    timestamp = awkward_rows["todo_requests"][0][1]
    first_batch = [
        (5, timestamp, "create", None, "a", True),
        (6, timestamp, "delete", 7, None, None),
    ]
    for rows in first_batch, [(1, timestamp, "create", None, "", None)]:
        records = todos.append_with_ids(
            spark, write_dataset(tmp_path, "todo_requests", rows), tmp_path / "work"
        )
    assert_rows_equal(records, [(5, 8, "a", False), (1, 9, "", False)])
    assert_rows_equal(Table(spark, f"{tmp_path}/work/highest_id").read(), [(9,)])


def test_rerun_calls_model_only_for_new_and_failed_rows(spark, tmp_path):
    def run(num_rows, reply, failing):
        def fake_model(df):
            return df.selectExpr(
                "id", f"'{reply}' AS reply", f"if({failing}, 'timeout', NULL) AS error"
            )

        return ModelResults(spark, str(tmp_path), "id").fill_in(
            spark.range(num_rows), fake_model
        )

    run(3, "first", failing="id > 0")
    expected = [
        (0, "first", None),
        (1, "second", None),
        (2, "second", "timeout"),
        (3, "second", None),
    ]
    assert_rows_equal(run(4, "second", failing="id = 2"), expected)


def test_stream_raises_on_missing_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="employee_writes"):
        employees.stream_keyed_upsert(spark, tmp_path)
