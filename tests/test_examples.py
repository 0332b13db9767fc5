"""Small test scenarios with hand-computed expected results. All people and data are fictional."""

from datetime import datetime, timedelta, timezone

from tests.support.tables import (
    assert_rows_equal,
    create_df,
    count_stored_rows,
    write_dataset,
)
from tidemill.operators.answering import with_context
from tidemill.operators.search import Search
from tidemill.plans import employees, graph, todos, uploads
from tidemill.sources.table import Table

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def write_event_log(data_dir, name, events):
    """Assign sequential ids and timestamps one day apart, then write the events in reverse order."""
    rows = [
        (event_id, START_TIME + timedelta(days=event_id), *event)
        for event_id, event in enumerate(events, 1)
    ]
    write_dataset(data_dir, name, rows[::-1])


def test_employee_writes_upsert_on_id_and_department(spark, tmp_path):
    writes = [
        (1, 4_100, "Orchard"),
        (2, 3_700, "Cellar"),
        (3, 5_250, "Shop"),
        (4, 6_300, "Orchard"),
    ]
    writes += [(1, 4_400, "Orchard"), (1, 900, "Shop"), (5, 9_900, None)]
    write_event_log(
        tmp_path,
        "employee_writes",
        [(id_, f"e{id_}", *fields, "e@example.com", None) for id_, *fields in writes],
    )

    assert_rows_equal(employees.count_and_max(spark, tmp_path), [(5, 6_300)])
    assert_rows_equal(
        employees.sum_by_key(spark, tmp_path).filter("emp_id = 1"), [(1, 2, 5_300)]
    )
    assert_rows_equal(
        employees.filter_equals(spark, tmp_path, "e1").select("emp_salary"),
        [(4_400,), (900,)],
    )

    employees.keyed_table_load(spark, tmp_path, tmp_path / "work")
    rejected_df = Table(spark, f"{tmp_path}/work/rejected_writes").read()
    assert_rows_equal(
        rejected_df.select("write_id", "reason"), [(7, "null key: emp_dept")]
    )
    after_reset_df = employees.drop_and_readd_column(
        spark, tmp_path, reset_at=START_TIME + timedelta(days=5)
    )
    assert_rows_equal(
        after_reset_df.filter("emp_email IS NULL").select("emp_id"), [(2,), (3,), (4,)]
    )


def test_deleted_todo_is_reported_missing_and_its_id_is_not_reused(spark, tmp_path):
    requests = [
        ("create", 1, "a", None),
        ("create", 2, "b", None),
        ("update", 1, None, True),
    ]
    requests += [
        ("delete", 2, None, None),
        ("delete", 2, None, None),
        ("create", None, "c", None),
    ]
    write_event_log(tmp_path, "todo_requests", [*requests, ("update", 1, None, None)])

    assert_rows_equal(
        todos.todo_replay(spark, tmp_path, tmp_path / "work"),
        [(1, "a", True, 1), (3, "c", False, 2)],
    )
    assert_rows_equal(Table(spark, f"{tmp_path}/work/missing_todos").read(), [(5, 2)])
    invalid_df = Table(spark, f"{tmp_path}/work/invalid_requests").read()
    assert_rows_equal(
        invalid_df.select("request_id", "reason"), [(7, "missing completed")]
    )


def test_single_disconnect_ends_session_after_repeated_connects(spark, tmp_path):
    event_types = (
        "upload connect upload connect disconnect upload connect upload".split()
    )
    write_event_log(
        tmp_path,
        "upload_log",
        [("client", event_type, []) for event_type in event_types],
    )
    decisions_df = uploads.session_gate(spark, tmp_path).drop("client_id")
    assert_rows_equal(
        decisions_df, [(1, False, None), (3, True, 2), (6, False, 5), (8, True, 7)]
    )


def test_search_uses_euclidean_distance_and_breaks_ties_by_lowest_key(spark):
    points = [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [2.0, 0.0], [3.0, 3.0]]
    items_df = create_df(
        spark,
        zip(range(1, 6), "abcde", points),
        "id int, text string, embedding array<double>",
    )
    queries_df = create_df(
        spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0])], "query int, embedding array<double>"
    )
    contexts_df = with_context(
        queries_df,
        Search("query", ["id"]).nearest(queries_df, items_df, ["text"]),
        "query",
        "id",
    )
    assert_rows_equal(
        contexts_df.drop("embedding"),
        [(1, [1, 2, 3, 4], "a\nb\nc\nd"), (2, [2, 3, 1, 4], "b\nc\na\nd")],
    )


def test_knowledge_graph_build_is_idempotent_and_incremental(spark, tmp_path):
    teams = {"Mara": ["Lia", "Lev", "Sam"], "Lev": ["Joy"], "Joy": ["Ida", "Ian"]}
    text = " ".join(
        f"{member} reports to {lead}."
        for lead, members in teams.items()
        for member in members
    )
    write_event_log(tmp_path, "team_notes", [(text,), ("Ida reports to Joy",)])
    for _ in range(2):
        edges_df = graph.knowledge_graph_build(spark, tmp_path, tmp_path / "work")
        assert (
            count_stored_rows(tmp_path / "work/nodes"),
            count_stored_rows(tmp_path / "work/edges"),
        ) == (7, 6)
        assert_rows_equal(
            edges_df.filter("note_count > 1").select("src", "dst", "note_count"),
            [("Ida", "Joy", 2)],
        )

    write_dataset(
        tmp_path,
        "team_notes",
        [(3, START_TIME, "Ida reports to Joy. Sam works on Joy.")],
    )
    graph.knowledge_graph_build(spark, tmp_path, tmp_path / "work")
    assert (
        count_stored_rows(tmp_path / "work/nodes"),
        count_stored_rows(tmp_path / "work/edges"),
    ) == (8, 7)
    nodes_df = Table(spark, f"{tmp_path}/work/nodes").read()
    assert_rows_equal(
        nodes_df.filter("node_id = 'Joy'"),
        [("Joy", ["Person", "Product", "__Entity__"])],
    )


def test_daily_upserts_write_only_records_newer_than_stored_rows(spark, tmp_path):
    def run_upsert():
        return employees.keyed_upsert(spark, tmp_path, tmp_path / "work").drop(
            "batch_date", "writes", "rejected"
        )

    salaries = [(1, 5), (2, 6), (1, 7)]
    write_event_log(
        tmp_path,
        "employee_writes",
        [(id_, "e", salary, "Shop", None, None) for id_, salary in salaries],
    )
    table_dir = tmp_path / "work/staff/employees"
    assert_rows_equal(run_upsert(), [(1, 0, 1), (1, 0, 2), (0, 1, 2)])
    assert_rows_equal(run_upsert(), [(0, 1, 2)] * 3)
    assert (
        count_stored_rows(table_dir),
        len(Table(spark, str(table_dir)).head().batches),
    ) == (3, 3)

    write_dataset(
        tmp_path,
        "employee_writes",
        [(10 + id_, START_TIME, id_, "e", 1, "Shop", None, None) for id_ in (1, 3)],
    )
    assert_rows_equal(run_upsert(), [(1, 1, 3)] + [(0, 1, 3)] * 3)
    assert count_stored_rows(table_dir) == 4
    assert_rows_equal(
        Table(spark, str(table_dir)).read().select("emp_id", "emp_salary"),
        [(1, 7), (2, 6), (3, 1)],
    )
