"""Tests for object storage, upload reports and delimited files."""

import hashlib
import json
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    read_dataset,
    collect_rows,
    run_sql,
    write_dataset,
)
from tidemill.operators import joins
from tidemill.plans import uploads, uploads_sql
from tidemill.sources import delimited, objects
from tidemill.sources.table import Table

NOW = datetime(2025, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "local_stores", [objects.LOCAL_STORES, ()], ids=["one by one", "in parallel"]
)
def test_objects_round_trip_with_any_name_and_size(
    spark, tmp_path, monkeypatch, local_stores
):
    monkeypatch.setattr(objects, "LOCAL_STORES", local_stores)
    files = {
        "empty": b"",
        "_hidden": b"1",
        ".dot": b"2",
        "not compressed.gz": b"3",
        "a/b/é%20*": bytes(3 << 20),
    }
    folder = tmp_path / "100% a folder"
    written_df = objects.write_objects(
        create_df(spark, files.items(), "object_key string, content binary"),
        str(folder),
    )
    assert_rows_equal(written_df, [(key, None) for key in files])
    assert {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    } == files

    expected = [
        (key, len(data), hashlib.sha256(data).hexdigest(), key.split("/")[-1])
        for key, data in files.items()
    ]
    assert_rows_equal(
        objects.scan_folder(str(folder), Table(spark, f"{tmp_path}/unreadable")),
        expected,
    )


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    unsafe_df = create_df(
        spark,
        [("../x", b""), ("/x", b""), ("a/../../x", b"")],
        "object_key string, content binary",
    )
    assert (
        objects.write_objects(unsafe_df, f"{tmp_path}/inner")
        .filter("error IS NOT NULL")
        .count()
        == 3
    )
    assert not list(tmp_path.iterdir())


def test_describe_objects_reports_unreadable_file(spark, tmp_path):
    (tmp_path / "there").write_bytes(b"abc")
    metadata_df = objects.describe_objects(
        create_df(spark, [("there",), ("gone",)], "object_key string"), str(tmp_path)
    )
    assert_rows_equal(
        metadata_df.selectExpr("size_bytes", "error IS NULL"),
        [(3, True), (None, False)],
    )


def test_upload_request_continues_after_write_failure(spark, tmp_path):
    files = [
        ("a", None),
        ("blocked", b"1"),
        ("../x", b"2"),
        ("a", b"old"),
        ("a", b"new"),
        ("b", None),
    ]
    write_dataset(
        tmp_path,
        "upload_log",
        [(1, NOW, "c", "connect", None), (2, NOW, "c", "upload", files)],
    )
    folder = tmp_path / "work/bucket/uploads"
    (folder / "blocked/by a folder").mkdir(parents=True)
    uploads.upload_run(spark, tmp_path, tmp_path / "work")

    statuses_df = (
        Table(spark, f"{tmp_path}/work/statuses").read().select("file_no", "status")
    )
    assert_rows_equal(
        statuses_df,
        enumerate(["open_error", "error", "error", "success", "success", "open_error"]),
    )
    result = json.loads(
        Table(spark, f"{tmp_path}/work/replies").read().first()["result_json"]
    )
    assert result == {
        "../x": "upload failed",
        "a": "uploaded",
        "b": "open error",
        "blocked": "upload failed",
    }
    assert sorted(path.name for path in folder.iterdir()) == ["a", "blocked"]
    assert (folder / "a").read_bytes() == b"new"


def test_batched_folder_upload_isolates_failures(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "KEYS_PER_BATCH", 7)
    source = tmp_path / "source"
    target = tmp_path / "work/bucket/uploads"
    files = {f"{i}.bin": bytes(i) for i in range(50)} | {
        "_large": bytes(3 << 20),
        ".dot": b"1",
    }
    (target / "blocked/by a folder").mkdir(parents=True)
    (target / ".dot").write_bytes(b"old")
    source.mkdir()
    (source / "dead").symlink_to(tmp_path / "nowhere")
    for name, data in (files | {"blocked": b""}).items():
        (source / name).write_bytes(data)

    stored = [
        (n, "success", f"uploads/{n}", len(data), hashlib.sha256(data).hexdigest())
        for n, data in files.items()
    ]
    failed = [
        ("dead", "open_error", None, None, None),
        ("blocked", "error", None, None, None),
    ]
    for _ in range(2):
        assert_rows_equal(
            uploads.upload_folder(spark, str(source), tmp_path / "work"),
            stored + failed,
        )
    assert {
        path.name: path.read_bytes() for path in target.rglob("*") if path.is_file()
    } == files
    assert len(list(source.iterdir())) == len(files) + 2


def test_object_sink_matches_sql_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert not joins.is_small(create_df(spark, [("x" * 101,)], "name string"))
    assert_matches_sql(
        uploads.object_sink(spark, awkward_dir), uploads_sql.STORED_OBJECTS, awkward_dir
    )


def test_upload_result_map_matches_sql(spark, data_dir):
    expected = {
        event_id: {entry["file_name"]: entry["outcome"] for entry in result}
        for event_id, _, status, _, result in collect_rows(
            run_sql(uploads_sql.RESPONSES, data_dir)
        )
        if status == 200
    }
    assert {
        id_: json.loads(text)
        for id_, _, text in collect_rows(uploads.upload_result_map(spark, data_dir))
    } == expected


def test_approx_upload_traffic_is_within_tolerance(spark, data_dir):
    files_by_day = defaultdict(list)
    for event in read_dataset(data_dir, "upload_log"):
        for file in event["files"] or []:
            if event["kind"] == "upload" and file and file["content"] is not None:
                files_by_day[event["logged_at"].date()].append(
                    (event["client_id"], file["file_name"], len(file["content"]))
                )
    rows = collect_rows(uploads.approx_upload_traffic(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(files_by_day)
    for day, file_count, total_bytes, client_count, name_count, p50, p99 in rows:
        clients, names, sizes = zip(*files_by_day[day])
        assert (file_count, total_bytes) == (len(sizes), sum(sizes))
        assert (client_count, name_count) == pytest.approx(
            (len(set(clients)), len(set(names) - {None})), rel=0.03
        )
        for quantile, estimate in (0.5, p50), (0.99, p99):
            ranks = [
                rank for rank, size in enumerate(sorted(sizes), 1) if size == estimate
            ]
            assert (
                min(abs(rank - quantile * file_count) for rank in ranks)
                <= 0.005 * file_count + 1
            )


def stage(spark, tmp_path):
    tables = Table(spark, f"{tmp_path}/staged"), Table(spark, f"{tmp_path}/unfit")
    delimited.stage_delimited(
        f"{tmp_path}/in", "x double, text string", "delivery", *tables
    )
    return spark.sql("SELECT * FROM delivery")


def test_delimited_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        '"a"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "\\",
        '\\"',
        "\\N",
        "null",
    ]
    texts += ["text", "#x", "é😀", "\0", "\t", "\ufeffx", "a\\", "'", "x" * 100_000]
    numbers = [
        None,
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        float("nan"),
    ]
    rows = [(number, text) for number in numbers for text in texts]
    delimited.write_delimited(
        create_df(spark, rows, "x double, text string").repartition(3), f"{tmp_path}/in"
    )
    assert sorted(map(repr, collect_rows(stage(spark, tmp_path)))) == sorted(
        map(repr, rows)
    )


def test_malformed_records_are_quarantined(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/part.csv").write_text(
        "x,text\n1.5,good\nabc,not a number\n1,too,many\n2\n"
    )
    assert_rows_equal(stage(spark, tmp_path).select("text"), [("good",)])
    assert_rows_equal(
        Table(spark, f"{tmp_path}/unfit").read(),
        [("abc,not a number",), ("1,too,many",), ("2",)],
    )
