"""Tests for branch merges and compaction of row-level change history."""

from datetime import datetime, timezone

from tests.support.tables import (
    assert_rows_equal,
    create_df,
    collect_rows,
    write_dataset,
)
from tidemill.operators.history import snapshot
from tidemill.plans import history
from tidemill.sources import datasets
from tidemill.sources.table import Table

NOW = datetime(2025, 3, 1, tzinfo=timezone.utc)
INITIAL_INSERTS = [(row_id, 1, "main", "insert", "base") for row_id in range(1, 6)]


def make_change_rows(rows):
    return [
        (row_id, version, branch, NOW, op, *[None] * 4, species)
        for row_id, version, branch, op, species in rows
    ]


def test_merge_commits_net_changes_once(spark, tmp_path):
    branch_changes = [
        (1, 2, "etl_dev", "update", "theirs"),
        (2, 2, "etl_dev", "delete", None),
    ]
    branch_changes += [
        (3, 2, "etl_dev", "update", "taken back"),
        (3, 3, "etl_dev", "update", "base"),
    ]
    branch_changes += [
        (4, 3, "etl_dev", "update", "agreed"),
        (6, 3, "etl_dev", "insert", "new"),
    ]
    main_changes = [
        (3, 4, "main", "update", "ours"),
        (4, 4, "main", "update", "agreed"),
    ]
    write_dataset(
        tmp_path,
        "specimen_changes",
        make_change_rows(INITIAL_INSERTS + branch_changes + main_changes),
    )

    for _ in range(2):
        assert_rows_equal(
            history.branch_merge(spark, tmp_path, tmp_path / "work").select(
                "row_id", "species", "changed_by_merge"
            ),
            [
                (1, "theirs", True),
                (3, "ours", False),
                (4, "agreed", False),
                (5, "base", False),
                (6, "new", True),
            ],
        )
    history_df = Table(spark, f"{tmp_path}/work/specimen_history").read()
    merge_changes_df = history_df.filter("version_no > 4").select(
        "row_id", "version_no", "op"
    )
    assert_rows_equal(
        merge_changes_df, [(1, 5, "update"), (2, 5, "delete"), (6, 5, "insert")]
    )
    assert (
        snapshot(history_df, version=4).count()
        == snapshot(history_df, "etl_dev").count()
        == 5
    )


def test_single_conflict_aborts_merge(spark, tmp_path):
    rows = [
        (1, 2, "side", "update", "theirs"),
        (2, 2, "side", "update", "theirs"),
        (1, 3, "main", "delete", None),
    ]
    table = Table(spark, f"{tmp_path}/history")
    conflicts = Table(spark, f"{tmp_path}/conflicts")
    table.save(
        create_df(spark, make_change_rows(INITIAL_INSERTS + rows), "specimen_changes")
    )
    assert not history.merge_into_main(table, "side", conflicts)
    assert table.head().number == 1
    assert_rows_equal(conflicts.read(), [("side", 1, "deleted_on_main", 3, 2)])


def test_unchanged_branch_snapshot_falls_back_to_main(spark):
    assert (
        snapshot(
            create_df(spark, make_change_rows(INITIAL_INSERTS), "specimen_changes"),
            "unused",
        ).count()
        == 5
    )


def test_compaction_is_idempotent_and_preserves_later_snapshots(
    spark, awkward_dir, tmp_path
):
    first_run_rows = collect_rows(
        history.history_compaction(spark, awkward_dir, tmp_path)
    )
    rerun_df = history.history_compaction(spark, awkward_dir, tmp_path)
    assert_rows_equal(rerun_df, first_run_rows)
    for branch, version in (
        ("main", 10),
        ("main", None),
        ("etl_dev", 20),
        ("late", None),
    ):
        original_df = snapshot(
            datasets.read(spark, awkward_dir, "specimen_changes"), branch, version
        )
        cols = "row_id", *history.VALUES
        assert_rows_equal(
            snapshot(rerun_df, branch, version).select(*cols),
            collect_rows(original_df.select(*cols)),
        )
