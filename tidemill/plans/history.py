"""Time travel, branching and maintenance jobs for the row-level measurement history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tidemill.operators import history
from tidemill.plans.specimens import WORK_BRANCH, needs_correction
from tidemill.sources import datasets
from tidemill.sources.commit_log import Step
from tidemill.sources.table import Table
from tidemill.workspace import spooled, resolve_work_folder

VALUES = ["sepal_length", "sepal_width", "petal_length", "petal_width", "species"]


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version with its parent, its insert, update and delete counts, and the resulting row count."""
    return history.summarize_versions(_read_changes(spark, data_dir))


def read_as_of(spark: SparkSession, data_dir: str, version: int = 20) -> DataFrame:
    """Return a snapshot of main as of ``version``.

    Each row takes all its values from its latest change up to that version. Rows whose latest change is
    a delete are excluded.
    """
    return history.snapshot(_read_changes(spark, data_dir), version=version).select(
        "row_id", "version_no", *VALUES
    )


def filtered_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that need correction in the first and latest snapshots of main.

    The filter applies to each row's state in the snapshot, so superseded versions of a row never
    match.
    """
    changes = _read_changes(spark, data_dir)
    first = history.snapshot(
        changes, version=history.first_version(changes), where=needs_correction()
    )
    latest = history.snapshot(changes, where=needs_correction())
    snapshots = first.withColumn("snapshot", lit("first")).union(
        latest.withColumn("snapshot", lit("latest"))
    )
    return snapshots.select("snapshot", "row_id", *VALUES)


def branch_read(
    spark: SparkSession, data_dir: str, branch: str = WORK_BRANCH
) -> DataFrame:
    """Return the snapshot at the head of a branch, excluding changes made on main after the fork."""
    return history.snapshot(_read_changes(spark, data_dir), branch).select(
        "row_id", "branch_name", *VALUES
    )


def branch_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count and distinct species count at the head of each branch."""
    counts = history.branch_counts(_read_changes(spark, data_dir), "species")
    return counts.withColumnRenamed("distinct_count", "species_count")


def branch_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's merge conflicts: rows changed differently on the branch and main since the fork.

    Only net changes are compared, so reverted changes and identical changes on both sides do not conflict.
    """
    return history.find_conflicts(
        history.pending_changes(_read_changes(spark, data_dir))
    )


def branch_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    branch: str = WORK_BRANCH,
) -> DataFrame:
    """Merge a branch into main if there are no conflicts, and return main with the changed rows flagged.

    The branch's net changes are committed as one new version. On conflict, main is left unchanged and the
    conflicting rows are written to ``merge_conflicts``.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    table = _stored_history(spark, data_dir, work_dir)
    last_source_version = _last_version(_read_changes(spark, data_dir))
    merge_into_main(table, branch, Table(spark, f"{work_dir}/merge_conflicts"))
    is_changed = (col("version_no") > last_source_version).alias("changed_by_merge")
    return history.snapshot(table.read()).select("row_id", *VALUES, is_changed)


def merge_into_main(table: Table, branch: str, conflicts_table: Table) -> bool:
    """Commit a branch's net changes to a history table as one new version of main.

    On conflict, skips the commit, saves the conflicting rows to ``conflicts_table`` and returns False.
    The commit is also skipped if the branch has no pending changes, e.g. because it was just merged.
    """
    changes = table.read()
    pending = spooled(
        history.pending_changes(
            changes.filter(col("branch_name").isin(history.MAIN, branch))
        )
    )
    change_count, conflict_count = pending.agg(count("*"), count("conflict")).first()
    if conflict_count or conflicts_table.exists():
        conflicts_table.save(history.find_conflicts(pending))
    if change_count and not conflict_count:
        table.append(history.build_commit(pending, _last_version(changes) + 1))
    return not conflict_count


def version_diff(spark: SparkSession, data_dir: str, version: int = 20) -> DataFrame:
    """Return the net row changes on main since ``version``.

    Applying them brings a snapshot taken at that version up to date. Rows whose changes were reverted
    are excluded.
    """
    return history.diff(_read_changes(spark, data_dir), version).selectExpr(
        "row_id",
        "change_type",
        "changed_columns",
        "old.species AS old_species",
        "new.species AS new_species",
    )


def version_rollback(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, version: int = 20
) -> DataFrame:
    """Roll main back to ``version`` and return it with the restored rows flagged.

    The rollback is one new commit containing only the rows that differ, so history is preserved. It is
    idempotent: a rerun detects the existing commit and skips the write.
    """
    table = _stored_history(spark, data_dir, resolve_work_folder(spark, work_dir))
    step = Step(f"rollback to {version}")
    if not table.has_applied(step):
        net_changes = history.diff(table.read(), version)
        next_version = _last_version(table.read()) + 1
        table.append(
            history.build_commit(net_changes, next_version, before="new", after="old"),
            step._replace(number=next_version),
        )
    rollback_version = table.head().progress[step.writer]
    is_restored = (col("version_no") == rollback_version).alias("restored")
    return history.snapshot(table.read()).select("row_id", *VALUES, is_restored)


def history_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, up_to: int = 10
) -> DataFrame:
    """Compact the oldest versions of the history table into one, in a single commit.

    Subsequent reads scan fewer changes. Compaction stops before the first fork, so snapshots of all
    branches and later versions are unaffected.
    """
    table = _stored_history(spark, data_dir, resolve_work_folder(spark, work_dir))
    table.rewrite(
        "compact history", lambda changes: history.compact_history(changes, up_to)
    )
    return table.read().drop("committed_at")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read(spark, data_dir, "specimen_changes")


def _last_version(changes: DataFrame) -> int:
    return changes.agg(F.max("version_no")).first()[0] or 0


def _stored_history(spark: SparkSession, data_dir: str, work_dir: str) -> Table:
    table = Table(spark, f"{work_dir}/specimen_history")
    if not table.exists():
        table.adopt(
            datasets.dataset_path(data_dir, "specimen_changes"),
            datasets.SCHEMAS["specimen_changes"],
        )
    return table
