"""Time travel and branches over a row-level history.

A history has one row per change: ``row_id``, ``version_no``, ``branch_name``, ``committed_at``,
``op`` ('insert', 'update' or 'delete'), and then the whole row after the change. Versions are
counted across branches, and a branch forks from main just before its own lowest version. Changes
may be repeated.

Windows here run over distinct changes of one row, or over one summary row per version, so their
size is bounded by the number of versions and not by the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    expr,
    first,
    isnull,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from tidemill.operators.joins import distinct_semi_join, is_small, lookup_join
from tidemill.operators.ranking import latest_matching, latest_per_key
from tidemill.workspace import spooled

MAIN = "main"
METADATA_COLUMNS = ("row_id", "version_no", "branch_name", "committed_at", "op")


def value_columns(changes: DataFrame) -> list[str]:
    return [name for name in changes.columns if name not in METADATA_COLUMNS]


def snapshot(
    changes: DataFrame,
    branch: str = MAIN,
    version: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """The rows of a branch at a version, or at its head: each row's latest visible change, unless a delete.

    Filter with ``where``. Filtering the history would bring back rows in a state that they have since left.
    """
    visible = col("branch_name") == branch
    if branch != MAIN:
        fork = first_version(changes, branch)
        visible |= (
            _on_main() if fork is None else _on_main() & (col("version_no") < fork)
        )
    if version is not None:
        visible &= col("version_no") <= version
    if where is not None:
        return latest_matching(
            changes.filter(visible), ["row_id"], ["version_no"], where & _is_live()
        )
    return latest_per_key(changes.filter(visible), ["row_id"], ["version_no"]).filter(
        _is_live()
    )


def first_version(changes: DataFrame, branch: str = MAIN) -> int | None:
    return (
        changes.filter(col("branch_name") == branch).agg(F.min("version_no")).first()[0]
    )


def summarize_versions(changes: DataFrame) -> DataFrame:
    """One row per version: its parent, what it changed and how many rows the table then had."""
    steps = _transitions(changes.select(*METADATA_COLUMNS), lit(1))
    commits = steps.groupBy("version_no", "branch_name", "_moment").agg(
        F.max("committed_at").alias("committed_at"),
        count_if(col("op") == "insert").alias("inserted"),
        count_if(col("op") == "update").alias("updated"),
        count_if(col("op") == "delete").alias("deleted"),
        (count("_after") - count("_before")).alias("_growth"),
    )
    return commits.select(
        "version_no",
        "branch_name",
        "committed_at",
        _previous_value(col("version_no"), []).alias("parent_version"),
        "inserted",
        "updated",
        "deleted",
        _cumulative_sum(col("_growth"), []).alias("live_rows"),
    )


def branch_counts(changes: DataFrame, column: str) -> DataFrame:
    """``row_count`` and the ``distinct_count`` of a column at the head of every branch.

    Each change moves one row from one value to another. Summing these moves serves all branches in
    one pass, where reading each head would read main once per branch.
    """
    steps = _transitions(
        changes.select("row_id", "version_no", "branch_name", "op", column),
        struct(column),
    )
    moves = steps.selectExpr(
        "branch_name",
        "version_no",
        "_moment",
        "stack(2, _after, 1, _before, -1) AS (_row, _n)",
    )
    commit = ["branch_name", "version_no", "_moment"]
    per_value = moves.groupBy(*commit, col("_row")[column].alias("_value")).agg(
        F.sum(when(col("_row").isNotNull(), col("_n")).otherwise(0)).alias("_rows")
    )
    per_value = per_value.withColumn("_held", _cumulative_sum(col("_rows"), ["_value"]))
    appeared = expr("if(_value IS NULL, 0, int(_held > 0) - int(_held - _rows > 0))")
    per_commit = per_value.groupBy(*commit).agg(
        F.sum("_rows").alias("_rows"), F.sum(appeared).alias("_values")
    )
    sizes = per_commit.select(
        "branch_name",
        "version_no",
        _cumulative_sum(col("_rows"), []).alias("row_count"),
        _cumulative_sum(col("_values"), []).alias("distinct_count"),
    )
    return latest_per_key(sizes, ["branch_name"], ["version_no"]).drop("version_no")


def diff(changes: DataFrame, old_version: int) -> DataFrame:
    """The rows of main that differ between ``old_version`` and the head, with both states as structs."""
    state = _state(changes)
    version = col("version_no")
    then = max_by(state, when(version <= old_version, version))
    now = max_by(state, version)
    states = (
        changes.filter(_on_main())
        .groupBy("row_id")
        .agg(then.alias("old"), now.alias("new"))
    )
    old, new = col("old"), col("new")
    differing = [
        when(~old[name].eqNullSafe(new[name]), name)
        for name in sorted(value_columns(changes))
    ]
    return states.filter(~old.eqNullSafe(new)).withColumns(
        {
            "change_type": when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .otherwise("updated"),
            "changed_columns": when(
                old.isNotNull() & new.isNotNull(), concat_ws(",", *differing)
            ),
        }
    )


def pending_changes(changes: DataFrame) -> DataFrame:
    """For every branch, the rows whose net change since the fork main does not have yet.

    ``base``, ``ours`` and ``theirs`` are the row at the fork, on main and on the branch, and null
    where it is absent. ``conflict`` is set where main changed the row too.
    """
    state = _state(changes)
    version = col("version_no")
    # Stored, so that branches with few changes are seen to be small and pick their rows out of main where it lies.
    first_and_last = F.min(version).alias("version_no"), F.max(version).alias(
        "branch_version"
    )
    per_row = changes.filter(~_on_main()).groupBy("branch_name", "row_id")
    theirs = spooled(
        per_row.agg(max_by(state, version).alias("theirs"), *first_and_last)
    )
    on_main = changes.filter(_on_main()).select(
        "row_id", version, state.alias("_state")
    )
    sides = (
        lookup_join(theirs.drop("version_no"), _fork_versions(theirs), ["branch_name"])
        .join(
            distinct_semi_join(on_main, theirs, ["row_id"], is_small(theirs)),
            "row_id",
            "left",
        )
        .groupBy("row_id", "branch_name", "branch_version")
        .agg(
            first("theirs").alias("theirs"),
            max_by("_state", when(version < col("_fork"), version)).alias("base"),
            max_by("_state", version).alias("ours"),
            F.max(version).alias("main_version"),
        )
    )
    conflict = expr("""CASE WHEN ours <=> base THEN NULL
                WHEN ours IS NULL THEN 'deleted_on_main'
                WHEN theirs IS NULL THEN 'deleted_on_branch'
                ELSE 'both_changed' END""")
    return sides.filter("NOT (theirs <=> base OR theirs <=> ours)").withColumn(
        "conflict", conflict
    )


def find_conflicts(pending: DataFrame) -> DataFrame:
    """The pending changes that stop a merge."""
    return pending.filter("conflict IS NOT NULL").select(
        "branch_name", "row_id", "conflict", "main_version", "branch_version"
    )


def build_commit(
    rows: DataFrame, version: int, before: str = "ours", after: str = "theirs"
) -> DataFrame:
    """The history rows of a new version of main, which takes each row from one state to another."""
    return rows.select(
        "row_id",
        lit(version).alias("version_no"),
        lit(MAIN).alias("branch_name"),
        current_timestamp().alias("committed_at"),
        when(isnull(after), "delete")
        .when(isnull(before), "insert")
        .otherwise("update")
        .alias("op"),
        f"{after}.*",
    )


def compact_history(changes: DataFrame, up_to: int) -> DataFrame:
    """The history with main's versions up to ``up_to`` folded into one, stopping short of any fork."""
    first_fork = changes.filter(~_on_main()).agg(F.min("version_no")).first()[0]
    cut = up_to if first_fork is None else min(up_to, first_fork - 1)
    folded = snapshot(changes, MAIN, cut).withColumns(
        {"version_no": lit(cut), "op": lit("insert")}
    )
    return folded.unionByName(changes.filter(col("version_no") > cut).distinct())


def _on_main() -> Column:
    return col("branch_name") == MAIN


def _is_live() -> Column:
    return col("op") != "delete"


def _state(changes: DataFrame) -> Column:
    return when(_is_live(), struct(*value_columns(changes)))


def _fork_versions(changes: DataFrame) -> DataFrame:
    return (
        changes.filter(~_on_main())
        .groupBy("branch_name")
        .agg(F.min("version_no").alias("_fork"))
    )


def _transitions(changes: DataFrame, value: Column) -> DataFrame:
    """Each change once, with ``value`` as it was ``_before`` and is ``_after``; null for an absent row.

    ``_moment`` places a change on main's time line. All changes of a branch sit just before its fork.
    """
    # Once stored the forks are seen to be few, and the history is not shuffled to meet them.
    placed = lookup_join(
        changes.distinct(), spooled(_fork_versions(changes)), ["branch_name"]
    ).withColumns(
        {
            "_moment": coalesce(col("_fork") - 0.5, "version_no"),
            "_after": when(_is_live(), value),
        }
    )
    return placed.withColumn(
        "_before", _previous_value(struct("_after"), ["row_id"])["_after"]
    )


def _previous_value(value: Column, keys: Sequence[str]) -> Column:
    """A non-null value at the previous version of the row's branch, or else of main before the fork."""
    # On main's time line the versions of a branch follow each other directly, so one sort serves both cases.
    line = Window.partitionBy(*keys).orderBy("_moment", "branch_name", "version_no")
    on_main = last(when(_on_main(), value), ignorenulls=True).over(
        line.rowsBetween(Window.unboundedPreceding, -1)
    )
    return when(
        lag("branch_name").over(line) == col("branch_name"), lag(value).over(line)
    ).otherwise(on_main)


def _cumulative_sum(delta: Column, keys: Sequence[str]) -> Column:
    """The sum of ``delta`` over all versions that the row's version sees."""
    on_main = when(_on_main(), delta).otherwise(0)
    own = Window.partitionBy(*keys, "branch_name").orderBy("version_no")
    return F.sum(on_main).over(Window.partitionBy(*keys).orderBy("_moment")) + F.sum(
        delta - on_main
    ).over(own)
