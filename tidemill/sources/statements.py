"""Row-level DML on a table. Each statement is one commit that rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tidemill.operators import mutations
from tidemill.operators.joins import is_small, split_by_bloom_filter
from tidemill.operators.mutations import MergeRules
from tidemill.sources.commit_log import Step
from tidemill.sources.table import Table
from tidemill.workspace import spooled


def update(table: Table, condition: Column, assignments: Mapping[str, Column]) -> int:
    def apply_update(df: DataFrame) -> DataFrame:
        return mutations.update_where(df, condition, assignments)

    return table.rewrite(
        "update", apply_update, touching=table.read().filter(condition), regroup=False
    )


def delete(table: Table, condition: Column) -> int:
    def apply_delete(df: DataFrame) -> DataFrame:
        return mutations.delete_where(df, condition)

    return table.rewrite(
        "delete", apply_delete, touching=table.read().filter(condition), regroup=False
    )


def merge(
    table: Table, updates: DataFrame, rules: MergeRules, superseded_table: Table | None
) -> int:
    """Merge ``updates`` using the actions assigned by :func:`tidemill.operators.mutations.classify_updates`.

    Updates superseded by a newer one for the same rows are saved to ``superseded_table``. If it is
    None, the merge is strict: such updates raise ``ValueError`` and nothing is committed. If the target
    has an ``outcome`` column, it records the merge outcome of each rewritten row.
    """
    broadcast = is_small(updates)
    classified = spooled(
        mutations.classify_updates(table.read(), updates, rules, broadcast)
    )
    superseded_updates = classified.filter("action = 'superseded'").drop("action")
    if superseded_table is not None:
        superseded_table.save(superseded_updates)
    elif not superseded_updates.isEmpty():
        raise ValueError("Several updates match the same rows of the table")

    def apply_merge(df: DataFrame) -> DataFrame:
        return mutations.merge(df.drop("outcome"), classified, rules, broadcast).select(
            *df.columns
        )

    return table.rewrite(
        "merge",
        apply_merge,
        touching=merge_scope(table, classified, rules),
        regroup=not broadcast,
    )


def merge_scope(
    table: Table, updates: DataFrame, rules: MergeRules
) -> DataFrame | None:
    """Return ``updates`` for partition pruning if the merge key includes the partition column, otherwise None."""
    return updates if table.head().partition_column in rules.on else None


def insert_missing(table: Table, df: DataFrame, step: Step | None = None) -> int:
    """Append the distinct rows of ``df`` that are not already in the table. Skip the write if there are none."""
    if table.is_empty() or table.has_applied(step):
        return table.append(df.distinct(), step)
    df = df.to(table.read().schema)
    row_struct = struct(*table.read().columns)
    missing = spooled(
        df.distinct().subtract(
            split_by_bloom_filter(table.read(), row_struct, df, row_struct)[0]
        )
    )
    return table.head().number if missing.isEmpty() else table.append(missing, step)


def filter_new_rows(
    df: DataFrame, table: Table, id_column: str, among: Column | None = None
) -> DataFrame:
    """Deduplicate ``df`` by id and anti-join it against the table's rows, optionally filtered by ``among``.

    Only stored ids within the min/max range of the incoming ids are read. When ids increase with
    arrival order, Parquet statistics let the scan skip nearly all of the table.
    """
    deduplicated = df.dropDuplicates([id_column])
    if table.is_empty():
        return deduplicated
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    stored = table.read() if among is None else table.read().filter(among)
    return deduplicated.join(
        stored.select(id_column).filter(col(id_column).between(min_id, max_id)),
        id_column,
        "left_anti",
    )
