"""Bulk create, update and delete operations for records with a numeric id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tidemill.operators.mutations import update_where
from tidemill.operators.ranking import top_per_key
from tidemill.operators.sequences import numbered


def highest_id(key: str, *dfs: DataFrame) -> int:
    """Return the maximum id across the DataFrames, or 0 if they contain no ids."""
    max_ids = (df.agg(F.max(key)).first()[0] for df in dfs)
    return max((value for value in max_ids if value is not None), default=0)


def with_new_ids(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    max_id: int,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive ids ordered by ``order_by``, starting after ``max_id``, the highest id ever used."""
    ranked = numbered(df, order_by, "_place_no", spread_like=spread_like)
    return ranked.withColumn(key, col("_place_no") + max_id).drop("_place_no")


def update_by_key(
    records: DataFrame,
    updates: DataFrame,
    key: str,
    update_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Set each record's ``update_cols`` from its latest update.

    Returns one row for each id on either side, with its ``request_count`` and an ``outcome``:
    'updated', 'untouched', or 'not_found' with null values.
    """
    latest_updates = updates.groupBy(key).agg(
        max_by(struct(*update_cols), struct(*order_by)).alias("_update"),
        count("*").alias("request_count"),
    )
    outcome = (
        when(isnull("_stored"), "not_found")
        .when(isnull("_update"), "untouched")
        .otherwise("updated")
    )
    joined = (
        records.withColumn("_stored", lit(True))
        .join(latest_updates, key, "full")
        .withColumn("outcome", outcome)
    )
    updated = update_where(
        joined,
        col("outcome") == "updated",
        {name: col("_update")[name] for name in update_cols},
    )
    return updated.select(
        *records.columns,
        "outcome",
        coalesce("request_count", lit(0)).alias("request_count"),
    )


def delete_by_key(records: DataFrame, deletes: DataFrame, key: str) -> DataFrame:
    """Return the records that have no matching delete request."""
    return records.join(deletes.select(key).distinct(), key, "left_anti")


def get_delete_results(
    records: DataFrame, deletes: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a ``deleted`` flag to each distinct request, true only for the first delete of an existing id."""
    applied = top_per_key(deletes, [key], order_by, 1, "_turn").join(
        records, key, "left_semi"
    )
    return deletes.join(
        applied.select(*order_by, lit(True).alias("deleted")), list(order_by), "left"
    ).fillna(False, ["deleted"])
