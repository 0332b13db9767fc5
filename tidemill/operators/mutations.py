"""UPDATE, DELETE and MERGE as DataFrame transformations.

Set ``broadcast_updates`` on a merge if the updates pass ``joins.is_small``. This avoids shuffling the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from tidemill.operators.joins import distinct_semi_join, lookup_join, salted_lookup_join
from tidemill.operators.ranking import latest_per_key

# Metadata columns for tables that accept out-of-order updates: the sequence number of the last
# update applied to the row, and whether the row was inserted by an update.
APPLIED = "applied_update"
ADDED = "added_by_update"


@dataclass(frozen=True)
class MergeRules:
    """Merge settings: the join keys (``on``), columns to update (``assign``) and ``sequence`` column (highest wins)."""

    on: Sequence[str]
    assign: Sequence[str]
    sequence: str


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, as a SQL WHERE clause does."""
    return coalesce(condition, lit(False))


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All assignments are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, expr).otherwise(col(name))
            for name, expr in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return rows where the condition is false or null, using a filter that supports predicate pushdown."""
    return df.filter(~condition | condition.isNull())


def classify_updates(
    target: DataFrame,
    updates: DataFrame,
    rules: MergeRules,
    broadcast_updates: bool = False,
) -> DataFrame:
    """Deduplicate updates and label each with its merge ``action``. The key need not be unique on either side.

    Unmatched updates, including those with a null key, are labelled 'insert'. Among updates that match
    the same rows, the latest is labelled 'update' and the rest 'superseded'.
    """
    max_sequences = updates.groupBy(*rules.on).agg(
        F.max(rules.sequence).alias("_newest")
    )
    matched = max_sequences.join(
        distinct_semi_join(
            target.select(*rules.on), updates, rules.on, broadcast_updates
        ),
        list(rules.on),
    )
    action = when(isnull("_newest"), "insert").when(
        col("_newest") == col(rules.sequence), "update"
    )
    classified = lookup_join(updates.distinct(), matched, rules.on)
    return classified.select(
        *updates.columns, action.otherwise("superseded").alias("action")
    )


def merge(
    target: DataFrame,
    classified: DataFrame,
    rules: MergeRules,
    broadcast_updates: bool = False,
) -> DataFrame:
    """Upsert the output of :func:`classify_updates`. Updates set only the assigned columns; inserts add full rows.

    Adds an ``outcome`` column with the value 'updated', 'kept' or 'inserted'.
    """
    updates = classified.filter("action = 'update'").select(
        *rules.on, struct(*rules.assign).alias("_update")
    )
    is_matched = col("_update").isNotNull()
    assignments = {name: col("_update")[name] for name in rules.assign}
    updated = update_where(
        salted_lookup_join(target, updates, rules.on, broadcast_updates),
        is_matched,
        assignments,
    )
    outcome = when(is_matched, "updated").otherwise("kept").alias("outcome")
    inserted = classified.filter("action = 'insert'").select(
        *target.columns, lit("inserted")
    )
    return updated.select(*target.columns, outcome).union(inserted)


def check_merge_source(
    target: DataFrame, updates: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return each distinct update's verdict, with counts of matching target rows and other updates sharing its key."""
    keys = rules.on
    updates = updates.select(rules.sequence, *keys).distinct()
    # Count the keys of both tables in a single pass, before joining any rows.
    tagged_keys = target.select(*keys, lit(True).alias("_stored")).union(
        updates.select(*keys, lit(False))
    )
    counts = tagged_keys.groupBy(*keys).agg(
        count_if("_stored").alias("target_rows"),
        (count_if(~col("_stored")) - 1).alias("rival_updates"),
    )
    verdict = (
        when(any_null(keys), "null_key")
        .when(col("target_rows") == 0, "insert")
        .when(col("rival_updates") > 0, "ambiguous")
        .otherwise("update")
    )
    return (
        lookup_join(updates, counts.filter("rival_updates >= 0"), keys)
        .fillna(0, ["target_rows", "rival_updates"])
        .select(
            rules.sequence, "target_rows", "rival_updates", verdict.alias("verdict")
        )
    )


def with_merge_metadata(df: DataFrame) -> DataFrame:
    """Add the metadata columns required by :func:`merge_in_any_order` to a table's initial rows."""
    return df.withColumns({APPLIED: lit(None).cast("bigint"), ADDED: lit(False)})


def get_latest_updates(updates: DataFrame, rules: MergeRules) -> DataFrame:
    """Return the latest update per key. Updates with a null key column never conflict and are only deduplicated."""
    tagged = updates.withColumn("_alone", when(any_null(rules.on), col(rules.sequence)))
    return latest_per_key(tagged, [*rules.on, "_alone"], [rules.sequence]).drop(
        "_alone"
    )


def merge_in_any_order(
    target: DataFrame,
    latest_updates: DataFrame,
    rules: MergeRules,
    broadcast_updates: bool = False,
) -> DataFrame:
    """Upsert a batch from :func:`get_latest_updates`. Late or duplicate delivery does not affect the final state.

    The latest update seen so far for each key takes precedence. Initial rows receive only its assigned
    columns, while rows inserted by an update are fully replaced. An update with a null key is inserted exactly once.
    """
    keys = list(rules.on)
    value_cols = [
        name for name in target.columns if name not in (*keys, APPLIED, ADDED)
    ]
    updates = latest_updates.withColumns(
        {APPLIED: col(rules.sequence), ADDED: lit(True)}
    ).select(*target.columns)
    keyed_updates = updates.filter(~any_null(keys))
    null_key_updates = updates.filter(any_null(keys))

    update = col("_update")
    is_newer = update.isNotNull() & ~is_true(col(APPLIED) >= update[APPLIED])
    assignments = {
        name: when(col(ADDED), update[name]).otherwise(col(name)) for name in value_cols
    }
    assignments |= {name: update[name] for name in (*rules.assign, APPLIED)}
    joined = salted_lookup_join(
        target,
        keyed_updates.select(*keys, struct(*value_cols, APPLIED).alias("_update")),
        keys,
        broadcast_updates,
    )
    updated = update_where(joined, is_newer, assignments).select(*target.columns)

    existing_keys = distinct_semi_join(
        target.select(*keys), keyed_updates, keys, broadcast_updates
    )
    applied_sequences = target.filter(any_null(keys) & col(ADDED)).select(APPLIED)
    inserted = keyed_updates.join(existing_keys, keys, "left_anti").unionByName(
        null_key_updates.join(applied_sequences, APPLIED, "left_anti")
    )
    return updated.unionByName(inserted)
