"""Running values along the rows of each key, however many rows one key holds.

A window sends all rows of a key to one task. Here a bounded sample of the rows cuts long keys into
slices of about equal length. The window runs within each slice, and what earlier slices hand on
comes from a summary with one row per slice. Every step is deterministic, so a retried task agrees
with the attempt that was lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from tidemill.operators.landmarks import landmark_limit, sample_landmarks


def with_running_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add columns that look back along each key's rows in ``order``, which must be unique and not null.

    ``previous`` maps a new column to an expression whose latest non-null value *before* the row it
    takes. ``totals`` maps one to an expression that is summed *up to and including* the row.
    Without ``keys`` the whole table is one sequence.

    ``spread_like`` is a cheaper table to sample in place of ``rows``, such as the raw log they come
    from. It affects only how evenly the work is split.
    """
    previous, totals = previous or {}, totals or {}
    cut = with_slice(rows, keys, order, rows if spread_like is None else spread_like)

    def last_before(window, value):
        return last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def sum_through(window, value, end):
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, end)),
            lit(0),
        )

    slices = Window.partitionBy(*keys).orderBy("_slice")
    handed_on = (
        cut.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(
            *[
                max_by(v, when(v.isNotNull(), struct(*order))).alias(name)
                for name, v in previous.items()
            ],
            *[F.sum(value).alias(name) for name, value in totals.items()],
        )
        .select(
            *keys,
            "_slice",
            *[last_before(slices, name).alias(f"_earlier_{name}") for name in previous],
            *[
                sum_through(slices, name, -1).alias(f"_earlier_{name}")
                for name in totals
            ],
        )
    )
    within = Window.partitionBy(*keys, "_slice").orderBy(*order)
    # Only keys with a landmark have several slices, so the summary has at most two rows per landmark.
    return _null_safe_left_join(cut, handed_on, [*keys, "_slice"]).select(
        *rows.columns,
        *[
            coalesce(last_before(within, value), f"_earlier_{name}").alias(name)
            for name, value in previous.items()
        ],
        *[
            (
                sum_through(within, value, 0) + coalesce(f"_earlier_{name}", lit(0))
            ).alias(name)
            for name, value in totals.items()
        ],
    )


def numbered(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    keys: Sequence[str] = (),
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of the table, or of each key, from 1 without gaps."""
    return with_running_columns(
        rows, keys, order, totals={name: lit(1)}, spread_like=spread_like
    )


def with_slice(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], sample_from: DataFrame
) -> DataFrame:
    """Add ``_slice``: how many landmarks of the row's key lie at or before it."""
    marks = sample_landmarks(sample_from.select(*keys, *order))
    cuts = sort_array(collect_list(struct(*order))).alias("_cuts")
    if keys:
        rows = _null_safe_left_join(rows, marks.groupBy(*keys).agg(cuts), keys)
    else:
        rows = rows.withColumn("_cuts", marks.select(cuts).scalar())
    rows = rows.withColumns(
        {
            "_place": struct(*order),
            "_slice": lit(0),
            "_is_cut": col("_cuts").isNotNull(),
        }
    )
    # A binary search, unrolled so that it stays in generated code.
    for bit in reversed(range(landmark_limit(rows.sparkSession).bit_length())):
        step = 1 << bit
        rows = rows.withColumn(
            "_slice",
            expr(f"_slice + if(get(_cuts, _slice + {step - 1}) <= _place, {step}, 0)"),
        )
    return rows.drop("_cuts", "_place")


def _null_safe_left_join(
    rows: DataFrame, bounded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a table of bounded size. As fields of a struct, null keys match each other."""
    key = struct(*keys).alias("_key")
    return (
        rows.select("*", key)
        .join(broadcast(bounded.select("*", key).drop(*keys)), "_key", "left")
        .drop("_key")
    )
