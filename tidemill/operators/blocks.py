"""Bringing two tables of vectors together block by block, for work that is a matrix product.

A join would make a row of every pair. Here a task gets a bounded block of each side as an Arrow
table, and emits only what it finds worth keeping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidemill.workspace import spooled, get_task_count

# A row belongs to one GROUP, and meets the entries of the table that list it among their GROUPS.
GROUP, GROUPS = "group", "groups"

MAX_BROADCAST_ENTRIES = 10_000
MAX_GROUPS_PER_ENTRY = 1024
BLOCK_ROWS = 20_000
# A filter on at most this many groups is handed to the scan.
MAX_FILTER_GROUPS = 4096

# Takes a block of entries and a block of rows of the same group. Either may be empty.
BlockFunction = Callable[[pa.Table, pa.Table], pa.Table]


class BlockJoin:
    """A table of entries, ready to meet any number of rows.

    If the entries are few they are broadcast, and the rows are then scanned where they lie.
    Otherwise both sides are shuffled, and large groups are cut into blocks that meet in separate
    tasks. With ``whole_groups`` only the rows are cut, for tables with few entries in any group.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_broadcast: int = MAX_BROADCAST_ENTRIES,
        block_rows: int = BLOCK_ROWS,
        whole_groups: bool = False,
    ):
        self.entries = entries
        self._block_rows = block_rows
        self._whole_groups = whole_groups
        self._shared, self._groups = None, None
        if (few := _collect_if_small(entries, max_broadcast)) is not None:
            entry_no = np.asarray(pc.list_parent_indices(few[GROUPS]))
            members = {
                group: entry_no[at]
                for group, at in _indices_by_group(pc.list_flatten(few[GROUPS]))
            }
            self._shared = entries.sparkSession.sparkContext.broadcast(
                (few.drop_columns(GROUPS), members)
            )
            self._groups = list(members)

    @property
    def is_broadcast(self) -> bool:
        return self._shared is not None

    def narrowed(self, rows: DataFrame) -> DataFrame:
        """``rows`` less some that no entry asks for, so that Parquet can skip them."""
        if self._groups is None or len(self._groups) > MAX_FILTER_GROUPS:
            return rows
        if self._groups and all(isinstance(group, int) for group in self._groups):
            # As text, a long list reaches the JVM in one call and not in several for each value.
            return rows.filter(f"`{GROUP}` IN ({', '.join(map(str, self._groups))})")
        return rows.filter(col(GROUP).isin(self._groups))

    def apply(
        self, rows: DataFrame, function: BlockFunction, schema: StructType
    ) -> DataFrame:
        """The results of ``function`` for blocks in which each row meets each entry of its group exactly once."""
        if self.is_broadcast:
            return self._scan(rows, function, schema)
        return self._shuffle(rows, function, schema)

    def _scan(
        self, rows: DataFrame, function: BlockFunction, schema: StructType
    ) -> DataFrame:
        shared = self._shared

        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries, members = shared.value
            for batch in map(pa.table, batches):
                strays = []
                for group, places in _indices_by_group(batch[GROUP]):
                    if group in members:
                        yield from function(
                            entries.take(members[group]), batch.take(places)
                        ).to_batches()
                    else:
                        strays.append(places)
                if strays:
                    yield from function(
                        entries[:0], batch.take(np.concatenate(strays))
                    ).to_batches()

        return rows.mapInArrow(meet, schema)

    def _shuffle(
        self, rows: DataFrame, function: BlockFunction, schema: StructType
    ) -> DataFrame:
        entries = self.entries.withColumn(GROUP, explode(GROUPS)).drop(GROUPS)
        grid = self._large_groups(entries, rows)
        tile = [GROUP, "_entry_block", "_row_block"]

        def dealt(side: DataFrame, own: str, other: str) -> GroupedData:
            identity = xxhash64(*side.drop("embedding").columns)
            placed = side.join(grid, GROUP, "left").select(
                *side.columns,
                pmod(identity, greatest(f"{own}s", lit(1))).alias(own),
                expr(f"explode(sequence(0L, greatest({other}s, 1) - 1)) AS {other}"),
            )
            # Fresh column identities, since both sides may come from one table.
            return (
                placed.toDF(*placed.columns)
                .repartition(get_task_count(side.sparkSession), *tile)
                .groupBy(*tile)
            )

        def meet(some_entries: pa.Table, some_rows: pa.Table) -> pa.Table:
            return function(
                some_entries.drop_columns(tile), some_rows.drop_columns(tile[1:])
            )

        tiles = dealt(entries, "_entry_block", "_row_block").cogroup(
            dealt(rows, "_row_block", "_entry_block")
        )
        return tiles.applyInArrow(meet, schema)

    def _large_groups(self, entries: DataFrame, rows: DataFrame) -> DataFrame:
        """The groups that need several blocks, with the number on each side. Stored, so that its size is known."""
        sides = rows.select(GROUP, lit(True).alias("_is_row"))
        if not self._whole_groups:
            sides = sides.union(entries.select(GROUP, lit(False)))
        blocks = sides.groupBy(GROUP).agg(
            ceil(count_if(~col("_is_row")) / self._block_rows).alias("_entry_blocks"),
            ceil(count_if("_is_row") / self._block_rows).alias("_row_blocks"),
        )
        return spooled(blocks.filter("_entry_blocks > 1 OR _row_blocks > 1"))


def _collect_if_small(entries: DataFrame, limit: int) -> pa.Table | None:
    """The entries, unless there are more than ``limit`` or one of them lists too many groups."""
    if not limit:
        return None
    bounded = entries.withColumn(
        GROUPS, when(array_size(GROUPS) <= MAX_GROUPS_PER_ENTRY, col(GROUPS))
    )
    found = bounded.limit(limit + 1).toArrow()
    return (
        None
        if len(found) > limit or found[GROUPS].null_count
        else found.combine_chunks()
    )


def _indices_by_group(groups: pa.ChunkedArray) -> Iterator[tuple[object, np.ndarray]]:
    """Each distinct value with the places where it occurs."""
    coded = pc.dictionary_encode(groups.combine_chunks(), null_encoding="encode")
    codes = np.asarray(coded.indices)
    places = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(coded.dictionary.to_pylist(), places)
