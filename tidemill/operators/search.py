"""Exact nearest-neighbour search by squared Euclidean distance, without a row-level cross join.

Each task multiplies a block of queries by a block of items and emits only the local top k per query.
These candidates are then ranked across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructField, StructType

from tidemill.functions.vectors import find_nearest_neighbours, to_matrix
from tidemill.operators.blocks import (
    BLOCK_ROWS,
    GROUP,
    GROUPS,
    MAX_BROADCAST_ENTRIES,
    BlockJoin,
)
from tidemill.operators.joins import lookup_join
from tidemill.operators.ranking import top_per_key

HITS_PER_QUERY = 4

# Optional query column. Hits beyond this distance are excluded.
MAX_DISTANCE = "max_distance"


@dataclass(frozen=True)
class Search:
    """A k-NN search between two tables whose ``embedding`` columns hold finite vectors of the same dimension.

    Keys must be unique within each table, and their names must differ between the tables. Hits contain
    the keys, a ``distance`` and a 1-based ``hit_rank``; ties are broken by ascending item key.
    If the items have a ``group`` column, each query searches only the ``groups`` that it lists.
    """

    query_key: str
    item_keys: Sequence[str]
    k: int = HITS_PER_QUERY
    decimals: int | None = None
    max_broadcast_queries: int = MAX_BROADCAST_ENTRIES
    block_rows: int = BLOCK_ROWS

    def nearest(
        self, queries: DataFrame, items: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``k`` nearest items for each query, including the item columns listed in ``carry``."""
        if GROUP not in items.columns:
            queries = queries.withColumn(GROUPS, array(lit(0)))
            items = items.withColumn(GROUP, lit(0))
        block_join = self._askers(queries)
        if block_join.is_broadcast or not carry:
            return self.best(self._measure(block_join, items, carry))
        # This path shuffles the items and replicates some of them, so join their extra columns back afterwards.
        hits = self.best(self._measure(block_join, items))
        return lookup_join(
            hits, items.select(*self.item_keys, *carry), self.item_keys, "inner"
        )

    def candidates(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """Return the top hits per block within each query's groups, without ranking across blocks."""
        return self._measure(self._askers(queries), items)

    def best(self, candidates: DataFrame) -> DataFrame:
        """Rank distinct candidate hits and keep the top ``k`` per query."""
        return top_per_key(
            candidates,
            [self.query_key],
            ["distance", *self.item_keys],
            self.k,
            "hit_rank",
        )

    def _askers(self, queries: DataFrame) -> BlockJoin:
        max_distance = (
            col(MAX_DISTANCE)
            if MAX_DISTANCE in queries.columns
            else lit(np.inf).alias(MAX_DISTANCE)
        )
        entries = queries.select(self.query_key, GROUPS, "embedding", max_distance)
        return BlockJoin(entries, self.max_broadcast_queries, self.block_rows)

    def _measure(
        self, block_join: BlockJoin, items: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        query_key = self.query_key
        item_keys = list(self.item_keys)
        k = self.k
        decimals = self.decimals

        def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            sort_indices = np.asarray(
                pc.sort_indices(block, [(key, "ascending") for key in item_keys])
            )
            query_matrix = to_matrix(queries["embedding"])
            item_matrix = to_matrix(block["embedding"])[sort_indices]
            query_indices, item_indices, distances = find_nearest_neighbours(
                query_matrix, item_matrix, k, decimals
            )
            in_range = distances <= np.asarray(queries[MAX_DISTANCE])[query_indices]
            hits = block.select([*item_keys, *carry]).take(
                sort_indices[item_indices[in_range]]
            )
            hits = hits.add_column(
                0, query_key, queries[query_key].take(query_indices[in_range])
            )
            return hits.append_column("distance", pa.array(distances[in_range]))

        item_schema = items.select(*item_keys, *carry).schema
        schema = StructType(
            [
                StructField(query_key, block_join.entries.schema[query_key].dataType),
                *item_schema,
            ]
        )
        vectors = block_join.narrowed(
            items.select(*item_schema.names, GROUP, "embedding")
        )
        return block_join.apply(vectors, search_block, schema.add("distance", "double"))
