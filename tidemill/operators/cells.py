"""Partition a vector collection into cells around learned centroids, so that a search can prune most of it.

Oversized cells are split recursively, producing a tree whose leaves are about the same size regardless of
the collection size. Finding a vector's leaf takes one small matrix multiplication per level. Levels are
trained on executors and stored as tables, so no single machine has to hold all the centroids.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidemill.functions.clusters import (
    find_cells_within_radius,
    fit_centroids,
    find_nearest_centroid,
)
from tidemill.functions.vectors import from_matrix, to_matrix
from tidemill.operators.blocks import (
    BLOCK_ROWS,
    GROUP,
    GROUPS,
    MAX_BROADCAST_ENTRIES,
    BlockJoin,
)
from tidemill.operators.joins import lookup_join, salted_lookup_join
from tidemill.operators.landmarks import hash_fraction
from tidemill.operators.ranking import top_per_key
from tidemill.operators.search import HITS_PER_QUERY, MAX_DISTANCE, Search
from tidemill.workspace import spooled, get_task_count

# Child ids of cell n start at n * MAX_CHILDREN. Six levels of these ids fit into 64 bits.
ROOT = 1
MAX_CHILDREN = 1024
MAX_LEVELS = 6

# Each centroid is initialised from about this many vectors, then updated to the mean of all vectors assigned to it.
SAMPLE_PER_CELL = 16

# Fraction of a query's search radius within which other cells are also probed. 1.0 gives an exact search.
DEFAULT_REACH = 0.5
# In an approximate search, a query probes at most this many children per cell, regardless of the collection size.
NUM_PROBES = 12


@dataclass(frozen=True)
class TreeConfig:
    """Target sizes for the tree, and thresholds for broadcasting its levels or splitting them into blocks.

    A cell is split again if its distinct vectors would fill more than ``crowded_leaves`` leaves.
    """

    leaf_size: int = 512
    crowded_leaves: int = 16
    max_children: int = MAX_CHILDREN
    max_broadcast_centres: int = MAX_BROADCAST_ENTRIES
    block_rows: int = BLOCK_ROWS


class CellTree:
    """A centroid tree with one table of ``parent``, ``cell`` and ``centre`` per level. Childless cells are leaves."""

    def __init__(self, levels: Sequence[DataFrame], shape: TreeConfig = TreeConfig()):
        self._shape = shape
        self._tables: list[DataFrame] = []
        self._levels: list[BlockJoin] = []
        for centroids in levels:
            self._add_level(centroids)

    @classmethod
    def train(
        cls, items: DataFrame, search: Search, shape: TreeConfig = TreeConfig()
    ) -> CellTree:
        """Train a tree on all of ``items``. Every leaf gets at least ``search.k`` items."""
        # Deduplicate first: identical vectors cannot be split across cells, so they must not inflate cell sizes.
        vectors = spooled(
            items.groupBy("embedding").agg(
                F.min(hash_fraction(*search.item_keys)).alias("_lot")
            )
        )
        vector_count = vectors.count()
        # For small collections, sqrt(n) cells of sqrt(n) items balances the cost of selecting and scanning cells.
        leaf_size = max(SAMPLE_PER_CELL, min(shape.leaf_size, math.isqrt(vector_count)))
        root_cols = {
            GROUP: lit(ROOT).cast("bigint"),
            "_leaves": lit(vector_count / leaf_size),
        }
        vectors = vectors.withColumns(
            root_cols | {"_lot": col("_lot") * leaf_size / SAMPLE_PER_CELL}
        )
        tree = cls([], shape)
        for _ in range(MAX_LEVELS):
            tree._add_level(
                _refine_centres(
                    vectors, _split_cells(vectors, search.k, shape), search.k, shape
                )
            )
            vectors = _explode_groups(
                _assign_child_cells(vectors.drop("_leaves"), tree._levels[-1])
            )
            cell_sizes = vectors.groupBy(GROUP).agg(
                (count("*") / leaf_size).alias("_leaves")
            )
            oversized_cells = spooled(
                cell_sizes.filter(col("_leaves") > shape.crowded_leaves)
            )
            if oversized_cells.isEmpty():
                return tree
            vectors = spooled(lookup_join(vectors, oversized_cells, [GROUP], "inner"))
        warnings.warn(
            f"{oversized_cells.count()} cells are still crowded after {MAX_LEVELS} levels",
            stacklevel=2,
        )
        return tree

    @classmethod
    def from_table(
        cls, centroids: DataFrame, shape: TreeConfig = TreeConfig()
    ) -> CellTree:
        depth = centroids.agg(F.max("level")).first()[0] or 1
        return cls(
            [
                centroids.filter(col("level") == level).drop("level")
                for level in range(1, depth + 1)
            ],
            shape,
        )

    def to_table(self) -> DataFrame:
        levels = (
            centroids.withColumn("level", lit(level))
            for level, centroids in enumerate(self._tables, 1)
        )
        return reduce(DataFrame.union, levels)

    def place(self, df: DataFrame) -> DataFrame:
        """Assign each row's ``embedding`` to a leaf, and add that leaf as the row's search group."""
        return _explode_groups(self._route(df))

    def search(
        self,
        search: Search,
        queries: DataFrame,
        items: DataFrame,
        reach: float = DEFAULT_REACH,
    ) -> DataFrame:
        """Find approximate nearest neighbours for each query. Both inputs must come from :meth:`place`.

        A query searches its own leaf first, and the k-th hit there sets its search radius. It then probes
        the nearest ``NUM_PROBES`` leaves within ``reach`` times that radius, so a query far from the boundary
        of a dense leaf probes no others. A ``reach`` of 1 probes every leaf within the radius, and is exact.
        """
        key = search.query_key
        own_leaf_hits = spooled(
            search.nearest(queries.withColumn(GROUPS, array(GROUP)), items)
        )
        kth_hits = own_leaf_hits.filter(col("hit_rank") == search.k).select(
            key, "distance"
        )
        distance_bound = coalesce("distance", lit(math.inf))
        bounded_queries = queries.select(
            key, "embedding", col(GROUP).alias("_home")
        ).join(kth_hits, key, "left")
        bounded_queries = bounded_queries.withColumns(
            {MAX_DISTANCE: distance_bound, "_radius": sqrt(distance_bound) * reach}
        )
        routed = self._route(bounded_queries, NUM_PROBES if reach < 1 else None)
        probe_queries = routed.select(
            key,
            "embedding",
            MAX_DISTANCE,
            array_remove(GROUPS, col("_home")).alias(GROUPS),
        )
        other_leaf_hits = search.candidates(
            spooled(probe_queries.filter(array_size(GROUPS) > 0)), items
        )
        return search.best(own_leaf_hits.drop("hit_rank").union(other_leaf_hits))

    def _add_level(self, centroids: DataFrame) -> None:
        self._tables.append(centroids)
        self._levels.append(_build_level_join(centroids, self._shape))

    def _route(self, df: DataFrame, num_probes: int | None = None) -> DataFrame:
        """Add each row's leaves as its groups. A row routed to multiple branches produces multiple output rows."""
        df = df.withColumn(GROUPS, array(lit(ROOT).cast("bigint")))
        for level in self._levels:
            df = _assign_child_cells(
                _explode_groups(df if level.is_broadcast else spooled(df)),
                level,
                num_probes,
            )
        return df


def neighbours(
    items: DataFrame,
    key: str,
    k: int = HITS_PER_QUERY,
    reach: float = DEFAULT_REACH,
    shape: TreeConfig = TreeConfig(),
) -> DataFrame:
    """Return each item's ``k`` approximate nearest neighbours as ``hit_rank``, ``neighbor_id`` and ``distance``.

    An item is never its own neighbour. Duplicate vectors share one query and its result, and only the first ``k + 1``
    duplicates are neighbour candidates. A vector that fills a third of the table thus costs no more than any other.
    """
    # Spark sorts and joins on a 128-bit digest much faster than on an array.
    digest = {"_high": xxhash64("embedding"), "_low": xxhash64(lit(1), "embedding")}
    items = items.select(key, "embedding").withColumns(digest)
    search = Search(
        "_asker",
        ["neighbor_id"],
        k + 1,
        max_broadcast_queries=0,
        block_rows=shape.block_rows,
    )
    candidates = spooled(
        top_per_key(items, list(digest), [key], search.k, "_copy").withColumnRenamed(
            key, "neighbor_id"
        )
    )
    tree = CellTree.train(candidates, search, shape)
    assigned = spooled(tree.place(candidates))
    queries = assigned.filter("_copy = 1").withColumnRenamed("neighbor_id", "_asker")

    hits = sort_array(collect_list(struct("distance", "neighbor_id"))).alias("_hits")
    query_results = (
        tree.search(search, queries, assigned, reach)
        .groupBy("_asker")
        .agg(hits)
        .join(queries, "_asker")
    )
    non_self_hits = F.slice(
        F.filter("_hits", lambda hit: hit["neighbor_id"] != col(key)), 1, k
    )
    item_hits = salted_lookup_join(
        items.drop("embedding"),
        query_results.select(*digest, "_hits"),
        list(digest),
        small=False,
    )
    item_hits = item_hits.select(key, posexplode(non_self_hits))
    return item_hits.select(
        key, (col("pos") + 1).alias("hit_rank"), "col.neighbor_id", "col.distance"
    )


def _split_cells(vectors: DataFrame, min_size: int, shape: TreeConfig) -> DataFrame:
    """Fit child centroids for each group, given its target leaf count in ``_leaves``.

    A group that needs more leaves than the child limit allows uses the same branching factor on each
    remaining level. Only the sample rows needed to fit these children are shuffled to its task.
    """
    max_children = min(shape.max_children, MAX_CHILDREN)
    num_levels = greatest(ceil(log(float(max_children), "_leaves")), lit(1))
    num_children = least(ceil(F.pow("_leaves", 1 / num_levels)), lit(max_children))
    sample = vectors.withColumn("_children", num_children).filter(
        "_lot * _leaves < _children"
    )

    def split_cell(group: pa.Table) -> pa.Table:
        parent = group[GROUP][0].as_py()
        num_centroids = group["_children"][0].as_py()
        centroids = fit_centroids(
            to_matrix(group.sort_by("_lot")["embedding"]), num_centroids, min_size
        )
        cell_ids = parent * MAX_CHILDREN + np.arange(len(centroids))
        return pa.table(
            {
                "parent": np.full(len(cell_ids), parent),
                "cell": cell_ids,
                "centre": from_matrix(centroids),
            }
        )

    groups = sample.repartition(get_task_count(vectors.sparkSession), GROUP).groupBy(
        GROUP
    )
    return spooled(
        groups.applyInArrow(
            split_cell, "parent bigint, cell bigint, centre array<double>"
        )
    )


def _refine_centres(
    vectors: DataFrame, initial_centroids: DataFrame, min_size: int, shape: TreeConfig
) -> DataFrame:
    """Update each centroid to the mean of its assigned vectors, then drop those with too few after reassignment."""

    def group_by_nearest_centroid(centroids: DataFrame) -> GroupedData:
        assigned = _explode_groups(
            _assign_child_cells(vectors, _build_level_join(centroids, shape))
        )
        return assigned.groupBy(col(GROUP).alias("cell"))

    mean = vector_to_array(Summarizer.mean(array_to_vector("embedding"))).alias(
        "centre"
    )
    means = spooled(
        initial_centroids.drop("centre").join(
            group_by_nearest_centroid(initial_centroids).agg(mean), "cell"
        )
    )
    min_count = least(F.max("count").over(Window.partitionBy("parent")), lit(min_size))
    cell_counts = means.join(
        group_by_nearest_centroid(means).count(), "cell"
    ).withColumn("_needed", min_count)
    return spooled(
        cell_counts.filter("count >= _needed").select(*initial_centroids.columns)
    )


def _build_level_join(centroids: DataFrame, shape: TreeConfig) -> BlockJoin:
    entries = centroids.select(
        array("parent").alias(GROUPS), "cell", col("centre").alias("embedding")
    )
    return BlockJoin(
        entries, shape.max_broadcast_centres, shape.block_rows, whole_groups=True
    )


def _assign_child_cells(
    df: DataFrame, level: BlockJoin, num_probes: int | None = None
) -> DataFrame:
    """Replace each row's group with a list of child cells: the nearest one, or those within ``_radius`` if present."""

    def assign_block(children: pa.Table, block: pa.Table) -> pa.Table:
        points = to_matrix(block["embedding"])
        centroids = to_matrix(children["embedding"])
        counts = np.ones(len(block), np.int32)
        cell_ids = np.asarray(children["cell"])
        if not len(children) or not len(block):
            assigned_cells = np.asarray(block[GROUP])
        elif "_radius" in block.column_names:
            within_radius = find_cells_within_radius(
                points, np.asarray(block["_radius"]), centroids, num_probes
            )
            counts = within_radius.sum(axis=1)
            assigned_cells = cell_ids[np.nonzero(within_radius)[1]]
        else:
            assigned_cells = cell_ids[find_nearest_centroid(points, centroids)]
        groups = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), assigned_cells
        )
        return block.drop_columns(GROUP).append_column(GROUPS, groups)

    return level.apply(
        df,
        assign_block,
        StructType(
            [*df.drop(GROUP).schema, StructField(GROUPS, ArrayType(LongType()))]
        ),
    )


def _explode_groups(df: DataFrame) -> DataFrame:
    return df.withColumn(GROUP, explode(GROUPS)).drop(GROUPS)
