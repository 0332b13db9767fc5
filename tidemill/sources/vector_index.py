"""A persistent approximate nearest neighbour index: a centroid tree, with vectors clustered by leaf."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemill.operators.blocks import GROUP
from tidemill.operators.cells import DEFAULT_REACH, CellTree, TreeConfig
from tidemill.operators.search import Search
from tidemill.sources.commit_log import Step, Version
from tidemill.sources.table import Table
from tidemill.workspace import spooled

# Progress keys under which the vectors table records the matching centroid and tombstone table versions.
_PLACED_BY, _RETIRED_BY = "centres", "retired"


class VectorIndex:
    """A vector index that is built once, updated incrementally and reused across query batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        search: Search,
        shape: TreeConfig = TreeConfig(),
    ):
        self.centres = Table(spark, f"{path}/centres")
        self.vectors = Table(spark, f"{path}/vectors")
        self.retired = Table(spark, f"{path}/retired")
        self._search = search
        self._entry = [*search.item_keys, "added_after"]
        self._shape = shape
        self._trees: dict[int, CellTree] = {}

    def exists(self) -> bool:
        return self.vectors.exists()

    def build(self, items: DataFrame) -> None:
        """Build or replace the index from ``items``. Searches use the old index until the new one is committed."""
        tree = CellTree.train(items, self._search, self._shape)
        tree_version = self.centres.save(tree.to_table())
        self.vectors.save(
            self._clustered(items, tree), step=Step(_PLACED_BY, tree_version)
        )
        self._trees = {tree_version: tree}

    def add(self, items: DataFrame, step: Step | None = None) -> None:
        """Append new items, assigning them to the existing leaves."""
        self.vectors.append(
            self._clustered(items, self._tree(self.vectors.head())), step
        )

    def update(self, items: DataFrame) -> None:
        """Sync the index with ``items`` without retraining: insert new items and tombstone removed ones.

        Inserts and deletes become visible in a single commit. Nothing is written if there are no changes.
        """
        if not self.exists():
            self.build(items)
            return
        keys = list(self._search.item_keys)
        head = self.vectors.head()
        active_df = self.live(head)
        new_items = spooled(
            items.select(*keys, "embedding").join(active_df, keys, "left_anti")
        )
        tombstones = spooled(
            active_df.select(*self._entry).join(items, keys, "left_anti")
        )
        if not (new_items.isEmpty() and tombstones.isEmpty()):
            if _RETIRED_BY in head.progress:
                tombstones = tombstones.unionByName(
                    self.retired.read(head.progress[_RETIRED_BY])
                )
            self.add(new_items, Step(_RETIRED_BY, self.retired.save(tombstones)))

    def live(self, version: Version | None = None) -> DataFrame:
        """Return the stored vectors and their leaf assignments, excluding tombstoned entries."""
        version = version or self.vectors.head()
        stored_df = self.vectors.read(version.number)
        if _RETIRED_BY not in version.progress:
            return stored_df
        return stored_df.join(
            self.retired.read(version.progress[_RETIRED_BY]), self._entry, "left_anti"
        )

    def search(
        self,
        queries: DataFrame,
        reach: float = DEFAULT_REACH,
        version: int | None = None,
    ) -> DataFrame:
        """Search the current index, or its snapshot at the given ``version`` of the vectors table."""
        snapshot = (
            self.vectors.head() if version is None else self.vectors.version(version)
        )
        tree = self._tree(snapshot)
        assigned_df = spooled(
            tree.place(queries.select(self._search.query_key, "embedding"))
        )
        return tree.search(self._search, assigned_df, self.live(snapshot), reach)

    def _tree(self, version: Version) -> CellTree:
        """Return the tree used to assign the vectors in ``version`` to leaves."""
        tree_version = version.progress.get(_PLACED_BY)
        if tree_version not in self._trees:
            self._trees = {
                tree_version: CellTree.from_table(
                    self.centres.read(tree_version), self._shape
                )
            }
        return self._trees[tree_version]

    def _clustered(self, items: DataFrame, tree: CellTree) -> DataFrame:
        """Cluster items by leaf so that Parquet scans can skip leaves that no query probes."""
        assigned_df = tree.place(items.select(*self._search.item_keys, "embedding"))
        # Distinguish a reinserted item from a tombstoned entry with the same key.
        assigned_df = assigned_df.withColumn(
            "added_after", lit(self.vectors.head().number)
        )
        return assigned_df.hint("rebalance", GROUP).sortWithinPartitions(GROUP)
