"""A versioned Parquet table with atomic commits and time travel.

Spark cannot natively update, version or alter a Parquet table. Here every write goes to a new batch
directory, and a small JSON commit file then lists the directories and columns of the new version::

    <table>/data/_batch=<id>/[<column>_hash=<n>/]*.parquet
    <table>/log/<version>.json

Files are never overwritten or deleted, so an interrupted job leaves only an orphaned directory.
A read is a single ordinary Parquet scan. A table supports one writer at a time.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from tidemill.operators.joins import repartition_skewed
from tidemill.operators.ranking import top_per_key
from tidemill.sources.commit_log import (
    MAIN,
    Batch,
    CommitConflict,
    CommitLog,
    Step,
    TableColumn,
    Version,
)
from tidemill.sources.folder import Folder, escape_glob

# A change that affects more partitions than this rewrites the whole table instead of listing them.
MAX_LISTED_PARTITIONS = 10_000
MAX_CACHED_SCANS = 8


class Table:
    """A single branch of a versioned table. Methods that commit return the resulting version number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.branch = MAIN
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder.subfolder("log"))
        self._scans: dict[tuple, DataFrame] = {}

    def exists(self) -> bool:
        return bool(self.head().columns)

    def is_empty(self) -> bool:
        """Return whether the table has no data batches or does not exist."""
        return not self.head().batches

    def size(self) -> int:
        """Return the number of bytes a full table scan would read."""
        return sum(map(self._folder.size, self._paths(self.head())))

    def has_applied(self, step: Step | None) -> bool:
        return step is not None and self.head().includes(step)

    def version_after(self, step: Step) -> int:
        """Return the version number committed by ``step``."""
        if not self.has_applied(step):
            raise LookupError(f"{self._folder.path} has not applied {step}")
        version = self.head()
        while version.parent and self._log.version(version.parent).includes(step):
            version = self._log.version(version.parent)
        return version.number

    def head(self) -> Version:
        """Return the latest version of this branch, or version 0 if it has no commits."""
        return self._log.head(self.branch)

    def version(self, number: int) -> Version:
        return self._log.version(number)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the head of this branch, or an earlier version using that version's schema."""
        return self._scan(
            self._existing_head() if version is None else self._log.version(version)
        )

    def read_partitions(self, *values: object) -> DataFrame:
        """Read the rows with the given partition values, which may include null. Other partitions are pruned."""
        head = self._existing_head()
        df = self._scan(
            head.restricted(self._partition_numbers(head, values).__contains__)
        )
        column = col(head.partition_column)
        return df.filter(column.isin(*values) | (column.isNull() & lit(None in values)))

    def history(self) -> DataFrame:
        """Return the commit history of all branches, one row per version."""
        schema = "number int, parent int, merged_from int, branch string, operation string, committed_at timestamp"
        log_df = self.spark.read.schema(schema).json(
            f"{escape_glob(self._folder.path)}/log", pathGlobFilter="*.json"
        )
        return log_df.withColumnRenamed("number", "version")

    def create(self, schema: StructType | str, partition_by: str | None = None) -> int:
        """Create an empty table, replacing any existing one."""
        return self._log.commit(
            self.head(), "create", **self._layout(schema, partition_by).content
        )

    def create_if_missing(self, schema: StructType | str) -> Self:
        if not self.exists():
            self.create(schema)
        return self

    def drop(self) -> int:
        """Drop the table on this branch. Earlier versions remain readable."""
        return self._log.commit(self.head(), "drop", progress={}, **Version().content)

    def save(
        self, df: DataFrame, partition_by: str | None = None, step: Step | None = None
    ) -> int:
        """Create or replace the table with the contents of ``df``."""
        base = self.head()
        if self.has_applied(step):
            return base.number
        layout = self._layout(df.schema, partition_by)
        new_version = replace(
            layout, batches=(self._write(df, layout, spread_like=df),)
        )
        return self._log.commit(base, "save", step, **new_version.content)

    def adopt(self, path: str, schema: StructType | str) -> int:
        """Register existing Parquet files as the table without copying. They are only read and must not change."""
        layout = replace(
            self._layout(schema, None), batches=(Batch(Folder(self.spark, path).path),)
        )
        return self._log.commit(self.head(), "adopt", **layout.content)

    def append(self, df: DataFrame, step: Step | None = None) -> int:
        """Append rows, matching columns by name. Create the table if it does not exist."""
        base = self.head()
        if not base.columns:
            return self.save(df, step=step)
        if self.has_applied(step):
            return base.number
        batches = (*base.batches, self._write(df, base, spread_like=df))
        return self._log.commit(base, "append", step, batches=batches)

    def drop_partitions(self, *values: object) -> int:
        """Drop the partitions with the given values without reading any data."""
        base = self._existing_head()
        dropped = self._partition_numbers(base, values)
        return self._log.commit(
            base,
            "delete",
            batches=base.restricted(lambda number: number not in dropped).batches,
        )

    def truncate(self) -> int:
        """Remove all rows. Earlier versions are unaffected."""
        return self._log.commit(self._existing_head(), "truncate", batches=())

    def rewrite(
        self,
        operation: str,
        transform: Callable[[DataFrame], DataFrame],
        touching: DataFrame | None = None,
        regroup: bool = True,
    ) -> int:
        """Apply ``transform`` to the table's rows and replace them with the result in one commit.

        If ``touching`` is given, only the partitions its rows belong to are read and rewritten.
        A row-wise transform preserves partitioning, so it can use ``regroup=False`` to skip the
        shuffle before the write.
        """
        base = self._existing_head()
        affected_partitions = _get_partitions(touching, base)
        if affected_partitions is None:
            affected, unchanged_batches = base, ()
        elif affected_partitions:
            affected = base.restricted(
                lambda partition: partition in affected_partitions
            )
            unchanged_batches = base.restricted(
                lambda partition: partition not in affected_partitions
            ).batches
        else:
            return self._log.commit(base, operation)
        df = self._scan(affected)
        new_batch = self._write(
            transform(df), base, spread_like=df if regroup else None
        )
        return self._log.commit(
            base, operation, batches=(*unchanged_batches, new_batch)
        )

    def add_column(self, name: str, data_type: str) -> int:
        """Add a column that is null for existing rows, even if a dropped column had the same name."""
        base = self._existing_head()
        _require_column(base, name, present=False)
        (column,) = self._layout(f"`{name}` {data_type}", None).columns
        column = column._replace(stored_as=f"{name}_{uuid.uuid4().hex[:8]}")
        return self._log.commit(
            base, f"add column {name}", columns=(*base.columns, column)
        )

    def rename_column(self, name: str, new_name: str) -> int:
        base = self._existing_head()
        _require_column(base, name, present=True)
        _require_column(base, new_name, present=False)
        columns = tuple(
            column._replace(name=new_name) if column.name == name else column
            for column in base.columns
        )
        return self._log.commit(
            base, f"rename column {name} to {new_name}", columns=columns
        )

    def drop_column(self, name: str) -> int:
        base = self._existing_head()
        _require_column(base, name, present=True)
        if name == base.partition_column:
            raise ValueError(f"The table is partitioned by {name}")
        columns = tuple(column for column in base.columns if column.name != name)
        return self._log.commit(base, f"drop column {name}", columns=columns)

    def on_branch(self, branch: str) -> Self:
        branch_table = copy.copy(self)
        branch_table.branch = branch
        return branch_table

    def fork(self, branch: str) -> Self:
        """Create ``branch`` from this branch's head without copying data, replacing any branch of that name."""
        branch_table = self.on_branch(branch)
        fork_point = self._existing_head()
        commit_fields = {
            **fork_point.content,
            "progress": fork_point.progress,
            "forked_from": fork_point.number,
        }
        self._log.commit(
            branch_table.head(),
            f"fork from {self.branch}",
            parent=fork_point.number,
            **commit_fields,
        )
        return branch_table

    def merge_branch(self, branch: str) -> int:
        """Merge ``branch`` into this branch. Raise ``CommitConflict`` if they diverged after the fork or last merge."""
        ours = self.head()
        theirs = self.on_branch(branch)._existing_head()
        merge_base = (
            self._log.version(theirs.forked_from) if theirs.forked_from else Version()
        )
        if ours.merged_from and self._log.version(ours.merged_from).branch == branch:
            merge_base = ours
        if theirs.content in (merge_base.content, ours.content):
            return ours.number
        if ours.content != merge_base.content:
            raise CommitConflict(
                f"{self.branch} and {branch} have both changed since version {merge_base.number}"
            )
        commit_fields = {**theirs.content, "progress": ours.progress | theirs.progress}
        return self._log.commit(
            ours, f"merge branch {branch}", merged_from=theirs.number, **commit_fields
        )

    def _layout(self, schema: StructType | str, partition_by: str | None) -> Version:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns = tuple(
            TableColumn(column.name, column.name, column.dataType.simpleString())
            for column in fields
        )
        layout = Version(columns=columns, partition_by=partition_by)
        if partition_by is not None:
            _require_column(layout, partition_by, present=True)
        return layout

    def _partition_numbers(
        self, version: Version, values: Sequence[object]
    ) -> set[int]:
        dtype = next(
            column.data_type
            for column in version.columns
            if column.name == version.partition_column
        )
        return set(
            self.spark.range(1)
            .select(*[xxhash64(lit(value).cast(dtype)) for value in values])
            .first()
        )

    def _existing_head(self) -> Version:
        head = self.head()
        if not head.columns:
            raise LookupError(
                f"{self._folder.path} has no table on branch {self.branch}"
            )
        return head

    def _paths(self, version: Version) -> list[str]:
        """Return the data directories of ``version``."""
        if version.partition_by is None:
            return [batch.path for batch in version.batches]
        return [
            f"{path}/{version.folder_column}={number}"
            for path, numbers in version.batches
            for number in numbers
        ]

    def _scan(self, version: Version) -> DataFrame:
        """Read ``version``. Files are immutable, so recent scans are cached to avoid repeated file listing."""
        cache_key = tuple(version.content.values())
        if cache_key not in self._scans:
            self._scans = dict(list(self._scans.items())[-MAX_CACHED_SCANS:]) | {
                cache_key: self._list_and_scan(version)
            }
        if version.key and len(version.batches) > 1:
            return get_latest_rows(self._scans[cache_key], version.key, version.order)
        return self._scans[cache_key]

    def _list_and_scan(self, version: Version) -> DataFrame:
        paths = [
            escape_glob(path if ":" in path else f"{self._folder.path}/{path}")
            for path in self._paths(version)
        ]
        if not paths:
            null_columns = [
                lit(None).cast(column.data_type).alias(column.name)
                for column in version.columns
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        schema = ", ".join(
            f"`{column.stored_as}` {column.data_type}" for column in version.columns
        )
        if version.partition_by is None:
            stored_df = self.spark.read.schema(schema).parquet(*paths)
        else:
            reader = self.spark.read.schema(
                f"{schema}, _batch string, `{version.folder_column}` bigint"
            )
            stored_df = reader.option("basePath", f"{self._folder.path}/data").parquet(
                *paths
            )
            # Always true, but lets the optimizer apply partition pruning to `column = value` filters.
            stored_df = stored_df.filter(
                col(version.folder_column) == xxhash64(version.partition_by)
            )
        return stored_df.selectExpr(
            *[f"`{column.stored_as}` AS `{column.name}`" for column in version.columns]
        )

    def _write(
        self, df: DataFrame, layout: Version, spread_like: DataFrame | None
    ) -> Batch:
        """Write a batch. If given, ``spread_like`` is used to estimate skew so larger partitions get more files."""
        column_names = [column.name for column in layout.columns]
        if sorted(df.columns) != sorted(column_names):
            raise ValueError(
                f"The table has the columns {column_names}, not {df.columns}"
            )
        if layout.partition_by is not None and spread_like is not None:
            df = repartition_skewed(df, [layout.partition_column], spread_like)
        output_df = df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{alias}`"
                for name, alias, dtype in layout.columns
            ]
        )
        path = f"data/_batch={uuid.uuid4().hex}"
        if layout.partition_by is None:
            output_df.write.parquet(f"{self._folder.path}/{path}")
            return Batch(path)
        output_df = output_df.withColumn(
            layout.folder_column, xxhash64(layout.partition_by)
        )
        output_df.write.partitionBy(layout.folder_column).parquet(
            f"{self._folder.path}/{path}"
        )
        partition_dirs = self._folder.names(f"{path}/*=*")
        return Batch(
            path, tuple(sorted(int(name.rpartition("=")[2]) for name in partition_dirs))
        )


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return top_per_key(
        df, key, [expr(sort_expr).desc() for sort_expr in order], 1, "_recency"
    ).drop("_recency")


def _require_column(version: Version, name: str, present: bool) -> None:
    if any(column.name == name for column in version.columns) != present:
        raise ValueError(
            f"The table has no column {name}"
            if present
            else f"The table already has a column {name}"
        )


def _get_partitions(df: DataFrame | None, version: Version) -> set[int] | None:
    """Return the hashes of the partition values in ``df``, or None to indicate all partitions."""
    if df is None or version.partition_by is None:
        return None
    rows = (
        df.select(xxhash64(version.partition_column))
        .distinct()
        .limit(MAX_LISTED_PARTITIONS + 1)
        .collect()
    )
    return (
        {partition for (partition,) in rows}
        if len(rows) <= MAX_LISTED_PARTITIONS
        else None
    )
