"""Groups of related tables that share a directory and are registered together as SQL temp views."""

from __future__ import annotations

from typing import Self

from pyspark.sql import SparkSession

from tidemill.sources.folder import Folder
from tidemill.sources.table import Table


class Namespace:
    """A directory with one subdirectory per table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def create_if_missing(self) -> Self:
        self._folder.create()
        return self

    def replace(self) -> Self:
        """Recreate the namespace with no tables. Dropped tables remain readable only by version."""
        for table in self.tables().values():
            table.drop()
        return self.create_if_missing()

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(self._spark, f"{self._folder.path}/{name}")

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        candidates = {name: self.table(name) for name in self._folder.names("*")}
        return {name: table for name, table in candidates.items() if table.exists()}

    def use(self) -> None:
        """Register the current snapshot of each table as a temp view with the same name."""
        for name in self._folder.names("*"):
            self._spark.catalog.dropTempView(name)
        for name, table in self.tables().items():
            table.read().createTempView(name)
