"""Access to small metadata files through the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import copy
import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally. Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


class Folder:
    """A directory on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI for non-Hadoop file system libraries, with ``s3a:`` replaced by ``s3:``."""
        return re.sub(
            r"\As3a:", "s3:", self._path_of(self.path).toUri().toASCIIString()
        )

    def subfolder(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def create(self) -> None:
        self._files.mkdirs(self._path_of(self.path))

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits. Use only on a directory the caller has just created."""
        self._files.deleteOnExit(self._path_of(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the basename of each entry that matches a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._child(name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._path_of(self.path, name)

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(self._path_of(f"{escape_glob(self.path)}/{pattern}"))
            or ()
        )
