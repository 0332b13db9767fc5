"""Write, list and read raw files in parallel on executors.

Spark's built-in ``binaryFile`` source lists files on one machine, skips empty files and names that start
with '_' or '.', and fails on unreadable files. These functions avoid those limitations.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tidemill.sources.folder import Folder
from tidemill.sources.table import Table
from tidemill.workspace import spooled, get_task_count

READ_BUFFER_BYTES = 1 << 20
KEYS_PER_BATCH = 10_000
STAGING_PREFIX = ".draft-"
# Request latency dominates for small files on remote stores, so each task issues requests concurrently.
MAX_CONCURRENT_REQUESTS = 16
LOCAL_STORES = ("local",)


def write_objects(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``<folder>/<object_key>``. Rows with the same key must have identical content.

    Returns the rows with ``content`` replaced by an ``error`` column, null on success. Files are written
    lazily, when the result is evaluated. Each write is atomic, so tasks are safe to retry.
    """
    uri = Folder(files.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        with _AtomicWriter(store, root) as writer, _request_mapper(
            store
        ) as map_requests:
            for batch in batches:
                keys = batch["object_key"].to_pylist()
                chunks_by_key = {
                    key: [content.as_buffer()]
                    for key, content in zip(keys, batch["content"])
                }
                errors = dict(
                    zip(
                        chunks_by_key,
                        map_requests(writer.put, chunks_by_key, chunks_by_key.values()),
                    )
                )
                error_column = pa.array([errors[key] for key in keys], pa.string())
                yield batch.drop_columns("content").append_column("error", error_column)

    return files.mapInArrow(
        write_partition, files.drop("content").schema.add("error", "string")
    )


def copy_objects(keys: DataFrame, source: str, target: str) -> DataFrame:
    """Copy each ``object_key`` from ``source`` to ``target`` in chunks, so that no file has to fit in memory.

    Adds a ``status``: 'success', 'open_error' if the file cannot be opened, or 'error' if it cannot be written.
    As with :func:`write_objects`, the copy runs lazily, when the result is evaluated.
    """
    source_uri, target_uri = (
        Folder(keys.sparkSession, folder).uri for folder in (source, target)
    )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_store, source_root), (target_store, target_root) = map(
            fs.FileSystem.from_uri, (source_uri, target_uri)
        )

        def copy_object(key: str) -> str:
            try:
                stream = source_store.open_input_stream(
                    f"{source_root}/{key}", compression=None
                )
            except OSError:
                return "open_error"
            with stream:
                return (
                    "error"
                    if writer.put(
                        key, iter(lambda: stream.read(READ_BUFFER_BYTES), b"")
                    )
                    else "success"
                )

        with _AtomicWriter(target_store, target_root) as writer, _request_mapper(
            target_store
        ) as map_requests:
            for batch in batches:
                statuses = list(
                    map_requests(copy_object, batch["object_key"].to_pylist())
                )
                yield batch.append_column("status", pa.array(statuses, pa.string()))

    repartitioned = keys.repartition(get_task_count(keys.sparkSession), "object_key")
    return repartitioned.mapInArrow(
        copy_partition, f"{keys.schema.toDDL()}, status string"
    )


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``object_key`` of every file under ``folder``, listing its subdirectories in parallel."""
    uri = Folder(spark, folder).uri

    def make_lister(recursive: bool):
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"]))
                for key in batch.filter(batch["is_folder"])["object_key"].to_pylist():
                    entries = _list_entries(store, posixpath.join(root, key), recursive)
                    while page := list(islice(entries, KEYS_PER_BATCH)):
                        keys = [path[len(root) :].lstrip("/") for path, _ in page]
                        yield pa.record_batch(
                            [keys, [is_folder for _, is_folder in page]],
                            schema=batch.schema,
                        )

        return list_partition

    root = spark.range(1, numPartitions=1).selectExpr(
        "'' AS object_key", "true AS is_folder"
    )
    top_level = root.mapInArrow(make_lister(recursive=False), root.schema).repartition(
        get_task_count(spark), "object_key"
    )
    entries = top_level.mapInArrow(make_lister(recursive=True), root.schema)
    # A killed writer may have left staging files behind.
    is_staging = col("object_key").rlike(
        f"(^|/){re.escape(STAGING_PREFIX)}[0-9a-f]{{32}}/"
    )
    return entries.filter(~col("is_folder") & ~is_staging).select("object_key")


def describe_objects(keys: DataFrame, folder: str) -> DataFrame:
    """Read each ``object_key`` and add its ``size_bytes`` and ``sha256``, or an ``error`` if it cannot be read."""
    uri = Folder(keys.sparkSession, folder).uri
    stats_type = pa.struct(
        {"size_bytes": pa.int64(), "sha256": pa.string(), "error": pa.string()}
    )

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(uri)
        with _request_mapper(store) as map_requests:
            for batch in batches:
                results = map_requests(
                    lambda key: _measure(store, f"{root}/{key}"),
                    batch["object_key"].to_pylist(),
                )
                stats = pa.array(list(results), stats_type)
                yield pa.record_batch(
                    batch.columns + stats.flatten(),
                    names=batch.schema.names + stats_type.names,
                )

    schema = f"{keys.schema.toDDL()}, size_bytes bigint, sha256 string, error string"
    return keys.repartition(get_task_count(keys.sparkSession), "object_key").mapInArrow(
        describe_partition, schema
    )


def scan_folder(folder: str, quarantine: Table) -> DataFrame:
    """Return the key, ``file_name``, size and checksum of each file under ``folder``. Quarantine unreadable files."""
    files = spooled(describe_objects(list_objects(quarantine.spark, folder), folder))
    quarantine.save(files.filter("error IS NOT NULL").select("object_key", "error"))
    return (
        files.filter("error IS NULL")
        .drop("error")
        .withColumn("file_name", substring_index("object_key", "/", -1))
    )


def _list_entries(
    store: fs.FileSystem, path: str, recursive: bool
) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_folder)`` for each entry, including broken symlinks.

    Local directories are listed lazily. For other stores, Arrow only returns a whole directory listing at a time.
    """
    if store.type_name == "local":
        listing = os.scandir(path) if os.path.isdir(path) else ()
        entries = (
            (entry.path, entry.is_dir(follow_symlinks=False)) for entry in listing
        )
    else:
        listing = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        entries = (
            (entry.path, entry.type == fs.FileType.Directory) for entry in listing
        )
    for entry, is_folder in entries:
        yield entry, is_folder
        if is_folder and recursive:
            yield from _list_entries(store, entry, recursive)


@contextmanager
def _request_mapper(store: fs.FileSystem) -> Iterator[Callable]:
    """Yield a ``map`` function for store requests: sequential for local stores, multithreaded for remote ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        yield map if store.type_name in LOCAL_STORES else pool.map


def _measure(
    store: fs.FileSystem, path: str
) -> tuple[int | None, str | None, str | None]:
    digest, size = hashlib.sha256(), 0
    try:
        with store.open_input_stream(path, compression=None) as stream:
            while chunk := stream.read(READ_BUFFER_BYTES):
                digest.update(chunk)
                size += len(chunk)
    except OSError as error:
        return None, None, str(error)
    return size, digest.hexdigest(), None


class _AtomicWriter:
    """Writes each file to a per-task staging directory next to its target, then moves it into place."""

    def __init__(self, store: fs.FileSystem, root: str):
        self._store, self._root = store, root
        self._draft_name = f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        self._draft_folders: set[str] = set()

    def __enter__(self) -> _AtomicWriter:
        return self

    def __exit__(self, *_) -> None:
        for folder in self._draft_folders:
            with suppress(OSError):
                self._store.delete_dir(folder)

    def put(self, key: str, chunks: Iterable[bytes | pa.Buffer]) -> str | None:
        """Write ``chunks`` to ``key`` atomically. Return an error message, or None on success."""
        if "\0" in key or {"", ".", ".."} & set(key.split("/")):
            return "The key does not name a file inside the folder"
        target_path = f"{self._root}/{key}"
        try:
            temp_path = f"{self._draft_folder(posixpath.dirname(target_path))}/{threading.get_ident()}"
            with self._store.open_output_stream(temp_path, compression=None) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            self._store.move(temp_path, target_path)
        except OSError as error:
            return str(error)
        return None

    def _draft_folder(self, parent: str) -> str:
        folder = f"{parent}/{self._draft_name}"
        if folder not in self._draft_folders:
            self._store.create_dir(folder)
            self._draft_folders.add(folder)
        return folder
