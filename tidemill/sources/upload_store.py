"""Object storage for uploads, with a manifest recording which upload wrote each object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, struct

from tidemill.operators.joins import is_small, split_by_bloom_filter
from tidemill.operators.ranking import latest_per_key
from tidemill.operators.uploads import WRITE_ORDER
from tidemill.sources import objects
from tidemill.sources.keyed_table import KeyedTable
from tidemill.workspace import spooled

FILE_KEY = ["event_id", "file_no"]
MANIFEST_SCHEMA = "object_key string, logged_at timestamp, event_id bigint, file_no int"


class UploadStore:
    """A bucket shared by all clients that keeps the latest upload per object key, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self.bucket = f"{path}/bucket"
        self.manifest = KeyedTable(
            spark, f"{path}/manifest", ["object_key"], WRITE_ORDER
        )
        self.manifest.create_if_missing(MANIFEST_SCHEMA)

    def put(self, attempts: DataFrame, contents: DataFrame) -> DataFrame:
        """Store the successful upload attempts and return the ``object_key`` and ``error`` of failed writes.

        Only the latest file per object key is written, and only if it is newer than the stored one. The
        manifest is updated after the objects are written, so an interrupted call is safe to retry.
        """
        latest_df = spooled(
            self._winners(
                attempts.filter("status = 'success'").select("object_key", *WRITE_ORDER)
            )
        )
        if is_small(latest_df):
            files = contents.join(broadcast(latest_df), FILE_KEY)
        else:
            # Drop rejected, superseded and duplicate files before the only shuffle of the file contents.
            candidates, _ = split_by_bloom_filter(
                contents, struct(*FILE_KEY), latest_df, struct(*FILE_KEY)
            )
            files = candidates.dropDuplicates(FILE_KEY).join(latest_df, FILE_KEY)
        write_results = objects.write_objects(
            files.select("object_key", "content"), self.bucket
        )
        failed_df = spooled(write_results.filter("error IS NOT NULL"))
        self.manifest.append(latest_df.join(failed_df, "object_key", "left_anti"))
        return failed_df

    def inventory(self) -> DataFrame:
        """Return the manifest with each object's size and checksum, computed from its stored bytes."""
        return objects.describe_objects(
            self.manifest.read().select("object_key", "event_id"), self.bucket
        )

    def _winners(self, writes: DataFrame) -> DataFrame:
        latest_df = latest_per_key(writes, ["object_key"], WRITE_ORDER)
        sort_key = struct(*WRITE_ORDER)
        stored_df = self.manifest.rows_for(writes).select(
            "object_key", sort_key.alias("_stored")
        )
        joined_df = latest_df.join(stored_df, "object_key", "left")
        return joined_df.filter(isnull("_stored") | (sort_key > col("_stored"))).drop(
            "_stored"
        )
