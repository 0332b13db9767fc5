"""Job working directories, always on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.folder import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return folder.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemill-"))
    return sc.getCheckpointDir()


def resolve_work_folder(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the shared directory."""
    if work_dir is not None:
        return str(work_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def spooled(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, so executor loss never triggers recomputation.

    Unlike a checkpoint, this gives downstream queries accurate size statistics and column pruning.
    The files are deleted when the application exits.
    """
    path = f"{get_shared_folder(df.sparkSession)}/spool/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    Folder(df.sparkSession, path).remove_on_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a stage with a high per-row cost."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
