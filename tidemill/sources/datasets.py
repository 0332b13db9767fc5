"""Schemas and readers for the input datasets, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.sources.folder import Folder, escape_glob

_MEASUREMENTS_SCHEMA = "sepal_length double, sepal_width double, petal_length double, petal_width double, species string"

SCHEMAS = {
    "specimens": _MEASUREMENTS_SCHEMA,
    "specimen_updates": (
        "update_id bigint, sepal_length double, sepal_width_cm double, petal_length double, "
        "species string, source string"
    ),
    "specimen_changes": (
        f"row_id bigint, version_no int, branch_name string, committed_at timestamp, op string, {_MEASUREMENTS_SCHEMA}"
    ),
    "employee_writes": (
        "write_id bigint, written_at timestamp, emp_id bigint, emp_name string, emp_salary int, "
        "emp_dept string, emp_email string, emp_phone string"
    ),
    "todo_requests": (
        "request_id bigint, requested_at timestamp, op string, todo_id bigint, text string, completed boolean"
    ),
    "upload_log": (
        "event_id bigint, logged_at timestamp, client_id string, kind string, "
        "files array<struct<file_name: string, content: binary>>"
    ),
    "vault_files": "vault_id bigint, vault_key binary, body string",
    "vault_events": "event_id bigint, happened_at timestamp, vault_id bigint, kind string, uri string",
    "team_notes": "note_id bigint, written_at timestamp, text string",
    "graph_replies": "reply_id bigint, replied_at timestamp, reply string",
    "passages": (
        "passage_id bigint, source string, indexed_at timestamp, chunk_no int, lang string, text string, "
        "embedding array<float>"
    ),
    "questions": "question_id bigint, asked_at timestamp, lang string, question string, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

ROW_GROUP_BYTES = 128 << 20


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(dataset_path(data_dir, name))
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with enough partitions for expensive per-row processing.

    A dataset without at least one file or row group per core is repartitioned across all cores.
    Larger datasets already have enough parallelism and are not shuffled.
    """
    df = read(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, str(data_dir)).size(f"{name}.parquet")
        < num_cores * ROW_GROUP_BYTES
    )
    if is_small and len(df.inputFiles()) < num_cores:
        return df.repartition(num_cores, df.columns[0])
    return df


def read_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_core: int | None = 1 << 30
) -> DataFrame:
    """Read a dataset as a stream that also picks up files added to it later.

    A backlog is processed in micro-batches of about ``bytes_per_core`` per core, or in one batch if that is None.
    """
    if not Folder(spark, str(data_dir)).has(f"{name}.parquet"):
        raise FileNotFoundError(dataset_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name])
    if bytes_per_core:
        reader = reader.option(
            "maxBytesPerTrigger", bytes_per_core * spark.sparkContext.defaultParallelism
        )
    # The braces make the path a glob, which the file stream source accepts for both directories and single files.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")
