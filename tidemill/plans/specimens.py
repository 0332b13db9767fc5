"""Loads, DML, schema evolution and branching for a measurements table with no primary key, partitioned by species."""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, lit

from tidemill.operators import mutations, ranking
from tidemill.operators.mutations import MergeRules
from tidemill.sources import datasets, statements
from tidemill.sources.folder import Folder
from tidemill.sources.merge_target import MergeTarget
from tidemill.sources.namespace import Namespace
from tidemill.sources.table import Table
from tidemill.streaming.batches import StreamConfig
from tidemill.streaming.tables import merge_stream
from tidemill.workspace import resolve_work_folder

SCHEMA = datasets.SCHEMAS["specimens"]
NAMESPACE, TABLE = "botany", "specimens"
WORK_BRANCH = "etl_dev"

# The correction that the jobs apply: specimens of this species and sepal width get this sepal length.
SPECIES = "setosa"
SEPAL_WIDTH = 3.5
CORRECTED_LENGTH = 5.55
MERGE_RULES = MergeRules(
    on=["species", "petal_length"],
    assign=["sepal_length", "source"],
    sequence="update_id",
)


def needs_correction() -> Column:
    return (col("species") == SPECIES) & (col("sepal_width") == SEPAL_WIDTH)


def versioned_table_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load, correct, evolve and upsert into the table, delete a species on a branch, and return main after merging it.

    Each stage is one atomic commit, so readers never see partial results and earlier versions stay readable.
    Superseded updates are written to ``superseded_updates``. A rerun restarts from the initial load.
    """
    table, _ = run_stages(spark, data_dir, resolve_work_folder(spark, work_dir))
    return table.read()


def versioned_table_time_travel(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all stages, then time travel to each stage's version and report its columns and counts.

    Demonstrates that later commits, including schema changes, do not affect earlier versions.
    """
    table, versions = run_stages(spark, data_dir, resolve_work_folder(spark, work_dir))
    return reduce(
        DataFrame.union,
        (
            _summarise_stage(stage, table.read(version))
            for stage, version in versions.items()
        ),
    )


def run_stages(
    spark: SparkSession, data_dir: str, work_dir: str
) -> tuple[Table, dict[str, int]]:
    """Commit every stage of the versioned-table job and return the main branch and a stage-to-version mapping."""
    main = _table(spark, work_dir)
    versions = {
        "loaded": main.save(
            datasets.read(spark, data_dir, "specimens"), partition_by="species"
        ),
        "updated": _apply_correction(main),
        "evolved": _evolve_schema(main),
        "merged": _merge_updates(main, data_dir, work_dir),
        "branch": main.fork(WORK_BRANCH).drop_partitions(SPECIES),
        "main_before": main.head().number,
        "main_after": main.merge_branch(WORK_BRANCH),
    }
    return main, versions


def table_lifecycle(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create, load, replace, reload and drop a catalog table, reporting its existence and row count at each stage.

    The namespace name is derived from the work folder, so a rerun drops catalog entries left by an interrupted run.
    Each run uses its own data folder, so DROP only removes files written by that run.
    """
    folder = Folder(spark, resolve_work_folder(spark, work_dir)).path
    namespace = f"{NAMESPACE}_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
    table_name = f"{namespace}.{TABLE}"
    location = f"{folder}/{NAMESPACE}_{uuid.uuid4().hex}".replace("'", r"\'")
    create_table_sql = f"CREATE TABLE {table_name} ({SCHEMA}) USING parquet"
    specimens = datasets.read(spark, data_dir, "specimens")
    report = []

    def record_table_state(stage: str) -> None:
        exists = spark.catalog.tableExists(table_name)
        row_count = spark.table(table_name).count() if exists else None
        report.append({"stage": stage, "table_exists": exists, "row_count": row_count})

    if spark.catalog.databaseExists(namespace):
        spark.sql(f"ALTER NAMESPACE {namespace} SET LOCATION '{location}'")
        if spark.catalog.tableExists(table_name):
            spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{location}/{TABLE}'")
    spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{location}'")
    try:
        spark.sql(create_table_sql)
        record_table_state("created")
        specimens.write.insertInto(table_name)
        record_table_state("loaded")
        spark.sql(f"DROP TABLE {table_name}")
        spark.sql(create_table_sql)
        record_table_state("replaced")
        specimens.write.insertInto(table_name)
        record_table_state("reloaded")
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    record_table_state("dropped")
    return spark.createDataFrame(pa.Table.from_pylist(report))


def partitioned_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the specimens and then the updates to a table partitioned by species, and count rows per partition.

    Appends add files without rewriting existing ones. Null, empty and differently spelled species are separate
    partitions, each of which can be read independently with ``Table.read_partitions``.
    """
    table = _table(spark, work_dir)
    table.create(SCHEMA, partition_by="species")
    table.append(datasets.read(spark, data_dir, "specimens"))
    table.append(
        _read_updates(spark, data_dir).selectExpr(
            "sepal_length",
            "sepal_width_cm AS sepal_width",
            "petal_length",
            "NULL AS petal_width",
            "species",
        )
    )
    counts = F.count("*").alias("row_count"), F.count("petal_width").alias(
        "with_petal_width"
    )
    return table.read().groupBy("species").agg(*counts)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows and columns of the specimens dataset."""
    return datasets.read(spark, data_dir, "specimens")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of specimens."""
    return datasets.read(spark, data_dir, "specimens").agg(
        F.count("*").alias("row_count")
    )


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct species."""
    return datasets.read(spark, data_dir, "specimens").agg(
        F.count_distinct("species").alias("species_count")
    )


def limit_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` specimens, sorted by all columns with nulls last."""
    specimens = datasets.read(spark, data_dir, "specimens")
    return ranking.first_rows(
        specimens, [asc_nulls_last(name) for name in specimens.columns], count
    )


def update_where(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Commit the sepal length correction and return the table with a ``was_updated`` flag.

    Rows with a null species or sepal width do not match. Duplicate rows represent separate specimens and are
    preserved.
    """
    table = _import_specimens_table(spark, data_dir, work_dir)
    _apply_correction(table)
    return table.read().withColumn("was_updated", mutations.is_true(needs_correction()))


def delete_where(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    species: str = SPECIES,
) -> DataFrame:
    """Delete one species from the table and return the remaining rows.

    The name must match exactly, so rows with a null or differently spelled species are retained.
    """
    table = _import_specimens_table(spark, data_dir, work_dir)
    statements.delete(table, col("species") == species)
    return table.read()


def merge_into(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the updates into the evolved table in one commit, recording each row's merge outcome.

    The merge key is species and petal length; null keys never match. Matched rows take the sepal length and
    source of their latest update, and unmatched updates are inserted as full rows. Superseded updates are
    written to ``superseded_updates``.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    table = _import_specimens_table(spark, data_dir, work_dir)
    _evolve_schema(table)
    table.add_column("outcome", "string")
    _merge_updates(table, data_dir, work_dir)
    return table.read()


def merge_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the merge source by counting the matched target rows and conflicting updates for each update.

    The verdict is 'null_key', 'insert', 'update' or 'ambiguous'. Ambiguous updates would fail a
    strict merge.
    """
    updates = datasets.read(spark, data_dir, "specimen_updates")
    return mutations.check_merge_source(
        datasets.read(spark, data_dir, "specimens"), updates, MERGE_RULES
    )


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens with a new ``source`` column that is null for existing rows."""
    return table_scan(spark, data_dir).withColumn("source", lit(None).cast("string"))


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens with ``sepal_width`` renamed to ``sepal_width_cm``."""
    return table_scan(spark, data_dir).withColumnRenamed(
        "sepal_width", "sepal_width_cm"
    )


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the specimens without ``petal_width``, which is pruned from the file scan."""
    return table_scan(spark, data_dir).drop("petal_width")


def schema_evolution_read(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read batches written before and after a schema change. A dropped and re-added column reads as null.

    Schema changes are metadata-only operations on the table's log, so their cost does not depend on table
    size.
    """
    table = _import_specimens_table(spark, data_dir, work_dir)
    _evolve_schema(table)
    table.append(_read_updates(spark, data_dir).drop("update_id"))
    table.add_column("petal_width", "double")
    return table.read()


def stream_merge_into(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the update stream into the partitioned table. The result is independent of micro-batch boundaries.

    The highest ``update_id`` per species and petal length takes precedence, regardless of arrival order. Each
    unmatched key inserts one row, as does each update with a null in its key.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    table = MergeTarget(spark, f"{work_dir}/merged_{TABLE}", MERGE_RULES)
    evolved_specimens = datasets.read(spark, data_dir, "specimens").selectExpr(
        "sepal_length",
        "sepal_width AS sepal_width_cm",
        "petal_length",
        "species",
        "string(NULL) AS source",
    )
    table.load_once(evolved_specimens, partition_by="species")
    updates = datasets.read_stream(spark, data_dir, "specimen_updates")
    merge_stream(
        updates, table, StreamConfig(f"{work_dir}/progress")
    ).awaitTermination()
    return table.read()


def _table(spark: SparkSession, work_dir: str | None) -> Table:
    return (
        Namespace(spark, f"{resolve_work_folder(spark, work_dir)}/{NAMESPACE}")
        .create_if_missing()
        .table(TABLE)
    )


def _import_specimens_table(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> Table:
    table = _table(spark, work_dir)
    table.adopt(datasets.dataset_path(data_dir, "specimens"), SCHEMA)
    return table


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read(spark, data_dir, "specimen_updates").distinct()


def _apply_correction(table: Table) -> int:
    return statements.update(
        table, needs_correction(), {"sepal_length": lit(CORRECTED_LENGTH)}
    )


def _evolve_schema(table: Table) -> int:
    table.add_column("source", "string")
    table.rename_column("sepal_width", "sepal_width_cm")
    return table.drop_column("petal_width")


def _merge_updates(table: Table, data_dir: str, work_dir: str) -> int:
    superseded_table = Table(table.spark, f"{work_dir}/superseded_updates")
    return statements.merge(
        table,
        datasets.read(table.spark, data_dir, "specimen_updates"),
        MERGE_RULES,
        superseded_table,
    )


def _summarise_stage(stage: str, df: DataFrame) -> DataFrame:
    new_batch_count = (
        count_if(col("source") == "new_batch") if "source" in df.columns else lit(None)
    )
    return df.agg(
        lit(stage).alias("stage"),
        lit(",".join(sorted(df.columns))).alias("column_names"),
        F.count("*").alias("row_count"),
        F.count_distinct("species").alias("species_count"),
        count_if(col("sepal_length") == CORRECTED_LENGTH).alias("marked_count"),
        new_batch_count.cast("bigint").alias("new_batch_count"),
    )
