"""Jobs that load the employee table from a write log and query it. The primary key is (id, department)."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tidemill.functions.time import utc_date
from tidemill.operators import upserts
from tidemill.operators.encryption import encrypt_columns
from tidemill.operators.ranking import latest_matching, latest_per_key
from tidemill.sources import datasets
from tidemill.sources.keyed_table import KeyedTable
from tidemill.sources.namespace import Namespace
from tidemill.sources.table import Table
from tidemill.streaming.batches import StreamConfig
from tidemill.streaming.tables import upsert_stream
from tidemill.workspace import spooled, resolve_work_folder

NAMESPACE, TABLE = "staff", "employees"
KEY = ["emp_id", "emp_dept"]
WRITE_ORDER = ["written_at", "write_id"]
COLUMNS = [*KEY, "emp_name", "emp_salary", "emp_email", "emp_phone"]
ENCRYPTED_COLUMN_NAMES = {"emp_email": "email_sealed", "emp_phone": "phone_sealed"}
EMAIL_RESET_AT = datetime(2025, 3, 16, tzinfo=timezone.utc)


def employee_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    """Return the employee table. Rows are versioned by write time and id, so stale writes never overwrite them."""
    return KeyedTable(spark, f"{work_dir}/{NAMESPACE}/{TABLE}", KEY, WRITE_ORDER)


def keyed_table_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the table from the full write log and return its rows.

    The latest write per key replaces the whole row, including nulls. Writes with a null key are
    quarantined in ``rejected_writes`` with a reason.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    Namespace(spark, f"{work_dir}/{NAMESPACE}").replace()
    writes = _read_writes(spark, data_dir)
    table = employee_table(spark, work_dir)
    table.create(datasets.SCHEMAS["employee_writes"])
    _reset_emails(table)
    Table(spark, f"{work_dir}/rejected_writes").save(
        upserts.rejected_writes(writes, KEY)
    )
    table.upsert(upserts.accepted_writes(writes, KEY))
    return table.read().select(*COLUMNS)


def keyed_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the log's daily batches in date order, and report how many keys each one inserted and overwrote.

    Each day is one commit, containing only writes that are newer than any existing row for their key. Replaying
    a batch is therefore idempotent: nothing is written, and all its keys are reported as overwritten.
    """
    writes = _read_writes(spark, data_dir)
    batch_date = utc_date("written_at")
    table = employee_table(
        spark, resolve_work_folder(spark, work_dir)
    ).create_if_missing(writes.schema)
    accepted = upserts.accepted_writes(writes, KEY)
    initial_row_count = table.read().count()
    compared = upserts.compare_batches(
        accepted, table.rows_for(accepted), KEY, WRITE_ORDER, batch_date
    )
    compared = spooled(compared.hint("rebalance", "batch"), partition_by="batch")
    for (date,) in sorted(compared.filter("wins").select("batch").distinct().collect()):
        table.append(
            compared.filter(col("wins") & (col("batch") == date)).select(
                *writes.columns
            )
        )
    report = upserts.batch_report(
        writes, compared, KEY, "write_id", batch_date, initial_row_count
    )
    return report.withColumnRenamed("batch", "batch_date")


def stored_table_lookups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Look up the employee that each write refers to, loading the table first if it is missing or empty."""
    work_dir = resolve_work_folder(spark, work_dir)
    table = Namespace(spark, f"{work_dir}/{NAMESPACE}").table(TABLE)
    if table.is_empty():
        keyed_table_load(spark, data_dir, work_dir)
    return look_up_employees(table, _read_writes(spark, data_dir), "write_id")


def look_up_employees(
    table: Table, lookups: DataFrame, lookup_id_col: str
) -> DataFrame:
    """Return the match count, total and maximum salary, and first match in key order for each distinct lookup.

    A lookup matches on the full primary key if present, falling back to ``emp_id`` and then ``emp_name``.
    """
    lookup_type_sql = "CASE WHEN emp_id IS NULL THEN 'name' WHEN emp_dept IS NULL THEN 'id' ELSE 'key' END AS lookup_by"
    requests = spooled(
        lookups.selectExpr(
            lookup_id_col,
            lookup_type_sql,
            "bigint(emp_id) AS emp_id",
            "emp_dept",
            "emp_name",
        ).distinct()
    )
    aggregates = (
        count("*").alias("row_count"),
        F.sum("emp_salary").alias("sum_salary"),
        F.max("emp_salary").alias("max_salary"),
        F.min(struct(*COLUMNS)).alias("first"),
    )
    results_by_type = [
        upserts.resolve_lookups(
            requests.filter(col("lookup_by") == lookup_type),
            table.read(),
            join_keys,
            *aggregates,
        )
        for lookup_type, join_keys in {
            "key": KEY,
            "id": ["emp_id"],
            "name": ["emp_name"],
        }.items()
    ]
    results = reduce(DataFrame.unionByName, results_by_type).fillna(0, ["row_count"])
    return results.select(
        lookup_id_col, "lookup_by", "row_count", "sum_salary", "max_salary", "first.*"
    )


def drop_and_readd_column(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    reset_at: datetime = EMAIL_RESET_AT,
) -> DataFrame:
    """Load the writes before ``reset_at``, drop and re-add the email column, then upsert the remaining writes.

    Rows from before the reset keep their other values but have a null email: re-adding a column does not restore its data.
    """
    writes = upserts.accepted_writes(_read_writes(spark, data_dir), KEY)
    table = employee_table(spark, resolve_work_folder(spark, work_dir))
    table.create(writes.schema)
    table.upsert(writes.filter(col("written_at") < reset_at))
    _reset_emails(table)
    table.upsert(writes.filter(col("written_at") >= reset_at))
    return table.read().select(*COLUMNS)


def stream_keyed_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the write log into the table as a stream, handling late and duplicate writes.

    Each row includes the time and id of its latest write. Writes with a null key go to ``rejected_writes``.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    writes = datasets.read_stream(spark, data_dir, "employee_writes")
    table = employee_table(spark, work_dir).create_if_missing(writes.schema)
    rejected_table = Table(spark, f"{work_dir}/rejected_writes")
    upsert_stream(
        writes, table, rejected_table, KEY, StreamConfig(f"{work_dir}/progress")
    ).awaitTermination()
    return table.read().select(*COLUMNS, "write_id", "written_at")


def encrypt_contact_details(
    writes: DataFrame, key: bytes, work_dir: str | None = None
) -> DataFrame:
    """Save the write log with emails and phone numbers encrypted, and return the ciphertexts and their sizes."""
    table = Table(
        writes.sparkSession,
        f"{resolve_work_folder(writes.sparkSession, work_dir)}/sealed_writes",
    )
    table.save(encrypt_columns(writes.distinct(), ENCRYPTED_COLUMN_NAMES, key))
    size_exprs = (
        "length(email_sealed) AS email_bytes",
        "length(phone_sealed) AS phone_bytes",
    )
    return table.read().selectExpr(
        "write_id", *ENCRYPTED_COLUMN_NAMES.values(), *size_exprs
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the employee id and name from every row."""
    return _load_employees(spark, data_dir).select("emp_id", "emp_name")


def filter_equals(
    spark: SparkSession, data_dir: str, name: str = "Zofemi Dravulek"
) -> DataFrame:
    """Return the rows whose current name equals ``name``. Overwritten names do not match."""
    writes = upserts.accepted_writes(_read_writes(spark, data_dir), KEY)
    return latest_matching(writes, KEY, WRITE_ORDER, col("emp_name") == name).select(
        *COLUMNS
    )


def partition_key_lookup(
    spark: SparkSession, data_dir: str, emp_id: int = 2
) -> DataFrame:
    """Return the rows for one employee. The key filter is pushed down to the write log scan."""
    return _load_employees(spark, data_dir).filter(col("emp_id") == emp_id)


def filter_conjunction(
    spark: SparkSession, data_dir: str, emp_id: int = 1, emp_dept: str = "Software"
) -> DataFrame:
    """Return the row with the given primary key."""
    return _load_employees(spark, data_dir).filter(
        (col("emp_id") == emp_id) & (col("emp_dept") == emp_dept)
    )


def count_and_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the maximum salary."""
    return _load_employees(spark, data_dir).agg(
        count("*").alias("row_count"), F.max("emp_salary").alias("max_salary")
    )


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum salary."""
    return count_and_max(spark, data_dir).select("max_salary")


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department count and total salary per employee."""
    aggregates = count("*").alias("departments"), F.sum("emp_salary").alias(
        "sum_salary"
    )
    return _load_employees(spark, data_dir).groupBy("emp_id").agg(*aggregates)


def sum_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total salary per employee and department."""
    return (
        _load_employees(spark, data_dir)
        .groupBy(*KEY)
        .agg(F.sum("emp_salary").alias("sum_salary"))
    )


def _read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read(spark, data_dir, "employee_writes")


def _latest_writes(writes: DataFrame) -> DataFrame:
    return latest_per_key(writes, KEY, WRITE_ORDER)


def _load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_writes(
        upserts.accepted_writes(_read_writes(spark, data_dir), KEY)
    ).select(*COLUMNS)


def _reset_emails(table: Table) -> None:
    table.drop_column("emp_email")
    table.add_column("emp_email", "string")
