"""Helpers for writing small datasets and comparing results against expected rows or reference SQL."""

import math
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.sources.datasets import SCHEMAS


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_dataset(data_dir, name, rows):
    """Append rows to a dataset as a new Parquet file."""
    dataset_dir = Path(data_dir) / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[name]),
        dataset_dir / f"part-{uuid.uuid4().hex}.parquet",
    )
    return str(data_dir)


def read_dataset(data_dir, name):
    """Read a dataset's rows as dictionaries, deduplicated by the first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list({row[table.column_names[0]]: row for row in table.to_pylist()}.values())


def count_stored_rows(table_dir):
    """Count the physical rows in a table's Parquet files, including rows not visible to readers."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table_dir).rglob("*.parquet")
    )


def collect_rows(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.13g}")
    if isinstance(value, dict):
        return comparable(list(value.values()))
    return tuple(map(comparable, value)) if isinstance(value, list | tuple) else value


def assert_rows_equal(result, expected):
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_counts = Counter(map(comparable, collect_rows(result)))
    expected_counts = Counter(map(comparable, expected))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}\n{len(extra)} extra: {extra[:3]}"


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_rows(expected))


def get_executed_plan(df):
    """Execute a query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
