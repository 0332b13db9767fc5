"""CSV readers and writers that round-trip values losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tidemill.sources.table import Table

# RFC 4180 quoting. An empty field is null and a quoted empty field is the empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CORRUPT_RECORD_COLUMN = "unfit_line"


def write_delimited(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write a DataFrame as CSV to a new directory, with a header in each file."""
    df.write.options(**CSV_OPTIONS).csv(path, lineSep=line_sep)


def read_delimited(
    spark: SparkSession, path: str, schema: str, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files with an explicit schema, keeping corrupt records as raw text in ``unfit_line``.

    Values may contain line breaks, so files are not splittable: supply large datasets as many files.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path,
        schema=f"{schema}, {CORRUPT_RECORD_COLUMN} string",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # The default nullValue also turns quoted empty fields into null, so use a sentinel that no file contains.
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        lineSep=line_sep,
    )


def stage_delimited(
    path: str,
    schema: str,
    view: str,
    staging: Table,
    quarantine: Table,
    line_sep: str = "\n",
) -> DataFrame:
    """Stage CSV files, quarantine corrupt records, and register the valid rows as the temp view ``view``.

    Staging parses every column once. If the files were queried directly, column pruning would mean
    that only the columns used by each query are validated.
    """
    staging.save(read_delimited(staging.spark, path, schema, line_sep))
    records = staging.read()
    quarantine.save(records.select(CORRUPT_RECORD_COLUMN).dropna())
    records.filter(isnull(CORRUPT_RECORD_COLUMN)).drop(
        CORRUPT_RECORD_COLUMN
    ).createOrReplaceTempView(view)
    return staging.spark.table(view)
