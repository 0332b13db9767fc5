"""Tests for querying and replacing a namespace of tables."""

import pytest
from pyspark.sql.functions import lit

from tests.support.tables import assert_rows_equal
from tidemill.sources.keyed_table import KeyedTable
from tidemill.sources.namespace import Namespace


@pytest.fixture
def namespace(spark, tmp_path):
    namespace = Namespace(spark, str(tmp_path)).create_if_missing()
    namespace.table("plain").save(spark.range(3))
    for num_rows in 1, 2:
        KeyedTable(spark, f"{tmp_path}/keyed", ["id"], ["n"]).upsert(
            spark.range(num_rows).withColumn("n", lit(num_rows))
        )
    return namespace


def test_sql_deduplicates_keyed_table_opened_by_path(spark, namespace):
    namespace.use()
    assert_rows_equal(
        spark.sql("SELECT id, n FROM plain LEFT JOIN keyed USING (id)"),
        [(0, 2), (1, 2), (2, None)],
    )


def test_replace_clears_tables_but_preserves_version_history(spark, namespace):
    assert not namespace.replace().tables()
    table = namespace.table("plain")
    table.append(spark.range(7, 8).toDF("other"))
    assert_rows_equal(table.read(), [(7,)])
    assert table.read(1).count() == 3
