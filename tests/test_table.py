"""Tests for stored tables: atomic commits, time travel, schema evolution, partitioning and branching."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, raise_error

from tests.support.tables import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_rows,
    write_dataset,
)
from tidemill.operators.mutations import MergeRules
from tidemill.plans import specimens
from tidemill.sources import keyed_table, statements
from tidemill.sources import table as table_module
from tidemill.sources.keyed_table import AggregateTable
from tidemill.sources.merge_target import MergeTarget
from tidemill.sources.table import Table

SCHEMA = "n bigint, kind string"
ROWS = [(1, "a"), (2, "a"), (3, "A"), (4, ""), (5, None)]
RULES = MergeRules(on=["n"], assign=["kind"], sequence="id")


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.save(create_df(spark, ROWS, SCHEMA), partition_by="kind")
    return table


def get_input_files(df):
    return {file for (file,) in collect_rows(df.select(input_file_name()))}


def test_partition_filter_prunes_other_partitions(table):
    for file in get_input_files(table.read()) - get_input_files(
        table.read().filter("n < 3")
    ):
        with open(file.removeprefix("file://"), "wb") as pruned_file:
            pruned_file.write(b"deliberately not Parquet")
    assert_rows_equal(table.read().filter("kind = 'a'"), ROWS[:2])


def test_read_partitions_scans_only_requested_partitions_including_null(table):
    for partition_values, expected in [
        ((None,), ROWS[4:]),
        (("a", "", "unknown"), [*ROWS[:2], ROWS[3]]),
    ]:
        df = table.read_partitions(*partition_values)
        assert_rows_equal(df, expected)
        assert len(df.inputFiles()) == len(get_input_files(df))


def test_table_lifecycle_cleans_up_catalog_after_interrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    initial_databases = spark.catalog.listDatabases()
    original_sql = spark.sql
    with monkeypatch.context() as patch:
        patch.setattr(
            spark,
            "sql",
            lambda query: query.startswith("DROP NAMESPACE botany")
            or original_sql(query),
        )
        specimens.table_lifecycle(spark, awkward_dir, tmp_path)
    assert spark.catalog.listDatabases() != initial_databases
    rerun_df = specimens.table_lifecycle(spark, awkward_dir, tmp_path)
    assert_rows_equal(
        rerun_df, collect_rows(specimens.table_lifecycle(spark, awkward_dir))
    )
    assert spark.catalog.listDatabases() == initial_databases


def test_update_rewrites_only_affected_partition_and_preserves_previous_version(table):
    initial_files = get_input_files(table.read())
    statements.update(table, col("n") == 1, {"n": col("n") * 10})
    assert_rows_equal(table.read(), [(10, "a"), *ROWS[1:]])
    assert_rows_equal(table.read(1), ROWS)
    assert len(initial_files - get_input_files(table.read())) == 1


def test_update_can_move_row_to_another_partition(table):
    statements.update(
        table, col("kind") == "A", {"kind": lit("a"), "n": F.ascii("kind")}
    )
    assert_rows_equal(
        table.read().filter("kind = 'a'"), [(1, "a"), (2, "a"), (65, "a")]
    )
    statements.delete(table, col("kind") == "a")
    assert_rows_equal(table.read(), ROWS[3:])


def test_change_exceeding_partition_limit_rewrites_full_table(table, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_LISTED_PARTITIONS", 1)
    statements.delete(table, col("n") > 2)
    assert_rows_equal(table.read(), ROWS[:2])
    assert len(table.head().batches) == 1


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    with pytest.raises(Exception, match="stopped midway"):
        statements.update(
            table, col("n") > 3, {"n": raise_error(lit("stopped midway"))}
        )
    assert_rows_equal(Table(spark, str(tmp_path)).read(), ROWS)


def test_table_path_is_not_treated_as_glob_pattern(spark, tmp_path):
    path = f"{tmp_path}/work [1] {{a,b}} 100%"
    Table(spark, path).save(create_df(spark, ROWS, SCHEMA), partition_by="kind")
    assert_rows_equal(Table(spark, path).read(), ROWS)
    assert Table(spark, path).history().count() == 1


def test_schema_evolution_is_metadata_only_and_filters_stay_correct(spark, table):
    initial_files = get_input_files(table.read())
    table.drop_column("n")
    table.add_column("n", "double")
    table.rename_column("kind", "sort")
    assert get_input_files(table.read()) == initial_files
    table.append(create_df(spark, [(1.0, "a")], "n double, sort string"))
    assert_rows_equal(
        table.read().filter("n IS NULL"), [(kind, None) for _, kind in ROWS]
    )
    assert_rows_equal(table.read().filter("n = 1 AND sort = 'a'"), [("a", 1.0)])
    assert table.read(1).dtypes == [("n", "bigint"), ("kind", "string")]


def test_rejects_invalid_operations(spark, table, tmp_path):
    for operation in (
        lambda: table.add_column("n", "int"),
        lambda: table.rename_column("n", "kind"),
        lambda: table.drop_column("missing"),
        lambda: table.drop_column("kind"),
        lambda: table.append(spark.range(1)),
    ):
        with pytest.raises(ValueError):
            operation()
    for operation in (
        lambda: table.read(9),
        table.on_branch("nowhere").read,
        Table(spark, f"{tmp_path}/none").read,
    ):
        with pytest.raises(LookupError):
            operation()


def test_branch_is_isolated_until_merged_and_can_be_merged_again(table):
    branch = table.fork("work")
    statements.delete(branch, col("kind") == "a")
    assert_rows_equal(table.read(), ROWS)
    assert table.merge_branch("work") == table.merge_branch("work")
    assert_rows_equal(table.read(), ROWS[2:])
    statements.delete(branch, col("n") == 3)
    table.merge_branch("work")
    assert_rows_equal(table.read(), ROWS[3:])
    assert_rows_equal(
        table.history()
        .select("version", "parent", "merged_from", "branch")
        .filter("version <= 4"),
        [
            (1, None, None, "main"),
            (2, 1, None, "work"),
            (3, 2, None, "work"),
            (4, 1, 3, "main"),
        ],
    )


def test_merge_on_non_partition_key_rejects_duplicate_matches_unless_quarantined(
    spark, table, tmp_path
):
    updates_df = create_df(
        spark,
        [(1, 3, "old"), (2, 3, "new"), (3, 9, "x"), (4, 9, "y")],
        f"id int, {SCHEMA}",
    )
    with pytest.raises(ValueError, match="same rows"):
        statements.merge(table, updates_df, RULES, None)
    quarantine_table = Table(spark, f"{tmp_path}/losers")
    statements.merge(table, updates_df, RULES, quarantine_table)
    assert_rows_equal(
        table.read(), [*ROWS[:2], (3, "new"), *ROWS[3:], (9, "x"), (9, "y")]
    )
    assert_rows_equal(quarantine_table.read(), [(1, 3, "old")])


def test_aggregate_table_compacts_later_batches_without_rewriting_initial_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_BATCHES", 3)
    table = AggregateTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    table.upsert(spark.range(20_000).withColumn("n", lit(1)))
    initial_batch = table.head().batches[0]
    for _ in range(5):
        table.upsert(spark.range(2).withColumn("n", lit(1)))
        assert (
            len(table.head().batches) <= 3 and table.head().batches[0] == initial_batch
        )
    assert_rows_equal(table.read().filter("id < 3"), [(0, 6), (1, 6), (2, 1)])
    table.compact()
    assert "Exchange" not in get_executed_plan(table.read().filter("id < 3"))
    assert_rows_equal(table.read().agg(count("*"), F.sum("n")), [(20_000, 20_010)])


def test_fully_overwritten_batches_are_dropped_from_latest_version(table):
    for _ in range(3):
        statements.update(table, col("kind") == "a", {"n": col("n") + 10})
    assert len(table.head().batches) == 2
    assert_rows_equal(table.read(), [(31, "a"), (32, "a"), *ROWS[2:]])


def test_merge_target_defers_rewrites_until_compaction(spark, tmp_path):
    rules = MergeRules(on=["kind"], assign=["n"], sequence="id")
    target = MergeTarget(spark, str(tmp_path), rules, max_delta_share=100)
    target.load_once(create_df(spark, ROWS, SCHEMA), partition_by="kind")
    first_batch_df = create_df(
        spark, [(5, 50, "a"), (6, 60, "b"), (7, 70, None)], f"id bigint, {SCHEMA}"
    )
    late_batch_df = create_df(
        spark,
        [(1, 10, "a"), (2, 20, "b"), (7, 70, None), (3, 30, "A")],
        f"id bigint, {SCHEMA}",
    )
    expected = [
        (50, "a"),
        (50, "a"),
        (30, "A"),
        (4, ""),
        (5, None),
        (60, "b"),
        (70, None),
    ]

    target.merge(first_batch_df)
    target.merge(late_batch_df)
    assert target.rows.head().number == 1
    assert_rows_equal(target.read(), expected)
    target.settle()
    assert "Join" not in get_executed_plan(target.read())
    assert_rows_equal(target.read(), expected)
    target.merge(late_batch_df)
    assert_rows_equal(target.read(), expected)


def test_specimen_stages_end_to_end(spark, tmp_path):
    initial_rows = [
        (5.1, 3.5, 1.4, 0.2, "setosa"),
        (5.0, 3.5, 1.3, 0.3, "setosa"),
        (4.9, 3.0, 1.4, 0.2, "setosa"),
    ]
    initial_rows += [
        (6.1, 2.9, 4.7, 1.4, "versicolor"),
        (6.3, 2.8, 4.7, 1.8, "virginica"),
        (6.5, 3.0, 5.8, 2.2, "virginica"),
    ]
    updates = [
        (1, 7.1, 3.3, 4.7, "virginica", "new_batch"),
        (2, 5.2, 2.4, 3.1, "hybrid", "new_batch"),
    ]
    write_dataset(tmp_path, "specimens", initial_rows)
    write_dataset(tmp_path, "specimen_updates", updates)
    table, stage_versions = specimens.run_stages(
        spark, str(tmp_path), f"{tmp_path}/work"
    )

    row_counts = {
        stage: table.read(version).count() for stage, version in stage_versions.items()
    }
    assert list(row_counts.values()) == [6, 6, 6, 7, 4, 7, 4]
    for stage, expected_lengths in ("loaded", [(5.1,), (5.0,)]), (
        "updated",
        [(5.55,), (5.55,)],
    ):
        assert_rows_equal(
            table.read(stage_versions[stage])
            .filter(specimens.needs_correction())
            .select("sepal_length"),
            expected_lengths,
        )
    assert_rows_equal(
        table.read().filter("source = 'new_batch'"),
        [(7.1, 2.8, 4.7, "virginica", "new_batch"), updates[1][1:]],
    )
