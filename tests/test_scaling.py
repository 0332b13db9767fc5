"""Scalability tests: skew handling, scan pruning and avoiding Cartesian joins."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    last,
    spark_partition_id,
    when,
)

from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
)
from tidemill.operators import joins, ranking
from tidemill.operators.joins import fan_out_join, lookup_join
from tidemill.operators.sequences import numbered, with_running_columns
from tidemill.plans import (
    employees,
    graph,
    history,
    history_sql,
    specimens,
    specimens_sql,
    todos,
    uploads,
    uploads_sql,
    vaults,
)
from tidemill.sources.table import Table
from tidemill.workspace import get_shared_folder

ROW_COUNT = 30_000


@pytest.fixture
def cluster_like(spark):
    """Return a session that plans as it would for large inputs: many shuffle partitions and no auto-broadcast."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(name, value)
    return session


def create_skewed_data(session, hot_key="0"):
    """Create a DataFrame in which half of the rows share the same key and time."""
    return session.range(ROW_COUNT, numPartitions=8).selectExpr(
        "id",
        f"if(id % 2 = 0, {hot_key}, id % 997) AS key",
        "if(id % 2 = 0, 5, id % 11) AS at",
        "md5(string(id)) AS text",
    )


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.select("*", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_running_columns_match_window_functions_and_split_hot_key(
    cluster_like, hot_key
):
    df = create_skewed_data(cluster_like, hot_key)
    sparse_col = when(col("id") % 7001 == 4, col("text"))
    result_df = with_running_columns(
        df,
        ["key"],
        ["at", "id"],
        previous={"before": sparse_col},
        totals={"total": col("at")},
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    previous_value = last(sparse_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_rows_equal(
        result_df,
        collect_rows(df.select("*", previous_value, F.sum("at").over(window))),
    )
    assert largest_task_share(result_df) < 0.15


def test_global_row_numbering_is_distributed_across_tasks(cluster_like):
    result_df = numbered(create_skewed_data(cluster_like), ["at", "id"], "no").select(
        "at", "id", "no"
    )
    assert [row[-1] for row in sorted(collect_rows(result_df))] == list(
        range(1, ROW_COUNT + 1)
    )
    assert largest_task_share(result_df) < 0.2


def test_lookup_join_against_aggregate_splits_hot_key(cluster_like):
    df = create_skewed_data(cluster_like)
    result_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(result_df)
    assert largest_task_share(result_df) < 0.15


def test_fan_out_join_salts_hot_key_and_matches_inner_join(cluster_like):
    df = create_skewed_data(cluster_like)
    members_df = cluster_like.range(1500).selectExpr("id % 500 AS key", "id AS member")
    result_df = fan_out_join(df, members_df, ["key"], "id")
    assert_rows_equal(
        result_df.select("id", "member"),
        collect_rows(df.join(members_df, "key").select("id", "member")),
    )
    assert largest_task_share(result_df) < 0.15


@pytest.mark.parametrize("limit", [3, joins.MAX_BROADCAST_ROWS])
def test_latest_matching_broadcasts_keys_only_within_limit(
    cluster_like, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = create_skewed_data(cluster_like, "NULL")
    condition = col("at") == 5
    result_df = ranking.latest_matching(df, ["key"], ["id"], condition)
    assert_rows_equal(
        result_df,
        collect_rows(ranking.latest_per_key(df, ["key"], ["id"]).filter(condition)),
    )
    assert ("Broadcast" in get_executed_plan(result_df)) == (limit > 3)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_lookup_join_distributes_highly_compressible_duplicates(
    cluster_like, hot_key
):
    cluster_like.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    df = create_skewed_data(cluster_like, hot_key).select("key")
    lookup_df = cluster_like.range(500).selectExpr("id AS key", "-id")
    result_df = joins.salted_lookup_join(df, lookup_df, ["key"], small=False)
    assert_rows_equal(result_df, collect_rows(df.join(lookup_df, "key", "left")))
    assert largest_task_share(result_df) < 0.2


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (specimens.merge_into, specimens_sql.MERGED_SPECIMENS),
        (specimens.stream_merge_into, specimens_sql.TABLE_AFTER_UPDATE_FEED),
        (history.branch_merge_conflicts, history_sql.MERGE_CONFLICTS),
        (uploads.object_sink, uploads_sql.STORED_OBJECTS),
    ],
    ids=["merge", "merge feed", "conflicts", "objects"],
)
def test_jobs_match_sql_with_broadcast_disabled(
    cluster_like, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(job(cluster_like, awkward_dir), sql, awkward_dir)


def test_write_splits_skewed_partition_and_keeps_small_partition_in_one_file(
    cluster_like, tmp_path
):
    cluster_like.conf.set(
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "false"
    )
    table = Table(cluster_like, str(tmp_path))
    table.save(
        create_skewed_data(cluster_like).selectExpr(
            "if(key = 1, 'rare', 'hot') AS kind"
        ),
        partition_by="kind",
    )
    file_row_counts = collect_rows(
        table.read()
        .withColumn("file", input_file_name())
        .groupBy("kind", "file")
        .count()
    )
    assert [kind for kind, _, _ in file_row_counts].count("rare") == 1
    assert max(row_count for _, _, row_count in file_row_counts) < 0.5 * ROW_COUNT


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    assert "EqualTo(emp_id,2)" in get_executed_plan(
        employees.partition_key_lookup(spark, awkward_dir)
    )
    assert "emp_email" not in get_executed_plan(
        employees.sum_by_key(spark, awkward_dir)
    )
    assert "files#" not in get_executed_plan(uploads.session_gate(spark, awkward_dir))


def test_read_as_of_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* 1, Partial",
        get_executed_plan(history.read_as_of(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [
        specimens.merge_source_check,
        history.version_history,
        history.branch_species_counts,
        history.branch_merge_conflicts,
        todos.todo_daily_backlog,
        uploads.client_sessions,
        vaults.bulk_time_codes,
        graph.graph_edges,
        graph.extract_graph,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_avoid_python_udfs_and_cartesian_joins(spark, awkward_dir, job):
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop",
        get_executed_plan(job(spark, awkward_dir)),
    )


def test_code_expiry_report_reshuffles_only_rows_with_shared_key(spark, awkward_dir):
    plan = get_executed_plan(vaults.code_expiry_report(spark, awkward_dir)).split(
        "== Initial Plan =="
    )[0]
    shuffle_subplan = plan[
        re.search(r"Exchange hashpartitioning\(event_id#\w+, _shared_key", plan).end() :
    ]
    assert "Filter isnotnull(_shared_key" in shuffle_subplan
    assert "aesDecrypt" in plan and "aesDecrypt" not in shuffle_subplan


def test_shared_folder_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, col("id"), keys_df, col("id")
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 200_000 - unmatched_df.count() == candidates_df.count() < 20_100


def test_group_totals_and_sharded_lookup_join_distribute_hot_key(spark):
    session = spark.newSession()
    settings = {
        "shuffle.partitions": 32,
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
    }
    for setting, value in settings.items():
        session.conf.set(f"spark.sql.{setting}", value)
    df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    key_counts_df = df.groupBy("key").agg(count("*").alias("n"))
    totals_df = joins.with_group_totals(df, ["key"], "id", n=count("*"))
    for result_df in totals_df, joins.sharded_lookup_join(
        df, key_counts_df, ["key"], "id"
    ):
        assert_rows_equal(
            result_df.groupBy("n").count(), [(1, 20_000), (10_000, 10_000)]
        )
        assert (
            result_df.groupBy(spark_partition_id(), "n")
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 3000
        )
