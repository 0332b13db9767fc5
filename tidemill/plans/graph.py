"""Knowledge graph jobs: extraction from text or model replies, storage, and structural checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    count_distinct,
    inline,
    lit,
)

from tidemill.operators import extraction, graph, graph_context, prose, traversal
from tidemill.operators.extraction import Extractor
from tidemill.operators.graph import EDGE_COLUMNS
from tidemill.operators.models import ModelLoader
from tidemill.sources import datasets
from tidemill.sources.commit_log import Step
from tidemill.sources.graph_store import GraphStore
from tidemill.sources.model_results import ModelResults
from tidemill.sources.table import Table
from tidemill.streaming.batches import StreamConfig
from tidemill.streaming.graph import reply_stream
from tidemill.workspace import spooled, resolve_work_folder

FIRST_LOAD_UNTIL = datetime(2025, 3, 16, tzinfo=timezone.utc)


def knowledge_graph_build(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    extractor: Extractor = extraction.by_patterns,
) -> DataFrame:
    """Extract a graph from the notes, upsert it, and return its edges with node labels and note counts.

    Reruns only process notes that are new or previously failed.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    documents = _extract_incrementally(
        _read_notes(spark, data_dir), extractor, f"{work_dir}/graph_documents"
    )
    store = GraphStore(spark, work_dir)
    store.upsert(documents)

    note_counts = (
        graph.edges(documents, "note_id")
        .groupBy(*EDGE_COLUMNS)
        .agg(count_distinct("note_id").alias("note_count"))
    )
    labelled_edges = graph.with_endpoint_attribute(
        store.edges.read().join(note_counts, EDGE_COLUMNS), store.nodes.read(), "labels"
    )
    return labelled_edges.select(
        *EDGE_COLUMNS, "src_labels", "dst_labels", "note_count"
    )


def graph_context_retrieval(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the entities each note mentions and the stored facts within two hops of them, one fact per line.

    If ``work_dir`` has no graph, one is built from the same notes. Otherwise the notes are only used as queries.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    store = GraphStore(spark, work_dir)
    if store.edges.is_empty():
        knowledge_graph_build(spark, data_dir, work_dir)
    return graph_context.build_contexts(
        _read_notes(spark, data_dir), "note_id", store.nodes.read(), store.edges.read()
    )


def prose_graph_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 'reports to', 'works on' and 'manages' relationships from each note's free text.

    Handles lists, passive voice and embedded clauses. Negated and past relationships are excluded.
    """
    return graph.edges(
        prose.by_prose(_read_notes(spark, data_dir), "note_id"), "note_id"
    ).distinct()


def extract_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract relationships with the offline pattern extractor and count their mentions per note.

    Only matches sentences of the form 'A reports to B', 'A works on B' and 'A manages B'.
    """
    edges = graph.edges(
        extraction.by_patterns(_read_notes(spark, data_dir), "note_id"), "note_id"
    )
    return edges.groupBy("note_id", *EDGE_COLUMNS).agg(
        lit(extraction.SUBJECT_TYPE).alias("src_type"),
        extraction.object_type(col("rel")).alias("dst_type"),
        count("*").cast("int").alias("mentions"),
    )


def model_graph_extraction(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_model: ModelLoader = extraction.any_verb,
    template: str = extraction.PROMPT_TEMPLATE,
) -> DataFrame:
    """Extract entities and relationships of any type from each note using a language model.

    Returns a result or error per note. Results are persisted, so reruns only process new or failed notes.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/model_graph_documents"
    return _extract_incrementally(
        datasets.read(spark, data_dir, "team_notes"),
        extraction.make_model_extractor(load_model, template),
        path,
    )


def graph_reply_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate model replies before loading, reporting malformed replies and incomplete entries.

    Models may return plain text, truncated JSON or entries with missing fields. The counts show how many
    entries a load would drop and how many missing endpoint nodes it would create.
    """
    unlisted_count = array_size(array_except(graph.endpoints(), "nodes.id"))
    validation_results = (
        _documents(spark, data_dir)
        .withColumn("unlisted_count", unlisted_count)
        .selectExpr(
            "reply_id",
            "coalesce(error, 'ok') AS status",
            "array_size(nodes) AS node_count",
            "array_size(relationships) AS edge_count",
            "dropped_count",
            "unlisted_count",
            "if(error = 'malformed', reply, NULL) AS reply",
        )
    )
    report = spooled(validation_results.distinct())
    Table(spark, f"{resolve_work_folder(spark, work_dir)}/malformed_replies").save(
        report.select("reply_id", "reply").dropna()
    )
    return report.drop("reply")


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct node id and type listed in the replies, with its reply count."""
    nodes = _documents(spark, data_dir).select("reply_id", inline("nodes"))
    typed_nodes = nodes.selectExpr(
        "reply_id", "id AS node_id", "nullif(type, '') AS node_type"
    )
    return typed_nodes.groupBy("node_id", "node_type").agg(
        count_distinct("reply_id").alias("reply_count")
    )


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct edge in the replies, with its reply count and first-seen timestamp."""
    grouped_edges = graph.edges(
        _documents(spark, data_dir), "reply_id", "replied_at"
    ).groupBy(*EDGE_COLUMNS)
    return grouped_edges.agg(
        count_distinct("reply_id").alias("reply_count"),
        F.min("replied_at").alias("first_seen_at"),
    )


def graph_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_load_until: datetime = FIRST_LOAD_UNTIL,
) -> DataFrame:
    """Load the graph from replies before ``first_load_until``, upsert the rest, and return a per-node diff.

    Nodes are merged by id and accumulate their types as labels. Missing endpoints are created, existing
    edges are skipped, and nothing is deleted.
    """
    replies = datasets.read_repartitioned(spark, data_dir, "graph_replies")
    store = GraphStore(spark, resolve_work_folder(spark, work_dir))
    first_load = Step("first load")
    store.load_replies(replies.filter(col("replied_at") < first_load_until), first_load)
    old_nodes, old_edges = (
        table.read(
            table.version_after(first_load) if table.has_applied(first_load) else None
        )
        for table in (store.nodes, store.edges)
    )
    store.load_replies(replies.filter(col("replied_at") >= first_load_until))
    return graph.diff_nodes(
        old_nodes, old_edges, store.nodes.read(), store.edges.read()
    )


def stream_graph_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of replies into the stored graph and return its nodes with their degrees."""
    work_dir = resolve_work_folder(spark, work_dir)
    replies = datasets.read_stream(spark, data_dir, "graph_replies")
    store = GraphStore(spark, work_dir)
    reply_stream(
        replies, store, StreamConfig(f"{work_dir}/progress")
    ).awaitTermination()
    return graph.with_degrees(store.nodes.read(), store.edges.read())


def entity_alias_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve each entity's aliases to its most frequent spelling and save the edges between canonical ids.

    Models name the same entity inconsistently across documents. Aliases are merged if they differ only
    in case, spaces and underscores.
    """
    documents = spooled(
        _documents(spark, data_dir).select("reply_id", "nodes", "relationships")
    )
    alias_mapping = spooled(graph.resolve_aliases(documents, "reply_id"))
    edges_table = Table(
        spark, f"{resolve_work_folder(spark, work_dir)}/canonical_edges"
    )
    edges_table.save(graph.canonical_edges(graph.edges(documents), alias_mapping))
    return alias_mapping


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's direct and indirect managers (the transitive closure of ``REPORTS_TO``).

    ``hops`` is the shortest path length. Output size scales with the number of people times the
    hierarchy depth.
    """
    return traversal.transitive_closure(_reporting_links(spark, data_dir)).toDF(
        "person", "superior", "hops"
    )


def reporting_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the people in reporting cycles, which indicate extraction errors.

    Each row has the person's shortest cycle length, plus the id (minimum name) and size of their
    strongly connected component.
    """
    return traversal.find_cycles(_reporting_links(spark, data_dir)).withColumnRenamed(
        "node", "person"
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each node to its connected component.

    A component is identified by its minimum node id. Many small components suggest that the extraction
    missed edges or split entities across multiple nodes.
    """
    documents = spooled(_documents(spark, data_dir).select("nodes", "relationships"))
    return traversal.connected_components(
        graph.node_ids(documents).distinct(), graph.edges(documents)
    )


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read_repartitioned(spark, data_dir, "team_notes")


def _extract_incrementally(
    notes: DataFrame, extractor: Extractor, path: str
) -> DataFrame:
    return ModelResults(notes.sparkSession, path, "note_id").fill_in(
        notes, lambda pending: extractor(pending, "note_id")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.parse_replies(
        datasets.read_repartitioned(spark, data_dir, "graph_replies")
    )


def _reporting_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges(_documents(spark, data_dir)).filter("rel = 'REPORTS_TO'")
