"""Build node and edge tables from graph documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_remove,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    min_by,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    trim,
)

from tidemill.operators.joins import is_small, lookup_join, salted_lookup_join
from tidemill.workspace import spooled

EDGE_COLUMNS = ["src", "rel", "dst"]

# Label applied to every node in addition to its type labels.
BASE_LABEL = "__Entity__"


def endpoints() -> Column:
    """Return the distinct source and destination node IDs of a document's relationships."""
    return array_union("relationships.src", "relationships.dst")


def edges(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each document into one row per relationship."""
    return documents.select(*passthrough_cols, inline("relationships"))


def node_ids(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each document into one row per distinct node ID, including relationship endpoints."""
    return documents.select(
        *passthrough_cols,
        explode(array_union("nodes.id", endpoints())).alias("node_id"),
    )


def labelled_nodes(documents: DataFrame) -> DataFrame:
    """Return ``node_id`` and ``labels`` for each listed node and endpoint. Deduplicate with :func:`merge_nodes`."""
    # Endpoints missing from the node list have no type, so arrays_zip pads their types with null.
    ids = concat("nodes.id", array_except(endpoints(), "nodes.id")).alias("node_id")
    labels = array_compact(array(lit(BASE_LABEL), nullif("type", lit("")))).alias(
        "labels"
    )
    return documents.select(
        inline(arrays_zip(ids, col("nodes.type").alias("type")))
    ).select("node_id", labels)


def merge_nodes(nodes: DataFrame) -> DataFrame:
    """Return one row per node with its sorted, distinct labels. ``collect_set`` keeps state small for hot nodes."""
    types = nodes.select(
        "node_id", explode_outer(array_remove("labels", BASE_LABEL)).alias("type")
    )
    return types.groupBy("node_id").agg(
        sort_array(array_append(collect_set("type"), BASE_LABEL)).alias("labels")
    )


def with_degrees(nodes: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each node's out-degree and in-degree as ``out_edges`` and ``in_edges``."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, src, true, dst, false) AS (node_id, _outgoing)"
    )
    degrees = endpoints_df.groupBy("node_id").agg(
        count_if("_outgoing").alias("out_edges"),
        count_if(~col("_outgoing")).alias("in_edges"),
    )
    return nodes.join(degrees, "node_id", "left").fillna(0, ["out_edges", "in_edges"])


def with_endpoint_attribute(
    edges_df: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    """Join a node attribute onto both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``."""
    for side in ("src", "dst"):
        edges_df = lookup_join(
            edges_df,
            nodes.select(
                col("node_id").alias(side), col(column).alias(f"{side}_{column}")
            ),
            [side],
        )
    return edges_df


def diff_nodes(
    old_nodes: DataFrame,
    old_edges: DataFrame,
    new_nodes: DataFrame,
    new_edges: DataFrame,
) -> DataFrame:
    """Report how each node changed between two graph snapshots. Assumes no nodes or edges were deleted."""
    sources = new_edges.selectExpr("src AS node_id", "1 AS _change").union(
        old_edges.selectExpr("src", "-1")
    )
    degrees = sources.groupBy("node_id").agg(
        count_if(col("_change") > 0).alias("out_edges"),
        F.sum("_change").alias("new_out_edges"),
    )
    outcome = "CASE WHEN _labels IS NULL THEN 'created' WHEN _labels != labels THEN 'relabelled' ELSE 'unchanged' END"
    return (
        new_nodes.join(
            old_nodes.withColumnRenamed("labels", "_labels"), "node_id", "left"
        )
        .join(degrees, "node_id", "left")
        .selectExpr(
            "node_id", "labels", f"{outcome} AS outcome", "out_edges", "new_out_edges"
        )
        .fillna(0, ["out_edges", "new_out_edges"])
    )


def resolve_aliases(documents: DataFrame, key: str) -> DataFrame:
    """Map each node to a ``canonical_id``: the most frequent of the ``spellings`` differing only in case or spacing."""
    doc_counts = (
        node_ids(documents, key)
        .groupBy("node_id")
        .agg(count_distinct(key).alias("_documents"))
    )
    doc_counts = spooled(
        doc_counts.withColumn(
            "_form", trim(regexp_replace(lower("node_id"), r"(?U)[\s_]+", " "))
        )
    )
    canonical_ids = doc_counts.groupBy("_form").agg(
        min_by("node_id", struct(-col("_documents"), "node_id")).alias("canonical_id"),
        count("*").cast("int").alias("spellings"),
    )
    return lookup_join(doc_counts, canonical_ids, ["_form"]).select(
        "node_id", "canonical_id", "spellings"
    )


def canonical_edges(edges_df: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Remap edges to the IDs from :func:`resolve_aliases` and deduplicate. Only IDs that change are looked up."""
    changed_ids = canonical_ids.filter("node_id != canonical_id").select(
        "node_id", "canonical_id"
    )
    can_broadcast = is_small(changed_ids)
    for side in ("src", "dst"):
        joined_df = salted_lookup_join(
            edges_df,
            changed_ids.withColumnRenamed("node_id", side),
            [side],
            can_broadcast,
        )
        edges_df = joined_df.withColumn(side, coalesce("canonical_id", side)).select(
            *EDGE_COLUMNS
        )
    return edges_df.distinct()
