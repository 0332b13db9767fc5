"""A knowledge graph persisted as a node table and an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators import graph
from tidemill.operators.extraction import parse_replies
from tidemill.sources.commit_log import Step
from tidemill.sources.keyed_table import KeyedTable
from tidemill.sources.statements import insert_missing
from tidemill.sources.table import Table
from tidemill.workspace import spooled


class GraphStore:
    """Graph storage whose upserts are set unions: they are order-independent and write only new data."""

    def __init__(self, spark: SparkSession, path: str):
        # Labels are never removed, so a node's latest row is the one with the most labels.
        self.nodes = KeyedTable(spark, f"{path}/nodes", ["node_id"], ["size(labels)"])
        self.edges = Table(spark, f"{path}/edges")
        self.malformed = Table(spark, f"{path}/malformed_replies")
        self.nodes.create_if_missing("node_id string, labels array<string>")
        self.edges.create_if_missing("src string, rel string, dst string")

    def upsert(self, documents: DataFrame, step: Step | None = None) -> None:
        """Upsert graph documents. Nodes are committed first, so both endpoints of a stored edge always exist."""
        nodes = graph.labelled_nodes(documents)
        if not self.nodes.is_empty():
            nodes = nodes.union(self.nodes.rows_for(nodes))
        self.nodes.upsert(spooled(graph.merge_nodes(nodes)), step)
        insert_missing(self.edges, graph.edges(documents), step)

    def load_replies(self, replies: DataFrame, step: Step | None = None) -> None:
        """Parse raw model replies once and upsert them. Malformed replies are quarantined with their raw text."""
        raw_reply_expr = "if(error = 'malformed', reply, NULL) AS reply"
        documents = spooled(
            parse_replies(replies).selectExpr(
                "reply_id", "nodes", "relationships", raw_reply_expr
            )
        )
        insert_missing(
            self.malformed, documents.select("reply_id", "reply").dropna(), step
        )
        self.upsert(documents, step)
