"""Extract entities and relationships from texts or model replies into graph documents.

A graph document is a row with ``nodes`` (id, type) and ``relationships`` (src, rel, dst). Both arrays contain
only complete entries and may have duplicates. If extraction fails, both are null and ``error`` gives the reason.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    flatten,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from tidemill.functions.binding import evaluate_once
from tidemill.functions.strict_json import parse_object
from tidemill.functions.text import fill_template, is_blank, translate_term
from tidemill.operators.models import Model, ModelLoader, query_model
from tidemill.workspace import get_task_count

# An extractor takes (key, ``text``) rows, possibly with duplicates, and returns one graph document per key.
Extractor = Callable[[DataFrame, str], DataFrame]

REPLY_SCHEMA = (
    "nodes array<struct<id: string, type: string>>, "
    "relationships array<struct<src: string, rel: string, dst: string>>"
)

PROMPT_TEMPLATE = (
    "List the entities in the text and the relationships between them. Reply with JSON only, in the form "
    '{{"nodes": [{{"id": "", "type": ""}}], "relationships": [{{"src": "", "rel": "", "dst": ""}}]}}.\n'
    "Text: {text}"
)

# Offline extraction rules: the relationship type for each verb, and its subject and object node types.
RELATIONSHIPS = {
    "reports to": "REPORTS_TO",
    "works on": "WORKS_ON",
    "manages": "MANAGES",
}
SUBJECT_TYPE = "Person"
OBJECT_TYPES = {"REPORTS_TO": "Person", "WORKS_ON": "Product", "MANAGES": "Product"}

_NAME = r"\p{Lu}[\p{L}-]*+(?: \p{Lu}[\p{L}-]*+)*+"
_STATEMENT = rf"\A ?{_NAME} (?:{'|'.join(RELATIONSHIPS)}) {_NAME} ?\z"
_CODE_FENCE = r"\A\s*```(?:json)?|```\s*\z"


def object_type(rel: Column) -> Column:
    return translate_term(rel, OBJECT_TYPES)


def by_patterns(texts: DataFrame, key: str) -> DataFrame:
    """Extract graph documents offline from sentences that fully match ``<name> <known verb> <name>``."""

    def parse_relationship(sentence: Column) -> Column:
        # Names contain no lowercase words, so the verb can only occur between the two names.
        candidates = []
        for verb, rel in RELATIONSHIPS.items():
            src, dst = (
                trim(substring_index(sentence, f" {verb} ", side)) for side in (1, -1)
            )
            edge = struct(src.alias("src"), lit(rel).alias("rel"), dst.alias("dst"))
            candidates.append(when(sentence.contains(f" {verb} "), edge))
        return coalesce(*candidates)

    sentences = split(
        regexp_replace(coalesce("text", lit("")), r"(?U)\s{2,}|[\s&&[^ ]]", " "), r"\."
    )
    relationships = transform(
        F.filter(sentences, lambda sentence: sentence.rlike(_STATEMENT)),
        parse_relationship,
    )
    return build_graph_documents(texts, key, relationships)


def build_graph_documents(
    texts: DataFrame, key: str, relationships: Column
) -> DataFrame:
    """Build graph documents from each text's ``relationships``, inferring node types from the relationship type."""

    def build_endpoint_nodes(edge: Column) -> Column:
        endpoints = (edge["src"], lit(SUBJECT_TYPE)), (
            edge["dst"],
            object_type(edge["rel"]),
        )
        return array(
            *[
                struct(node_id.alias("id"), node_type.alias("type"))
                for node_id, node_type in endpoints
            ]
        )

    # Deduplicate after extraction to avoid shuffling the text column.
    extracted_df = texts.select(key, relationships.alias("relationships")).distinct()
    nodes = flatten(transform("relationships", build_endpoint_nodes))
    return extracted_df.select(
        key,
        nodes.alias("nodes"),
        "relationships",
        lit(None).cast("string").alias("error"),
    )


def make_model_extractor(
    load_model: ModelLoader, template: str = PROMPT_TEMPLATE
) -> Extractor:
    """Return an extractor that queries a language model once per distinct (key, text) row, skipping blank texts."""

    def extract(texts: DataFrame, key: str) -> DataFrame:
        distinct_df = (
            texts.select(key, "text").filter(~is_blank(col("text"))).distinct()
        )
        request = struct(
            fill_template(template, text=col("text")).alias("prompt"), "text"
        )
        replies = distinct_df.repartition(
            get_task_count(texts.sparkSession), key
        ).withColumn("_call", query_model(load_model, request))
        documents = parse_replies(
            replies.withColumn("reply", regexp_replace("_call.text", _CODE_FENCE, ""))
        )
        return documents.select(
            key,
            "nodes",
            "relationships",
            coalesce("_call.error", "error").alias("error"),
        )

    return extract


def any_verb() -> Model:
    """Return an offline model that treats any lowercase words between two capitalised names as a relationship."""

    def model(_prompt: str, text: str) -> str:
        edges = []
        for sentence in re.split(r"[.!?]", text):
            phrases = [
                " ".join(words)
                for _, words in groupby(
                    sentence.split(), lambda word: word[0].isupper()
                )
            ]
            if len(phrases) == 3 and phrases[0][0].isupper():
                edges.append(
                    {
                        "src": phrases[0],
                        "rel": phrases[1].upper().replace(" ", "_"),
                        "dst": phrases[2],
                    }
                )
        names = sorted(
            {edge[endpoint] for edge in edges for endpoint in ("src", "dst")}
        )
        return json.dumps(
            {
                "nodes": [{"id": name, "type": "Name"} for name in names],
                "relationships": edges,
            }
        )

    return model


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each raw ``reply`` into a graph document. ``dropped_count`` is the number of incomplete entries removed."""
    return (
        replies.withColumn(
            "_graph", evaluate_once(parse_object(col("reply"), REPLY_SCHEMA))
        )
        .selectExpr(
            *replies.columns,
            "if(_graph IS NULL, NULL, coalesce(_graph.nodes, array())) AS _nodes",
            "if(_graph IS NULL, NULL, coalesce(_graph.relationships, array())) AS _edges",
            "filter(_nodes, node -> node.id != '') AS nodes",
            "filter(_edges, edge -> edge.src != '' AND edge.rel != '' AND edge.dst != '') AS relationships",
            "array_size(_nodes) - array_size(nodes) + array_size(_edges) - array_size(relationships) AS dropped_count",
            "CASE WHEN reply IS NULL THEN 'missing' WHEN _graph IS NULL THEN 'malformed' END AS error",
        )
        .drop("_nodes", "_edges")
    )
