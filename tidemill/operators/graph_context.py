"""Build model context from a knowledge graph: match the entities in each question and retrieve nearby facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
)

from tidemill.functions.binding import evaluate_once
from tidemill.functions.text import WORD_CHARACTERS
from tidemill.operators.joins import fan_out_join, lookup_join, split_by_bloom_filter
from tidemill.workspace import spooled

_IN_WORD = f"[{WORD_CHARACTERS}-]"


def match_entities(questions: DataFrame, key: str, nodes: DataFrame) -> DataFrame:
    """Pair each question's ``key`` with every ``node_id`` that occurs in its ``text`` as an exact, whole-word match.

    Only n-grams that could match a node ID's first token and token count are generated and joined to the
    nodes. The cost therefore scales with the sizes of the two inputs rather than with their cross product.
    """
    node_tokens = nodes.select(_tokenize(col("node_id")).alias("pieces"))
    ngram_lengths = [
        length for (length,) in node_tokens.select(size("pieces")).distinct().collect()
    ]
    tokenized = questions.select(
        key,
        evaluate_once(_tokenize(regexp_replace("text", r"(?U)\s+", " "))).alias(
            "pieces"
        ),
    )
    token_positions = tokenized.select(
        "*", posexplode("pieces").alias("place", "piece")
    )
    start_positions, _ = split_by_bloom_filter(
        token_positions, col("piece"), node_tokens, get("pieces", 0)
    )

    candidates = start_positions.withColumn(
        "length", explode(lit(ngram_lengths).cast("array<int>"))
    )
    adjacent_tokens = expr(
        "concat_ws('', get(pieces, place - 1), get(pieces, place + length))"
    )
    ngram = expr("array_join(slice(pieces, place + 1, length), '') AS node_id")
    candidates = (
        candidates.filter(~adjacent_tokens.rlike(_IN_WORD))
        .select(key, ngram)
        .distinct()
    )
    return lookup_join(
        candidates, nodes.select("node_id"), ["node_id"], "left_semi"
    ).select(key, "node_id")


def build_contexts(
    questions: DataFrame, key: str, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each question's sorted ``entities``, plus ``fact_count`` and ``context`` for edges within two hops."""
    matches = spooled(
        match_entities(questions, key, nodes).selectExpr(key, "node_id AS src")
    )
    reachable_nodes = spooled(
        matches.union(
            fan_out_join(matches, edges, ["src"], key).select(key, "dst")
        ).distinct()
    )
    fact_lines = sort_array(collect_list(concat_ws(" ", "src", "rel", "dst")))
    facts = fan_out_join(reachable_nodes, edges, ["src"], key).groupBy(key)
    facts = facts.agg(
        count("*").alias("fact_count"), array_join(fact_lines, "\n").alias("context")
    )
    entities = matches.groupBy(key).agg(
        sort_array(collect_list("src")).alias("entities")
    )
    contexts = (
        questions.select(key)
        .distinct()
        .join(entities, key, "left")
        .join(facts, key, "left")
    )
    return contexts.withColumn("entities", coalesce("entities", array())).fillna(
        {"fact_count": 0, "context": ""}
    )


def _tokenize(text: Column) -> Column:
    """Tokenize text into whole words and individual non-word characters."""
    return regexp_extract_all(text, lit(f"(?s){_IN_WORD}++|."), 0)
