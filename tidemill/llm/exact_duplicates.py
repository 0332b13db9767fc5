"""Exact deduplication by progressive refinement: compare length, then prefix hash, then SHA-256.

The first scan stores only the length and prefix hash of each document. Each stage regroups only the candidates
left by the previous one, and a second scan hashes the full text of those that remain. No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tidemill.llm import corpus
from tidemill.operators.joins import split_by_bloom_filter, with_group_totals
from tidemill.workspace import spooled

PREFIX_CHARACTERS = 256


def copies(docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``keep_id``, ``group_size`` and ``kept`` for every row with duplicated text.

    Texts are compared in full without normalization, and null is treated as empty. The largest id in each group is
    kept, with null ids ranked lowest. Identical rows are duplicates too, and each counts towards the group size.
    Other columns are ignored, and empty input yields an empty result.
    """
    prefix_hash = xxhash64(substring("text", 1, prefix_characters))
    keyed_docs = corpus.select_hashed_texts(docs).withColumns(
        {"length": octet_length("text"), "start": prefix_hash}
    )
    blocking_keys = spooled(keyed_docs.select("length", "start"))

    same_length = _filter_duplicate_candidates(blocking_keys, blocking_keys, "length")
    same_prefix = _filter_duplicate_candidates(
        keyed_docs, same_length, "length", "start"
    )
    digests = spooled(
        same_prefix.select(
            "doc_id", "text_hash", unhex(sha2("text", 256)).alias("digest")
        )
    )
    grouped = with_group_totals(
        digests, ["digest"], "doc_id", keep_id=F.max("doc_id"), group_size=count("*")
    )
    return (
        grouped.filter("group_size > 1")
        .drop("digest")
        .withColumn("kept", expr("doc_id <=> keep_id"))
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per distinct text, choosing the one with the largest id."""
    return corpus.deduplicate_groups(docs, spooled(copies(docs)))


def _filter_duplicate_candidates(
    df: DataFrame, rivals: DataFrame, *keys: str
) -> DataFrame:
    """Keep rows whose key is duplicated in ``rivals``. The next stage removes any Bloom filter false positives."""
    duplicate_keys = rivals.groupBy(*keys).count().filter("count > 1")
    return split_by_bloom_filter(df, struct(*keys), duplicate_keys, struct(*keys))[0]
