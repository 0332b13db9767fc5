"""Validation and deduplication for a stored collection of passages and their embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemill.functions.vectors import get_vector_status
from tidemill.operators.joins import lookup_join

DIMENSIONS = 64


def embedding_state() -> Column:
    return get_vector_status(col("embedding"), DIMENSIONS)


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``embedding`` is valid for search."""
    return df.filter(embedding_state() == "ok")


def filter_searchable(passages: DataFrame) -> DataFrame:
    return filter_valid_embeddings(passages).filter("text IS NOT NULL")


def get_latest_loads(passages: DataFrame) -> DataFrame:
    """Return each source's latest load, deduplicated by chunk number. All rows with a null source are kept.

    Deduplication uses only the key columns, and texts and vectors are then fetched by their
    unique id. This avoids data skew when a page has been loaded many times.
    """
    load_keys = passages.select("source", "indexed_at", "chunk_no", "passage_id")
    latest_timestamps = load_keys.groupBy("source").agg(
        F.max("indexed_at").alias("indexed_at")
    )
    latest_loads = lookup_join(
        load_keys, latest_timestamps, ["source", "indexed_at"], "left_semi"
    )
    latest_ids = (
        latest_loads.groupBy("source", "chunk_no")
        .agg(F.max("passage_id").alias("passage_id"))
        .select("passage_id")
    )
    return passages.join(
        latest_ids.union(load_keys.filter("source IS NULL").select("passage_id")),
        "passage_id",
        "left_semi",
    )
