"""Shared helpers for corpus operators: document keys, filtering, sampling and row numbering."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tidemill.functions.text import WORD_CHARACTERS
from tidemill.operators.joins import split_by_bloom_filter
from tidemill.operators.landmarks import hash_fraction
from tidemill.workspace import get_task_count


def text() -> Column:
    return coalesce("text", lit(""))


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``. The hash distinguishes documents with null or duplicate ids."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64(text()).alias("text_hash"),
        text().alias("text"),
    )


def extract_words(text_col: Column) -> Column:
    """Extract the runs of letters and digits from a text, lowercased."""
    return regexp_extract_all(lower(text_col), lit(f"[{WORD_CHARACTERS}]+"), 0)


def finding_key() -> Column:
    """Build the document join key for a finding. Wrapping the fields in a struct makes the join null-safe."""
    return struct("doc_id", "text_hash").alias("document")


def document_key() -> Column:
    """Build the join key for a corpus row, matching :func:`finding_key`."""
    key_cols = col("doc_id").cast("long").alias("doc_id"), xxhash64(text()).alias(
        "text_hash"
    )
    return struct(*key_cols).alias("document")


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for ``findings`` (as ``document`` and ``row``) and the unchanged rest.

    Only the possible matches need a join, so most of the corpus is never shuffled.
    """
    candidates, unmatched = split_by_bloom_filter(
        docs, document_key(), findings, finding_key()
    )
    return candidates.select(document_key(), struct("*").alias("row")), unmatched


def drop_flagged_documents(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the documents that have a matching row in ``findings``."""
    candidates, unmatched = split_by_findings(docs, findings)
    return unmatched.union(
        candidates.join(findings.select(finding_key()), "document", "left_anti").select(
            "row.*"
        )
    )


def deduplicate_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Drop duplicate group ``members`` not marked ``kept``, and deduplicate the rows of those that are."""
    candidates, unmatched = split_by_findings(docs, members)
    keys_to_drop = members.filter("NOT kept").select(finding_key())
    return unmatched.union(
        candidates.dropDuplicates(["document"])
        .join(keys_to_drop, "document", "left_anti")
        .select("row.*")
    )


def aggregate_per_document(
    docs: DataFrame, findings: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return each row's ``doc_id`` with aggregates of its findings, or nulls if it has none."""
    aggregated = findings.groupBy(finding_key()).agg(*agg_exprs)
    return (
        docs.select(document_key())
        .join(aggregated, "document", "left")
        .select("document.doc_id", *aggregated.columns[1:])
    )


def sample_by_hash(
    df: DataFrame, id_cols: Sequence[str], sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` rows by hash, so the result is independent of partitioning and retries."""
    if total_rows <= sample_size:
        return df
    row_hash = hash_fraction(*id_cols)
    # Sort only the hashes to avoid shuffling the sampled rows.
    lowest_hashes = (
        df.select(row_hash.alias("draw"))
        .filter(col("draw") < 2 * sample_size / total_rows)
        .orderBy("draw")
        .limit(sample_size + 1)
    )
    return df.filter(row_hash < lowest_hashes.agg(F.max("draw")).first()[0])


def add_row_number_by_key(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each key, ordered by the hash of ``id_cols``.

    The hash range is split into one bucket per task. Rows are ranked within their bucket and offset by
    the row count of the preceding buckets, so no task has to hold all rows of a key.
    """
    row_hash = hash_fraction(*id_cols)
    bucketed = df.withColumn("_lane", floor(row_hash * get_task_count(df.sparkSession)))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_lane")) - col(
        "count"
    )
    bucket_offsets = (
        bucketed.groupBy(key, "_lane")
        .count()
        .select(key, "_lane", offset.alias("_before"))
    )
    rank = row_number().over(
        Window.partitionBy(key, "_lane").orderBy(row_hash, *id_cols)
    )
    return bucketed.join(bucket_offsets, [key, "_lane"]).select(
        *df.columns, (col("_before") + rank - 1).alias(output_col)
    )


def to_literal(value: object, data_type: str | ArrayType) -> Column:
    """Convert a nested Python value to a single literal column."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(to_literal(records, ArrayType(struct_type)))
    )
