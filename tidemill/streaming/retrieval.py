"""Streaming document indexing and passage retrieval for incoming questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators import collection
from tidemill.operators.documents import split_into_chunks
from tidemill.operators.embedding import EmbedderLoader, embed
from tidemill.operators.search import Search
from tidemill.sources.commit_log import Step
from tidemill.sources.statements import filter_new_rows
from tidemill.sources.table import Table
from tidemill.streaming.batches import StreamConfig, for_each_batch
from tidemill.workspace import get_task_count


def index_stream(
    documents: DataFrame,
    key: str,
    index: Table,
    load_embedder: EmbedderLoader,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Chunk and embed documents that are not yet indexed. Each document's chunks are committed atomically."""

    def chunk_and_embed(df: DataFrame) -> DataFrame:
        return embed(split_into_chunks(df), load_embedder)

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        index.append(
            chunk_and_embed(
                filter_new_rows(batch_df, index, key).repartition(
                    get_task_count(batch_df.sparkSession), key
                )
            ),
            step,
        )

    index.create_if_missing(chunk_and_embed(documents).schema)
    return for_each_batch(documents, schedule, process_batch)


def retrieval_stream(
    questions: DataFrame,
    passages: DataFrame,
    search: Search,
    carry: Sequence[str],
    hits: Table,
    unusable: Table,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Append search hits for new questions, and quarantine questions with invalid embeddings in ``unusable``."""
    key = search.query_key

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        invalid_df = batch_df.withColumn("reason", collection.embedding_state()).filter(
            "reason != 'ok'"
        )
        unusable.append(filter_new_rows(invalid_df, unusable, key), step)
        hits.append(
            search.nearest(
                filter_new_rows(
                    collection.filter_valid_embeddings(batch_df), hits, key
                ),
                passages,
                carry,
            ),
            step,
        )

    return for_each_batch(questions, schedule, process_batch)
