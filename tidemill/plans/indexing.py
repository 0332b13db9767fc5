"""Jobs that build and maintain vector collections: text extraction, chunking and embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, broadcast

from tidemill.operators import collection, documents
from tidemill.operators.embedding import EmbedderLoader, embed, hashed_words
from tidemill.operators.kmeans import Centres
from tidemill.sources import datasets
from tidemill.sources.table import Table
from tidemill.streaming.batches import StreamConfig
from tidemill.streaming.retrieval import index_stream
from tidemill.workspace import resolve_work_folder


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each stored web page, with its source, title and language.

    Scripts, styles, comments and tags are stripped. Menus, footers and whitespace are preserved.
    """
    return documents.load_pages(datasets.read_repartitioned(spark, data_dir, "pages"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents and team notes into overlapping chunks.

    Splits on paragraph, line or word boundaries where possible. The overlap keeps sentences near a chunk
    boundary retrievable.
    """
    articles = datasets.read_repartitioned(spark, data_dir, "documents").selectExpr(
        "'documents' AS origin", "doc_id", "text"
    )
    notes = (
        datasets.read(spark, data_dir, "team_notes")
        .select("note_id", "text")
        .distinct()
    )
    return documents.split_into_chunks(
        articles.union(notes.selectExpr("'team_notes'", "note_id", "text"))
    )


def embed_text(
    spark: SparkSession, data_dir: str, load_embedder: EmbedderLoader = hashed_words
) -> DataFrame:
    """Compute an embedding for the full text of each document.

    The default embedder uses hashed word counts so the job can run offline. Pass your own for production use.
    """
    return embed(
        datasets.read_repartitioned(spark, data_dir, "documents"), load_embedder
    ).select("doc_id", "embedding")


def page_index_build(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_embedder: EmbedderLoader = hashed_words,
) -> DataFrame:
    """Append unindexed pages to the stored chunk index and return the index.

    Loading, chunking and embedding run in a single pass without a shuffle. Each chunk includes its page's
    source, title and language.
    """
    index = Table(spark, f"{resolve_work_folder(spark, work_dir)}/page_chunks")
    new_pages = _filter_unindexed(
        datasets.read_repartitioned(spark, data_dir, "pages"), index, "page_id"
    )
    index.append(
        embed(
            documents.split_into_chunks(documents.load_pages(new_pages)), load_embedder
        )
    )
    return index.read().select(
        "page_id", "chunk_no", "source", "title", "language", "text", "embedding"
    )


def vector_table_write(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_embedder: EmbedderLoader = hashed_words,
) -> DataFrame:
    """Chunk, embed and store the plain-text documents, and return the chunks without reading their embeddings."""
    index = Table(spark, f"{resolve_work_folder(spark, work_dir)}/document_chunks")
    docs = datasets.read_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", "text"
    )
    index.append(
        embed(
            documents.split_into_chunks(_filter_unindexed(docs, index, "doc_id")),
            load_embedder,
        )
    )
    return index.read().select("doc_id", "chunk_no", "source", "lang", "text")


def stream_document_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_embedder: EmbedderLoader = hashed_words,
) -> DataFrame:
    """Index a stream of team notes with exactly-once semantics."""
    work_dir = resolve_work_folder(spark, work_dir)
    notes = datasets.read_stream(spark, data_dir, "team_notes").select(
        "note_id", "text"
    )
    index = Table(spark, f"{work_dir}/note_chunks")
    index_stream(
        notes, "note_id", index, load_embedder, StreamConfig(f"{work_dir}/progress")
    ).awaitTermination()
    return index.read()


def vector_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all passages in the collection with each embedding's dimensions and validation status."""
    dimensions = array_size("embedding").alias("dimensions")
    status = collection.embedding_state().alias("vector_state")
    passages = datasets.read(spark, data_dir, "passages")
    return passages.select(
        "passage_id", "source", "chunk_no", "lang", "text", dimensions, status
    )


def vector_index_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the collection to the latest load of each page and commit the result.

    This prevents searches from returning stale or duplicate text. Passages with a null source are
    always kept.
    """
    table = Table(spark, f"{resolve_work_folder(spark, work_dir)}/passages")
    table.save(collection.get_latest_loads(datasets.read(spark, data_dir, "passages")))
    return table.read().select("passage_id", "source", "indexed_at", "chunk_no", "text")


def vector_cells_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, count: int = 16
) -> DataFrame:
    """Train and save ``count`` k-means centroids, and write the passages partitioned by nearest centroid.

    Returns each passage's cell, centroid and squared distance to that centroid, for evaluating
    clustering quality.
    """
    work_dir = resolve_work_folder(spark, work_dir)
    passages = collection.filter_valid_embeddings(
        datasets.read(spark, data_dir, "passages")
    )
    model = Centres.train(passages, ["passage_id"], count)
    centroids_table = Table(spark, f"{work_dir}/centres")
    passages_table = Table(spark, f"{work_dir}/passages_by_cell")
    centroids_table.save(model.to_table())
    assigned_passages = passages.withColumn("_cell", model.locate("embedding")).select(
        *passages.columns, "_cell.*"
    )
    passages_table.save(assigned_passages, partition_by="cell_no")
    passages_with_centroids = passages_table.read().join(
        broadcast(centroids_table.read()), "cell_no"
    )
    return passages_with_centroids.select("passage_id", "cell_no", "centre", "distance")


def _filter_unindexed(df: DataFrame, index: Table, key: str) -> DataFrame:
    if not index.exists():
        return df
    return df.join(index.read().filter("chunk_no = 0").select(key), key, "left_anti")
