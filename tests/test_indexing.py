"""Tests for HTML text extraction, chunking, embedding and vector clustering."""

import time
import tracemalloc
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.support.tables import (
    assert_rows_equal,
    create_df,
    read_dataset,
    collect_rows,
    write_dataset,
)
from tests.support.texts import (
    PageParser,
    reference_chunks,
    reference_embedding,
    reference_page_chunks,
)
from tests.support.vectors import pairwise_squared_distances, read_valid_vector_rows
from tidemill.operators import documents
from tidemill.operators.embedding import embed
from tidemill.operators.kmeans import Centres
from tidemill.plans import indexing
from tidemill.sources.table import Table


@pytest.fixture
def large_batches(spark):
    """Temporarily restore Spark's default Arrow batch size, which other operators lower for the whole session."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(config_key, None)
    spark.conf.unset(config_key)
    yield
    if previous_value is not None:
        spark.conf.set(config_key, previous_value)


def test_load_documents_matches_reference_parser(spark, data_dir):
    pages = [(row, PageParser(row["html"])) for row in read_dataset(data_dir, "pages")]
    expected = [
        (row["page_id"], row["url"], page.title, page.language, page.text)
        for row, page in pages
    ]
    assert_rows_equal(indexing.load_documents(spark, data_dir), expected)


def test_load_pages_preserves_text_in_malformed_html(spark):
    # These pages are intentionally malformed.
    cases = {
        "<title>never closed": ("never closed", "never closed"),
        "a<script>b": (None, "ab"),
        "a<!-- b": (None, "a<!-- b"),
        "a<style>b<script>c</script><!-- d -->e": (None, "abe"),
        '<a href="x>text</a>': (None, "text"),
        "&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";": (None, "A \ufffd"),
        "<a " + 'b="c" ' * 50_000 + ">long": (None, "long"),
    }
    pages_df = create_df(
        spark, [(i, None, markup) for i, markup in enumerate(cases)], "pages"
    )
    assert_rows_equal(
        documents.load_pages(pages_df).select("title", "text"), cases.values()
    )


def test_load_pages_parses_unclosed_tags_in_linear_time(spark):
    # These pages are intentionally malformed.
    verbatim_pages = [
        tag * (10**6 // len(tag))
        for tag in ("<a ", "<!--x", "<? ", "<title ", "<html ", "<script ")
    ]
    cases = {page: page for page in verbatim_pages} | {"<script>x" * 10**5: "x" * 10**5}
    cases["<style>" + "</style " * 10**5] = "</style " * 10**5
    pages_df = create_df(
        spark, [(i, None, markup) for i, markup in enumerate(cases)], "pages"
    )
    start_time = time.monotonic()
    parsed_df = documents.load_pages(pages_df).drop("page_id", "source")
    assert_rows_equal(parsed_df, [(None, None, text) for text in cases.values()])
    assert time.monotonic() - start_time < 60


def test_chunk_documents_matches_reference(spark, data_dir):
    expected = [
        (dataset, row[id_col], chunk_no, text)
        for dataset, id_col in (("documents", "doc_id"), ("team_notes", "note_id"))
        for row in read_dataset(data_dir, dataset)
        for chunk_no, text in enumerate(reference_chunks(row["text"]))
    ]
    assert_rows_equal(indexing.chunk_documents(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("text", "lengths"),
    [
        (" \n", []),
        ("a" * 1000, [1000]),
        ("a" * 2500, [1000, 1000, 900]),
        ("a" * 600 + "\n\n" + "b" * 600, [600, 600]),
    ],
    ids=["blank", "exact fit", "one long word", "two paragraphs"],
)
def test_chunk_lengths(text, lengths):
    assert [len(chunk) for chunk in documents.split_text(text)] == lengths


@settings(max_examples=2000, database=None, deadline=None)
@given(st.text("ab😀  \n\n\t", max_size=120), st.integers(1, 20), st.integers(0, 19))
def test_split_text_matches_reference(text, size, overlap):
    overlap %= size
    chunks = documents.split_text(text, size, overlap)
    assert chunks == reference_chunks(text, size, overlap)
    assert all(len(chunk) <= size for chunk in chunks)


def test_chunking_large_batch_uses_bounded_memory(spark, large_batches, monkeypatch):
    def trace_peak_memory(text, size, overlap):
        if text == "first":
            tracemalloc.start()
        if text != "last":
            return [text.upper()]
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return [str(peak)]

    monkeypatch.setattr(documents, "split_text", trace_peak_memory)
    text_expr = "CASE id WHEN 0 THEN 'first' WHEN 2999 THEN 'last' ELSE repeat('word ', 2000) END AS text"
    last_row = documents.split_into_chunks(
        spark.range(0, 3000, 1, 1).selectExpr("id", text_expr)
    ).tail(1)[0]
    assert int(last_row.text) < 5 << 20


def test_chunking_large_batch_preserves_document_ids(spark, large_batches):
    rows = [(i, f"word{i} " * (i % 500) if i % 7 else None) for i in range(3000)]
    rows.insert(1500, (-1, "a long text " * 200_000))
    expected = [
        (doc_id, i, chunk)
        for doc_id, text in rows
        for i, chunk in enumerate(reference_chunks(text))
    ]
    assert_rows_equal(
        documents.split_into_chunks(
            create_df(spark, rows, "id int, text string").coalesce(1)
        ),
        expected,
    )


def test_hashed_embeddings_match_reference(spark, data_dir):
    expected = [
        (row["doc_id"], reference_embedding(row["text"]))
        for row in read_dataset(data_dir, "documents")
    ]
    assert_rows_equal(indexing.embed_text(spark, data_dir), expected)


def test_embed_accepts_custom_embedder(spark):
    def load_embedder():
        return lambda texts: np.array([[len(text), 1] for text in texts])

    texts_df = create_df(spark, [("abc",), (None,), ("",)], "text string").coalesce(1)
    assert_rows_equal(
        embed(texts_df, load_embedder),
        [("abc", [3.0, 1.0]), (None, None), ("", [0.0, 1.0])],
    )


def test_embed_limits_call_size_and_deduplicates_within_batch(spark, large_batches):
    def load_embedder():
        counter = count()

        def embedder(texts):
            total_chars = sum(map(len, texts))
            return np.array(
                [
                    [int(text[:10]), len(text), total_chars, next(counter)]
                    for text in texts
                ]
            )

        return embedder

    texts_df = spark.range(0, 3000, 1, 1).selectExpr(
        "id", "if(id % 7 = 0, NULL, rpad(id % 1500, 10000)) AS text"
    )
    embeddings = dict(
        collect_rows(embed(texts_df, load_embedder).select("id", "embedding"))
    )
    assert {row_id: vector and vector[:2] for row_id, vector in embeddings.items()} == {
        row_id: [row_id % 1500, 10_000] if row_id % 7 else None
        for row_id in range(3000)
    }
    _, _, call_sizes, sequence_numbers = zip(*filter(None, embeddings.values()))
    assert max(call_sizes) < 5 << 20
    assert set(sequence_numbers) == set(range(1500))


def test_embed_returns_null_vectors_for_all_null_batch(spark):
    assert_rows_equal(
        embed(create_df(spark, [(None,)] * 3000, "text string").coalesce(1)),
        [(None, None)] * 3000,
    )


def test_embed_raises_on_vector_count_mismatch(spark):
    texts_df = create_df(spark, [("a",), ("b",)], "text string").coalesce(1)
    with pytest.raises(PythonException, match="one vector for each text"):
        embed(texts_df, lambda: lambda texts: np.ones((1, 2))).collect()


def test_page_index_build_is_idempotent(spark, data_dir, tmp_path):
    indexing.page_index_build(spark, data_dir, tmp_path)
    assert_rows_equal(
        indexing.page_index_build(spark, data_dir, tmp_path),
        reference_page_chunks(data_dir),
    )


def test_vector_table_write_stores_chunks_and_embeddings(spark, data_dir, tmp_path):
    expected = [
        (row["doc_id"], chunk_no, row["source"], row["lang"], text)
        for row in read_dataset(data_dir, "documents")
        for chunk_no, text in enumerate(reference_chunks(row["text"]))
    ]
    assert_rows_equal(indexing.vector_table_write(spark, data_dir, tmp_path), expected)
    stored_df = (
        Table(spark, f"{tmp_path}/document_chunks")
        .read()
        .select("doc_id", "chunk_no", "embedding")
    )
    assert_rows_equal(
        stored_df, [(*row[:2], reference_embedding(row[-1])) for row in expected]
    )


def test_long_document_is_fully_indexed_in_bounded_batches(
    spark, large_batches, tmp_path
):
    def load_embedder():
        return lambda texts: np.column_stack(
            [
                [int(text.split()[0]) for text in texts],
                np.full(len(texts), sum(map(len, texts))),
            ]
        )

    text = " ".join(map(str, range(10**6)))
    write_dataset(tmp_path, "documents", [(1, text, None, None, len(text))])
    expected = list(enumerate(reference_chunks(text)))
    chunks_df = indexing.vector_table_write(
        spark, str(tmp_path), f"{tmp_path}/work", load_embedder
    )
    assert_rows_equal(chunks_df.select("chunk_no", "text"), expected)
    embeddings = dict(
        collect_rows(
            Table(spark, f"{tmp_path}/work/document_chunks")
            .read()
            .select("chunk_no", "embedding")
        )
    )
    assert {i: first_token for i, (first_token, _) in embeddings.items()} == {
        i: int(chunk.split()[0]) for i, chunk in expected
    }
    assert max(call_size for _, call_size in embeddings.values()) < 5 << 20


def test_stream_document_index_matches_reference(spark, data_dir):
    expected = [
        (row["note_id"], chunk_no, text, reference_embedding(text))
        for row in read_dataset(data_dir, "team_notes")
        for chunk_no, text in enumerate(reference_chunks(row["text"]))
    ]
    assert_rows_equal(indexing.stream_document_index(spark, data_dir), expected)


def test_kmeans_assigns_nearest_centroid_and_converges_to_low_inertia(spark, data_dir):
    passages = read_valid_vector_rows(data_dir, "passages")
    rows = sorted(collect_rows(indexing.vector_cells_train(spark, data_dir)))
    assert [row[0] for row in rows] == [passage["passage_id"] for passage in passages]
    if not rows:
        return
    points = np.array([passage["embedding"] for passage in passages])
    _, cells, centroids, sq_distances = map(np.array, zip(*rows))
    assert set(cells) <= set(range(16))
    assert len(np.unique(centroids, axis=0)) == len(set(cells))
    assert sq_distances == pytest.approx(np.square(points - centroids).sum(axis=1))
    assert sq_distances == pytest.approx(
        pairwise_squared_distances(points, np.unique(centroids, axis=0)).min(axis=1)
    )

    def inertia(cluster):
        return np.square(cluster - cluster.mean(axis=0)).sum()

    assert sq_distances.sum() <= 0.7 * inertia(points)
    assert sq_distances.sum() - sum(
        inertia(points[cells == cell]) for cell in set(cells)
    ) <= 0.01 * inertia(points)


def test_single_outlier_gets_its_own_centroid(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal(0, 1, (5000, 4)), np.full(4, -1e30)]
    )
    vectors_df = create_df(
        spark, enumerate(points.tolist()), "id bigint, embedding array<double>"
    )
    centroids = Centres.train(vectors_df, ["id"], 3).matrix
    assert (
        len(centroids) == 3
        and pairwise_squared_distances(points, centroids).min(axis=1).max() < 100
    )
