"""Tests for vector search against a brute-force baseline, and for retrieval-augmented question answering."""

from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, lit, struct

from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    read_dataset,
    collect_rows,
    run_sql,
    write_dataset,
)
from tests.support.texts import reference_embedding, reference_page_chunks
from tests.support.vectors import (
    candidates,
    pairwise_squared_distances,
    matrix,
    nearest,
    read_valid_vector_rows,
)
from tidemill.functions.text import fill_template
from tidemill.functions.vectors import find_nearest_neighbours
from tidemill.operators import cells, collection, word_vectors
from tidemill.operators.embedding import embed
from tidemill.operators.models import query_model
from tidemill.operators.search import Search
from tidemill.plans import retrieval, retrieval_sql
from tidemill.sources import datasets
from tidemill.sources.table import Table
from tidemill.sources.vector_index import VectorIndex


def measure_recall(result_df, query_ids, item_ids, true_distances):
    """Validate approximate hits and return recall@4: the fraction no farther than the true fourth neighbour."""
    hits_by_query = {query_id: [] for query_id in query_ids}
    for query_id, rank, item_id, distance in sorted(collect_rows(result_df)):
        hits_by_query[query_id].append((distance, item_id))
        assert rank == len(hits_by_query[query_id])
    item_positions = {item_id: i for i, item_id in enumerate(item_ids)}
    hit_matches = []
    for hits, row in zip(hits_by_query.values(), true_distances):
        top_distances = np.sort(row[np.isfinite(row)])[:4]
        assert hits == sorted(set(hits)) and len(hits) == len(top_distances)
        assert [distance for distance, _ in hits] == pytest.approx(
            [row[item_positions[item_id]] for _, item_id in hits]
        )
        hit_matches += [distance <= top_distances[-1] for distance, _ in hits]
    return np.mean(hit_matches) if hit_matches else 1.0


def assert_answers_quote_their_context(rows):
    for *_, context, _, answer, error in rows:
        if context.strip():
            assert answer and answer in context and error is None
        else:
            assert answer is None and error


@settings(max_examples=300, database=None, deadline=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(2, 40), st.just(3)),
        elements=st.sampled_from([0, 1, 0.1, -0.1, 1e-9, 3e18]),
    ),
    st.sampled_from([0, 1e8]),
    st.integers(1, 5),
)
def test_block_search_is_exact_with_ties_duplicates_and_extreme_scales(
    points, offset, k
):
    points = points + offset
    queries, items = points[:3], points[1:]
    expected = [
        (q, i, row[i])
        for q, row in enumerate(pairwise_squared_distances(queries, items))
        for i in nearest(row, k)
    ]
    assert list(zip(*find_nearest_neighbours(queries, items, k))) == expected


def test_search_is_exact_when_queries_exceed_broadcast_limit(spark, awkward_dir):
    search = Search(
        "question_id", ["passage_id"], max_broadcast_queries=5, block_rows=30
    )
    questions_df = collection.filter_valid_embeddings(
        datasets.read(spark, awkward_dir, "questions")
    ).distinct()
    passages_df = collection.filter_searchable(
        datasets.read(spark, awkward_dir, "passages")
    )
    hits_df = search.nearest(questions_df, passages_df, carry=["source", "text"])
    expected_sql = retrieval_sql.NEAREST_PASSAGES_WITH_TEXT
    assert_matches_sql(
        hits_df.select(*retrieval.HIT_COLUMNS, "source", "text"),
        expected_sql,
        awkward_dir,
    )


def test_indexed_search_has_high_recall_and_is_exact_at_full_reach(
    spark, data_dir, tmp_path
):
    questions = read_valid_vector_rows(data_dir, "questions")
    passages = candidates(data_dir)
    ids = [row["question_id"] for row in questions], [
        row["passage_id"] for row in passages
    ]
    hits_df = retrieval.vector_top_k_approx(spark, data_dir, tmp_path)
    assert (
        measure_recall(
            hits_df,
            *ids,
            pairwise_squared_distances(matrix(questions), matrix(passages)),
        )
        >= 0.95
    )

    exact_df = retrieval.vector_top_k_approx(spark, data_dir, tmp_path, reach=1.0)
    assert_matches_sql(exact_df, retrieval_sql.NEAREST_PASSAGES, data_dir)
    assert Table(spark, f"{tmp_path}/passage_index/vectors").head().number == 1


def test_search_finds_items_added_after_index_rebuild(spark, awkward_dir, tmp_path):
    passages_df = collection.filter_searchable(
        datasets.read(spark, awkward_dir, "passages")
    )
    index = VectorIndex(spark, str(tmp_path), retrieval.PASSAGE_SEARCH)
    index.build(passages_df.filter("chunk_no = 0"))
    index.build(passages_df.filter("chunk_no < 2"))
    index.add(passages_df.filter("chunk_no >= 2"))
    hits_df = index.search(
        collection.filter_valid_embeddings(
            datasets.read(spark, awkward_dir, "questions")
        ).distinct(),
        reach=1.0,
    )
    assert_matches_sql(
        hits_df.select(*retrieval.HIT_COLUMNS),
        retrieval_sql.NEAREST_PASSAGES,
        awkward_dir,
    )


def get_latest_candidates(data_dir, is_loaded):
    loaded_rows = sorted(
        filter(is_loaded, read_dataset(data_dir, "passages")),
        key=itemgetter("indexed_at", "passage_id"),
    )
    latest_indexed_at = {row["source"]: row["indexed_at"] for row in loaded_rows}
    latest_rows = [
        row
        for row in loaded_rows
        if row["indexed_at"] == latest_indexed_at[row["source"]]
    ]
    id_by_chunk = {
        (row["source"], row["chunk_no"]): row["passage_id"] for row in latest_rows
    }
    ids = {
        *id_by_chunk.values(),
        *(row["passage_id"] for row in loaded_rows if row["source"] is None),
    }
    return [row for row in candidates(data_dir) if row["passage_id"] in ids]


def test_index_update_adds_and_deletes_passages_idempotently_without_retraining(
    spark, data_dir, tmp_path
):
    questions = read_valid_vector_rows(data_dir, "questions")
    hits_df = retrieval.vector_index_update_search(spark, data_dir, tmp_path)
    for stage, is_loaded in (
        "before",
        lambda row: row["indexed_at"] < retrieval.FIRST_LOAD_UNTIL,
    ), ("after", None):
        passages, stage_hits_df = get_latest_candidates(
            data_dir, is_loaded
        ), hits_df.filter(hits_df.stage == stage).drop("stage")
        ids = [row["question_id"] for row in questions], [
            row["passage_id"] for row in passages
        ]
        assert (
            measure_recall(
                stage_hits_df,
                *ids,
                pairwise_squared_distances(matrix(questions), matrix(passages)),
            )
            >= 0.95
        )

    assert sum(
        size
        for _, size in collect_rows(
            retrieval.vector_index_update(spark, data_dir, tmp_path)
        )
    ) == len(passages)
    index = VectorIndex(spark, f"{tmp_path}/passage_index", retrieval.PASSAGE_SEARCH)
    assert index.centres.head().number == 1 and index.vectors.head().number <= 2


def test_deleted_item_can_be_reinserted(spark, tmp_path):
    items_df = create_df(
        spark,
        [(i, [float(i)]) for i in range(6)],
        "passage_id bigint, embedding array<float>",
    )
    index = VectorIndex(spark, str(tmp_path), retrieval.PASSAGE_SEARCH)
    for active_ids in (0, 1, 2, 3), (2, 3, 4), (0, 3, 5):
        index.update(items_df.filter(col("passage_id").isin(*active_ids)))
        assert_rows_equal(index.live().select("passage_id"), zip(active_ids))


def test_comparisons_per_vector_stay_bounded_as_collection_grows(spark, monkeypatch):
    original_candidates = Search.candidates
    comparisons_per_vector = []

    def candidates_spy(search, queries, items):
        pairs_df = queries.select(explode("groups").alias("group")).join(
            items.select("group"), "group"
        )
        comparisons_per_vector.append(pairs_df.count() / items.count())
        return original_candidates(search, queries, items)

    monkeypatch.setattr(Search, "candidates", candidates_spy)
    for num_pages in 200, 800:
        rng = np.random.default_rng(0)
        vectors = rng.normal(0, 1, (num_pages, 32)).repeat(8, axis=0) + rng.normal(
            0, 0.5, (8 * num_pages, 32)
        )
        items_df = create_df(
            spark, enumerate(vectors.tolist()), "id bigint, embedding array<double>"
        )
        distances = pairwise_squared_distances(vectors, vectors)
        np.fill_diagonal(distances, np.inf)
        neighbours_df = cells.neighbours(
            items_df, "id", shape=cells.TreeConfig(leaf_size=32)
        )
        assert (
            measure_recall(
                neighbours_df, range(len(vectors)), range(len(vectors)), distances
            )
            >= 0.95
        )
    assert (
        comparisons_per_vector[1] < 1.5 * comparisons_per_vector[0]
        and comparisons_per_vector[1] < 1.5 * 32 * cells.NUM_PROBES
    )


def test_recall_report_matches_measured_recall(spark, awkward_dir, tmp_path):
    questions = read_valid_vector_rows(awkward_dir, "questions")
    passages = candidates(awkward_dir)
    ids = [row["question_id"] for row in questions], [
        row["passage_id"] for row in passages
    ]
    _, hit_counts, correct_counts = zip(
        *collect_rows(
            retrieval.retrieval_recall(spark, awkward_dir, tmp_path, reach=0.0)
        )
    )
    hits_df = retrieval.vector_top_k_approx(spark, awkward_dir, tmp_path, reach=0.0)
    assert (
        sum(correct_counts) / sum(hit_counts)
        == measure_recall(
            hits_df,
            *ids,
            pairwise_squared_distances(matrix(questions), matrix(passages)),
        )
        < 1
    )


def test_deep_tree_exceeding_broadcast_limit_is_exact_at_full_reach(
    spark, awkward_dir, tmp_path
):
    tree_config = cells.TreeConfig(
        leaf_size=16,
        crowded_leaves=8,
        max_children=2,
        max_broadcast_centres=2,
        block_rows=100,
    )
    passages_df = collection.filter_searchable(
        datasets.read(spark, awkward_dir, "passages")
    )
    VectorIndex(spark, str(tmp_path), retrieval.PASSAGE_SEARCH, tree_config).build(
        passages_df
    )

    index = VectorIndex(spark, str(tmp_path), retrieval.PASSAGE_SEARCH, tree_config)
    assert index.centres.read().agg(F.max("level")).first()[0] >= 3
    leaf_sizes = [
        size for _, size in collect_rows(index.vectors.read().groupBy("group").count())
    ]
    assert sum(leaf_sizes) == passages_df.count() and min(leaf_sizes) >= 4
    hits_df = index.search(
        collection.filter_valid_embeddings(
            datasets.read(spark, awkward_dir, "questions")
        ).distinct(),
        reach=1.0,
    )
    assert_matches_sql(
        hits_df.select(*retrieval.HIT_COLUMNS),
        retrieval_sql.NEAREST_PASSAGES,
        awkward_dir,
    )


def test_tree_splits_dense_cluster_but_not_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    dense_cluster = 5 + rng.normal(0, 1e-3, (1000, 8))
    duplicates = np.full((1000, 8), -5.0)
    vectors = np.vstack([rng.normal(0, 1, (1000, 8)), dense_cluster, duplicates])
    items_df = create_df(
        spark, enumerate(vectors.tolist()), "id bigint, embedding array<double>"
    )
    tree_config = cells.TreeConfig(leaf_size=32, crowded_leaves=8, block_rows=500)
    tree = cells.CellTree.train(items_df, Search("asker", ["id"]), tree_config)
    distinct_counts_df = (
        tree.place(items_df)
        .groupBy("group")
        .agg(count_distinct("embedding").alias("vectors"))
    )
    assert distinct_counts_df.agg(F.max("vectors")).first()[0] <= 8 * 32
    assert tree.to_table().agg(F.max("level")).first()[0] == 2


@pytest.mark.parametrize(("reach", "share"), [(cells.DEFAULT_REACH, 0.95), (1.0, 1.0)])
def test_passage_neighbours_meet_recall_threshold(spark, data_dir, reach, share):
    passages = candidates(data_dir)
    ids = [row["passage_id"] for row in passages]
    distances = pairwise_squared_distances(matrix(passages), matrix(passages))
    np.fill_diagonal(distances, np.inf)
    assert (
        measure_recall(
            retrieval.passage_neighbors_approx(spark, data_dir, reach),
            ids,
            ids,
            distances,
        )
        >= share
    )


@pytest.mark.parametrize(
    "vectors",
    [[[1.0]], [[1.0], [3.0], [1.0]], [[2.0]] * 40],
    ids=["one", "three", "all equal"],
)
def test_neighbours_are_exact_for_small_collections(spark, vectors):
    distances = pairwise_squared_distances(np.array(vectors), np.array(vectors))
    np.fill_diagonal(distances, np.inf)
    neighbours_df = cells.neighbours(
        create_df(spark, enumerate(vectors), "id bigint, embedding array<float>"), "id"
    )
    assert (
        measure_recall(
            neighbours_df, range(len(vectors)), range(len(vectors)), distances
        )
        == 1.0
    )


def test_retrieval_with_fitted_embeddings_approximates_stored_embeddings(
    spark, data_dir, tmp_path
):
    def read_rows_with_text(dataset_name, column):
        return [
            row
            for row in read_valid_vector_rows(data_dir, dataset_name)
            if any(map(str.isalnum, row[column] or ""))
        ]

    questions = read_rows_with_text("questions", "question")
    passages = read_rows_with_text("passages", "text")
    hits = sorted(
        collect_rows(retrieval.corpus_fitted_retrieval(spark, data_dir, tmp_path))
    )
    assert [hit[:2] for hit in hits] == [
        (row["question_id"], rank) for row in questions for rank in (1, 2, 3, 4)
    ]
    assert len(
        {(question_id, passage_id) for question_id, _, passage_id in hits}
    ) == len(hits)
    if len(passages) >= 500:
        distances = pairwise_squared_distances(matrix(questions), matrix(passages))
        get_position = [row["passage_id"] for row in passages].index
        mean_hit_distance = np.mean(
            [
                distances[i // 4, get_position(passage_id)]
                for i, (_, _, passage_id) in enumerate(hits)
            ]
        )
        assert distances.mean() - mean_hit_distance >= 0.7 * (
            distances.mean() - np.sort(distances)[:, :4].mean()
        )

    load_embedder = word_vectors.make_embedder_loader(
        Table(spark, f"{tmp_path}/word_vectors").read()
    )
    assert_rows_equal(
        embed(create_df(spark, [("neverseenword",)], "text string"), load_embedder),
        [("neverseenword", [0.0] * 64)],
    )


def test_rare_word_in_large_vocabulary_retrieves_its_document(spark):
    common_texts = [
        " ".join(f"a{text_idx}x{word_idx}" for word_idx in range(2000))
        for text_idx in range(34)
    ]
    texts_df = create_df(
        spark,
        enumerate([*common_texts, *common_texts, "zyzzyva zenith"]),
        "id int, text string",
    )
    load_embedder = word_vectors.make_embedder_loader(word_vectors.fit(texts_df))
    question_df = embed(
        create_df(spark, [(0, "zyzzyva")], "asker int, text string"), load_embedder
    )
    assert 68 in [
        row.id
        for row in Search("asker", ["id"])
        .nearest(question_df, embed(texts_df, load_embedder))
        .collect()
    ]


def test_answers_questions_from_retrieved_passages(spark, data_dir):
    answers_df = retrieval.answer_questions(spark, data_dir)
    assert_matches_sql(
        answers_df.select("question_id", "prompt"), retrieval_sql.PROMPTS, data_dir
    )
    expected_contexts = run_sql(retrieval_sql.CONTEXTS, data_dir).drop_columns(
        "passage_ids"
    )
    assert_rows_equal(
        answers_df.select("question_id", "context"), collect_rows(expected_contexts)
    )
    assert_answers_quote_their_context(collect_rows(answers_df))


def test_page_question_answering_matches_reference_after_rerun(
    spark, data_dir, tmp_path
):
    chunks = reference_page_chunks(data_dir)
    expected = []
    vectors = np.array([row[-1] for row in chunks])
    for row in read_dataset(data_dir, "benchmark"):
        top_indices = (
            []
            if row["text"] is None
            else nearest(
                pairwise_squared_distances([reference_embedding(row["text"])], vectors)[
                    0
                ].round(9)
            )
        )
        context = "\n".join(chunks[i][-2] for i in top_indices)
        expected.append(
            (
                row["item_id"],
                context,
                f"Question: {row['text'] or ''}\nContext: {context}\nAnswer:",
            )
        )
    retrieval.page_question_answering(spark, data_dir, tmp_path)
    answers_df = retrieval.page_question_answering(spark, data_dir, tmp_path)
    assert_rows_equal(answers_df.select("item_id", "context", "prompt"), expected)
    assert_answers_quote_their_context(collect_rows(answers_df))


def test_model_errors_are_isolated_per_row_and_rerun_adds_only_new_questions(
    spark, awkward_rows, tmp_path
):
    def make_model_loader(model_name):
        def model(prompt, question, **_):
            if question == "fail":
                raise TimeoutError("too slow")
            return None if question == "silent" else f"{model_name} on {prompt}"

        return lambda: model

    def run_job(questions, model_name):
        asked_at = awkward_rows["questions"][0][1]
        write_dataset(
            tmp_path,
            "questions",
            [
                (question_id, asked_at, None, text, [0.0] * 64)
                for question_id, text in questions.items()
            ],
        )
        return retrieval.generate_answers(
            spark,
            tmp_path,
            tmp_path / "work",
            "{{{question}}}",
            make_model_loader(model_name),
        )

    write_dataset(tmp_path, "passages", awkward_rows["passages"])
    run_job({1: "a", 2: "fail", 3: "silent"}, "first")
    assert_rows_equal(
        run_job({1: "a", 4: "b"}, "second").select("question_id", "answer", "error"),
        [
            (1, "first on {a}", None),
            (2, None, "TimeoutError: too slow"),
            (3, None, "TypeError: the model returned NoneType, not text"),
            (4, "second on {b}", None),
        ],
    )


def test_query_model_caches_responses_but_not_failures(spark):
    def load_model():
        calls = []

        def model(prompt):
            calls.append(prompt)
            if len(calls) == 1:
                raise TimeoutError
            return f"call {len(calls)}"

        return model

    prompts_df = create_df(
        spark, [("a",), ("a",), ("a",), ("b",)], "prompt string"
    ).coalesce(1)
    responses_df = prompts_df.select(
        "prompt", query_model(load_model, struct("prompt"))["text"]
    )
    assert_rows_equal(
        responses_df, [("a", None), ("a", "call 2"), ("a", "call 2"), ("b", "call 3")]
    )


def test_fill_template_rejects_unknown_fields(spark):
    with pytest.raises(ValueError, match="contxt"):
        fill_template("{contxt}", context=lit(""))
