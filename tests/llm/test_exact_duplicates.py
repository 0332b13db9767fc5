from tests.llm.samples import EDGE_CASE_ROWS, assert_filtered_rows, documents
from tests.support.tables import assert_matches_sql, assert_rows_equal
from tidemill.llm import exact_duplicates, jobs, jobs_sql
from tidemill.workspace import spooled


def test_duplicate_groups_match_sql(spark, small_dir):
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, small_dir),
        jobs_sql.EXACT_DUPLICATE_GROUPS,
        small_dir,
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    spooled_dfs = []
    monkeypatch.setattr(
        exact_duplicates,
        "spooled",
        lambda df: spooled_dfs.append(spooled(df)) or spooled_dfs[-1],
    )
    prefix = "s" * 300
    docs = documents(
        spark,
        enumerate(
            [f"{prefix}a", f"{prefix}a", f"{prefix}A", f"b{prefix}", f"{prefix}a "]
        ),
    )
    assert_rows_equal(
        exact_duplicates.copies(docs).drop("text_hash"),
        [(0, 1, 2, False), (1, 1, 2, True)],
    )
    assert_rows_equal(spooled_dfs[-1].select("doc_id"), [(0,), (1,), (2,)])


def test_deduplicates_skewed_data(spark):
    docs = documents(
        spark,
        [
            (doc_id, f"text {doc_id}" if doc_id % 3 else "common")
            for doc_id in range(3000)
        ],
    )
    expected = [(doc_id, f"text {doc_id}") for doc_id in range(3000) if doc_id % 3] + [
        (2997, "common")
    ]
    assert_filtered_rows(exact_duplicates.drop_exact_duplicates(docs), docs, expected)


def test_treats_null_text_as_empty_and_deduplicates_identical_rows(odd_docs):
    expected = [(1, 2, 2, False), (2, 2, 2, True), (5, 5, 2, True), (5, 5, 2, True)]
    assert_rows_equal(exact_duplicates.copies(odd_docs).drop("text_hash"), expected)
    assert_filtered_rows(
        exact_duplicates.drop_exact_duplicates(odd_docs),
        odd_docs,
        set(EDGE_CASE_ROWS) - {(1, None)},
    )


def test_prefers_non_null_ids_and_keeps_distinct_text_with_reused_id(spark):
    docs = documents(
        spark, [(None, "a"), (1, "a"), (2, "a"), (1, "b"), (None, "c"), (None, "c")]
    )
    assert_filtered_rows(
        exact_duplicates.drop_exact_duplicates(docs),
        docs,
        [(2, "a"), (1, "b"), (None, "c")],
    )


def test_handles_empty_input(no_docs):
    assert_filtered_rows(exact_duplicates.drop_exact_duplicates(no_docs), no_docs, [])
