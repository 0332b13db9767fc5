import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support.tables import read_dataset
from tidemill.llm import jobs, linear, quality


def test_scores_agree_with_held_out_labels(spark, large_dir):
    keep_by_id = {
        row.doc_id: row.keep for row in jobs.quality_scores(spark, large_dir).collect()
    }
    labels = read_dataset(large_dir, "labels")
    assert len(keep_by_id) == len(read_dataset(large_dir, "documents"))
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"] == 1])
        > 0.99
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        < 0.02
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.55, 0.99])
    specificity = np.array([0.9, 0.6, 0.8, 0.5, 0.4])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = quality.estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.02)


def test_linear_model_recovers_weights_from_soft_labels():
    rng = np.random.default_rng(0)
    features = linear.SparseRows.counted(
        rng.integers(0, 3000, 9000), rng.integers(0, 20, 9000), 3000
    )
    true_model = linear.LinearModel(rng.normal(size=20), -0.5)
    model = linear.fit(features, true_model.probabilities(features), np.full(20, 10.0))
    assert [*model.weights, model.bias] == pytest.approx(
        [*true_model.weights, true_model.bias], abs=0.03
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 3 + doc_id)) for doc_id in range(200)]
    )
    assert (
        quality.score_documents(docs, quality.fit(docs, max_examples=100))
        .filter("keep")
        .count()
        == 200
    )


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(odd_docs):
    rows = quality.score_documents(odd_docs, quality.fit(odd_docs)).collect()
    assert sorted(repr(row.doc_id) for row in rows) == sorted(
        repr(doc_id) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in rows if row.score == row.weak_label == 0} == {1, 2, 3}
    assert all(row.keep for row in rows if row.doc_id in (5, 6, None))


def test_handles_empty_input(no_docs):
    assert quality.score_documents(no_docs, quality.fit(no_docs)).collect() == []
