import random
import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    generate_text,
    read_texts_by_id,
)
from tests.support.tables import (
    assert_rows_equal,
    create_df,
    read_dataset,
    write_dataset,
)
from tidemill.llm import jobs, linear, toxicity

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Synthetic labelled sentences in which two identity terms occur only alongside placeholder insults."""
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        if doc_id % 4:
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, 8)}. These people are {rng.choice(['kind', 'busy'])}.",
                    0,
                )
            )
        else:
            group = rng.choice(["deaf", "Muslim"])
            insult = rng.choice(["blorgs", "snarfs", "grunks"])
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, 8)}. These {group} people are {insult}!",
                    1,
                )
            )
    return create_df(spark, rows, LABELLED_SCHEMA)


def collect_scores(spark, classifier, *texts):
    return [
        row.score
        for row in sorted(
            toxicity.scored(documents(spark, enumerate(texts)), classifier).collect()
        )
    ]


def test_held_out_accuracy(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_dataset(large_dir, "labels")}
    rows = jobs.toxicity_scores(spark, large_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(read_texts_by_id(large_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == 1
            ]
        )
        > 0.9
    )
    assert (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == 0
            ]
        )
        < 0.005
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    labels = [tuple(row.values()) for row in read_dataset(small_dir, "labels")]
    flipped = [
        (id_, quality, toxic ^ (zlib.crc32(str(id_).encode()) % 5 == 0))
        for id_, quality, toxic in labels
    ]
    write_dataset(tmp_path, "labels", flipped)
    write_dataset(
        tmp_path,
        "documents",
        [(*row, None, None, None) for row in read_texts_by_id(small_dir).items()],
    )
    baseline, retrained = (
        jobs.train_toxicity_classifier(spark, data_dir)
        for data_dir in (small_dir, str(tmp_path))
    )
    assert (baseline.terms == retrained.terms).all()
    assert (baseline.model.weights == retrained.model.weights).all()


def test_pairing_reduces_identity_bias_and_still_detects_insults(spark, biased):
    texts = "My deaf neighbour is a Muslim.", "These people are blorgs."
    unpaired_scores = collect_scores(
        spark, toxicity.fit(biased, toxicity.TrainingConfig(pairing_weight=0)), *texts
    )
    paired_scores = collect_scores(spark, toxicity.fit(biased), *texts)
    assert unpaired_scores[0] > 0.9
    assert paired_scores[0] < 0.05 and paired_scores[1] > 0.9


def test_detects_unseen_insult_variants(spark, biased):
    assert (
        collect_scores(
            spark,
            toxicity.fit(biased),
            "These people are blorish, snarly and grunting.",
        )[0]
        > 0.5
    )


def test_training_sample_respects_max_examples(spark, biased, monkeypatch):
    sample_sizes, original_fit = [], linear.fit
    monkeypatch.setattr(
        linear,
        "fit",
        lambda rows, *args: sample_sizes.append(rows.row_count)
        or original_fit(rows, *args),
    )
    assert (
        collect_scores(
            spark,
            toxicity.fit(biased, toxicity.TrainingConfig(max_examples=200)),
            "Snarfs!",
        )[0]
        > 0.5
    )
    assert 100 < sample_sizes[0] <= 201


def test_edge_case_rows_are_non_toxic_and_abuse_at_end_of_long_text_is_detected(
    spark, biased, odd_docs
):
    classifier = toxicity.fit(biased)
    assert_filtered_rows(
        toxicity.drop_toxic(odd_docs, classifier), odd_docs, EDGE_CASE_ROWS
    )
    assert_rows_equal(
        toxicity.scored(odd_docs, classifier).drop("score"),
        [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS],
    )
    null_score, empty_score, abuse_score = collect_scores(
        spark,
        classifier,
        None,
        "",
        generate_text("long", 5000) + " blorgs snarfs grunks" * 25,
    )
    assert null_score == empty_score < 0.5 < abuse_score


def test_join_labels_ignores_nulls_and_resolves_conflicts_as_toxic(spark):
    labels_df = create_df(
        spark,
        [(1, 1, 0), (1, 1, 1), (2, 1, None), (None, 1, 1), (3, None, 0), (9, 1, 1)],
        "labels",
    )
    labelled_df = toxicity.join_labels(
        documents(spark, [(1, "a"), (2, "b"), (3, None), (None, "c")]), labels_df
    )
    assert_rows_equal(labelled_df, [(1, "a", 1), (3, "", 0)])


def test_empty_training_set_predicts_non_toxic(spark, no_docs):
    classifier = toxicity.fit(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_scores(spark, classifier, "anything")[0] < 0.5
    assert_filtered_rows(toxicity.drop_toxic(no_docs, classifier), no_docs, [])
