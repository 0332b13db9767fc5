import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    replace_words,
    generate_text,
    read_texts_by_id,
)
from tests.support.failures import losing_shuffle_output
from tests.support.tables import assert_rows_equal
from tidemill.llm import darts, jobs, near_duplicates, overlap


def weights(text):
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def brute_force_clusters(texts):
    """Cluster texts by all-pairs weighted Jaccard similarity."""
    shingles, roots = {doc_id: weights(text) for doc_id, text in texts.items()}, {
        doc_id: doc_id for doc_id in texts
    }
    for left_id, right_id in combinations(texts, 2):
        if (
            roots[left_id] != roots[right_id]
            and similarity(shingles[left_id], shingles[right_id]) >= 0.8 - 1e-12
        ):
            roots_to_merge = roots[left_id], roots[right_id]
            roots = {
                doc_id: min(roots_to_merge) if root in roots_to_merge else root
                for doc_id, root in roots.items()
            }
    cluster_sizes = Counter(roots.values())
    return [
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in roots.items()
    ]


def generate_overlapping_texts():
    """Generate random variants of one text, a transitive chain, texts sharing a long passage, and repetitive texts."""
    rng = random.Random(0)
    base = generate_text("family", 150)
    chain_base = generate_text("chain", 200)
    passage = generate_text("passage", 70)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randrange(6)))
        for _ in range(150)
    ]
    texts += [replace_words(chain_base, *range(0, 18 * step, 6)) for step in range(10)]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(2, 30))}" for seed in range(80)
    ]
    texts += [
        "la di da " * count + generate_text("tail", 8) for count in (2, 5, 20, 25, 400)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_corpus_clusters_match_brute_force(spark, small_dir):
    assert_rows_equal(
        jobs.near_duplicate_classes(spark, small_dir),
        brute_force_clusters(read_texts_by_id(small_dir)),
    )


def test_clusters_match_brute_force_with_split_buckets_and_shuffle_loss(spark):
    texts = generate_overlapping_texts()
    with losing_shuffle_output(spark):
        clusters_df = near_duplicates.cluster_documents(
            documents(spark, texts.items()),
            near_duplicates.NearDuplicateConfig(block_texts=8),
        )
    assert_rows_equal(clusters_df.drop("text_hash"), brute_force_clusters(texts))


def test_dense_cluster_and_shared_passage_avoid_cross_block_comparisons(
    spark, monkeypatch
):
    assignment_dfs = []
    original_link = near_duplicates._link
    monkeypatch.setattr(
        near_duplicates,
        "_link",
        lambda df, *args: assignment_dfs.append(df) or original_link(df, *args),
    )
    cluster_docs = [
        (doc_id, f"{generate_text('page', 100)} visitor {doc_id}")
        for doc_id in range(2000)
    ]
    passage_docs = [
        (doc_id, f"{generate_text('passage', 70)} {generate_text(doc_id, 25)}")
        for doc_id in range(2000, 4000)
    ]
    clusters_df = near_duplicates.cluster_documents(
        documents(spark, cluster_docs + passage_docs),
        near_duplicates.NearDuplicateConfig(block_texts=50),
    )
    assert_rows_equal(
        clusters_df.select("class_id", "class_size").distinct(),
        [(0, 2000), *((doc_id, 1) for doc_id, _ in passage_docs)],
    )
    block_sizes = [
        row["count"]
        for df in assignment_dfs
        for row in df.groupBy("block", "part").count().collect()
    ]
    assert sum(block_sizes) < 6000 and max(block_sizes) < 150


def test_single_block_components_match_brute_force():
    texts = generate_overlapping_texts()
    roots = overlap.find_component_roots(
        darts.build_shingles(pa.array(texts.values()), 5), len(texts), 0.8
    )
    assert roots.tolist() == [row[1] for row in brute_force_clusters(texts)]


@pytest.mark.parametrize(("words", "linked"), [(84, True), (83, False)])
def test_similarity_threshold_is_inclusive(words, linked):
    shingles = darts.build_shingles(
        pa.array([generate_text("edge", 104), generate_text("edge", words)]), 5
    )
    assert (overlap.find_component_roots(shingles, 2, 0.8)[1] == 0) == linked


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (generate_text(1, 12), generate_text(1, 9)),
        (generate_text(2, 30_000), generate_text(2, 10_000)),
        (
            generate_text(3, 300),
            replace_words(generate_text(3, 300), *range(0, 300, 40)),
        ),
        ("a b c " * 500, "a b c " * 10),
        (generate_text(4, 50), generate_text(5, 50)),
    ],
    ids=["short", "long", "edited", "weights differ", "unrelated"],
)
def test_minhash_signatures_approximate_weighted_jaccard_similarity(one, other):
    left, right = darts.compute_minhash_signatures(
        darts.build_shingles(pa.array([one, other]), 5), 4096
    )
    assert np.mean(left == right) == pytest.approx(
        similarity(weights(one), weights(other)), abs=0.025
    )
    assert (
        darts.compute_minhash_signatures(
            darts.build_shingles(pa.array([other]), 5), 4096
        )
        == right
    ).all()


def test_handles_edge_case_rows(spark, odd_docs):
    near_duplicate_df = (
        odd_docs.filter("doc_id = 5")
        .limit(1)
        .replace(EDGE_CASE_ROWS[4][1], f"{EDGE_CASE_ROWS[4][1].upper()} more")
    )
    docs = odd_docs.union(near_duplicate_df.replace(5, None))
    assert_filtered_rows(
        near_duplicates.drop_near_duplicates(docs),
        docs,
        set(EDGE_CASE_ROWS) - {(2, ""), (3, " \n\t")},
    )


def test_handles_empty_input(no_docs):
    assert_filtered_rows(near_duplicates.drop_near_duplicates(no_docs), no_docs, [])
