import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    replace_words,
    generate_text,
    read_texts_by_id,
)
from tests.support.tables import assert_rows_equal, create_df, read_dataset
from tidemill.llm import corpus, decontamination, jobs, simhash


def normalize_text(text):
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def collect_contamination(spark, docs, items):
    matches_df = decontamination.find_contamination(
        documents(spark, docs), create_df(spark, items, "benchmark")
    )
    return {(row.doc_id, row.item_id): row for row in matches_df.collect()}


def build_shingles(words):
    return set(zip(words, words[1:], words[2:], strict=False))


def brute_force_containment(docs, items):
    """Yield the maximum weighted containment over all windows for each (document, item) pair sharing a shingle."""
    items = {item_id: normalize_text(text).split() for item_id, text in items}
    item_freqs = Counter(
        shingle for words in items.values() for shingle in build_shingles(words)
    )
    get_idf = {
        shingle: math.log1p(len(items) / count) for shingle, count in item_freqs.items()
    }.get
    for doc_id, text in docs:
        words = normalize_text(text).split()
        for item_id, item in items.items():
            item_shingles, width = build_shingles(item), len(item) + 2 * (
                len(item) // 4
            )
            if item_shingles & build_shingles(words):
                overlaps = (
                    item_shingles & build_shingles(words[start : start + width])
                    for start in range(len(words))
                )
                yield (doc_id, item_id), max(
                    sum(map(get_idf, overlap)) for overlap in overlaps
                ) / sum(map(get_idf, item_shingles))


def test_contamination_report_matches_substring_search(spark, small_dir):
    items = [
        normalize_text(item["text"]) for item in read_dataset(small_dir, "benchmark")
    ]
    counts = {
        doc_id: sum(map(normalize_text(text).__contains__, items))
        for doc_id, text in read_texts_by_id(small_dir).items()
    }
    assert any(counts.values())
    report_df = jobs.benchmark_contamination(spark, small_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows_equal(
        report_df, [(doc_id, count > 0, count) for doc_id, count in counts.items()]
    )


def test_fingerprints_are_bitwise_majority_of_word_hashes(spark):
    docs = documents(spark, [(1, generate_text("windows", 150)), (2, "same " * 130)])
    widths = (1, 7, 40, 63)
    hashed_df = docs.select(
        "doc_id", simhash.features(corpus.extract_words("text"), 1).alias("hashes")
    )
    expected = []
    for doc_id, hashes in hashed_df.collect():
        for width in widths:
            for start in range(0, len(hashes) - width + 1, 3):
                bit_counts = [
                    sum(value >> bit & 1 for value in hashes[start : start + width])
                    for bit in range(64)
                ]
                unsigned = sum(
                    1 << bit for bit in range(64) if bit_counts[bit] > width // 2
                )
                expected.append(
                    (doc_id, start, width, unsigned - (unsigned >> 63 << 64))
                )
    assert_rows_equal(simhash.fingerprint_windows(hashed_df, widths, 3), expected)


@pytest.mark.parametrize("radius", [0, 3, 6, 7])
def test_fingerprints_within_hamming_radius_share_a_join_key(spark, radius):
    rng, rows = random.Random(radius), []
    for pair_id in range(2000):
        fingerprint = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        rows += [
            (pair_id, True, fingerprint - 2**63),
            (pair_id, False, (fingerprint ^ flip_mask) - 2**63),
        ]
    fingerprints_df = create_df(
        spark, rows, "pair int, probe boolean, fingerprint bigint"
    ).withColumn("width", lit(11))
    probe_df = fingerprints_df.filter("probe").select(
        "pair", explode(simhash.build_probe_keys(radius))
    )
    index_df = fingerprints_df.filter("NOT probe").select(
        "pair", explode(simhash.build_index_keys(radius))
    )
    assert probe_df.intersect(index_df).select("pair").distinct().count() == 2000


@pytest.mark.parametrize(
    ("sizes", "broadcast_keys"),
    [((2, 5, 30), 10**6), ((8, 13, 14, 24, 57, 300), 15_000)],
)
def test_detects_items_of_any_length_at_any_offset(
    spark, monkeypatch, sizes, broadcast_keys
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", broadcast_keys)
    items = [(size, generate_text(size, size)) for size in sizes]
    docs = [
        (10 * size + offset, f"{generate_text('lead', offset)}\n({text.upper()})")
        for size, text in items
        for offset in range(6)
    ]
    matches = {
        pair: (row.start, row.similarity)
        for pair, row in collect_contamination(spark, docs, items).items()
    }
    assert matches == {(doc_id, doc_id // 10): (doc_id % 10, 1.0) for doc_id, _ in docs}


def test_detects_edited_items_without_false_positives_from_partial_overlap(spark):
    item = generate_text("item", 40)
    preamble = generate_text("instructions", 40)
    items = [
        (0, item),
        *(
            (item_id, f"{preamble} {generate_text(item_id, 14)}")
            for item_id in range(1, 30)
        ),
    ]
    words = item.split()
    positives = [replace_words(item, position) for position in range(40)]
    positives += [
        " ".join([*words[:15], "two", "more", *words[15:]]),
        " ".join(words[:22] + words[24:]),
    ]
    negatives = [
        " ".join(reversed(words)),
        " ".join(words[:20]),
        f"{preamble} {generate_text('new question', 14)}",
    ]
    docs = [
        (i, f"{generate_text(i, 50)} {text} {generate_text('end', 50)}")
        for i, text in enumerate(positives + negatives, 100)
    ]
    matches = collect_contamination(spark, docs, items)
    assert set(matches) == {(100 + i, 0) for i in range(len(positives))}
    assert matches[120, 0].similarity == pytest.approx(35 / 38)


def test_detects_all_edited_items_above_threshold(spark):
    # The benchmark items and their edited variants are synthetic.
    rng, variants = random.Random(0), []
    items = [(size, generate_text(size, size)) for size in range(15, 60)]
    items += [
        (
            item_id,
            f"{generate_text('instructions', 30)} {generate_text(item_id, item_id - 97)}",
        )
        for item_id in range(100, 110)
    ]
    for _, text in items:
        for num_edits in (1, 2, 3) * 4:
            words = text.split()
            for position in rng.sample(range(len(words)), num_edits):
                words[position : position + 1] = rng.choice(
                    [["other"], [], ["extra", *words[position : position + 1]]]
                )
            variants.append(words)
        words = text.split()
        head = words[: len(words) // 2]
        tail = words[len(words) // 2 :]
        variants += [
            tail + head,
            head + ["gap"] * (len(words) // 3) + tail,
            head + ["gap"] * 200 + tail,
        ]
    docs = [
        (i, f"{'lead ' * (i % 9)}{' '.join(words)} {generate_text('end', 20)}")
        for i, words in enumerate(variants)
    ]
    expected_scores = dict(brute_force_containment(docs, items))
    matches = {
        pair: row.similarity
        for pair, row in collect_contamination(spark, docs, items).items()
    }
    expected_pairs = {
        pair for pair, similarity in expected_scores.items() if similarity > 0.6 + 1e-9
    }
    assert not expected_pairs - set(
        matches
    ), f"{len(expected_pairs - set(matches))} of {len(expected_pairs)} missed"
    assert min(matches.values()) >= 0.6
    assert matches == pytest.approx({pair: expected_scores[pair] for pair in matches})


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_ROWS[8][1].split()[-30:])
    items = [
        (1, suffix),
        (1, suffix),
        (None, EDGE_CASE_ROWS[6][1]),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    clean_df = decontamination.drop_contaminated(
        odd_docs, create_df(spark, items, "benchmark").withColumn("words", lit(1))
    )
    assert_filtered_rows(
        clean_df,
        odd_docs,
        [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (6, 8)],
    )


def test_handles_empty_tables(spark, no_docs, odd_docs):
    benchmark_df = create_df(spark, [(1, generate_text("item", 20))], "benchmark")
    assert_filtered_rows(
        decontamination.drop_contaminated(no_docs, benchmark_df), no_docs, []
    )
    assert_filtered_rows(
        decontamination.drop_contaminated(odd_docs, benchmark_df.limit(0)),
        odd_docs,
        EDGE_CASE_ROWS,
    )
