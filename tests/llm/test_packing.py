import math
import os
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, read_texts_by_id
from tests.support.failures import losing_shuffle_output
from tidemill.llm import jobs, packing, tokens
from tidemill.workspace import spooled

TEXT_FRAGMENTS = [*"ab1é .,!'\n\n\t  😀<", "'s", "the", "<|endoftext|>"]


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_and_encoder(name):
    return Tokenizer.from_file(get_tokenizer_path(name)), tokens.CachingEncoder(
        Path(get_tokenizer_path(name)).read_text(), []
    )


def reference_token_ids(text, name=jobs.TOKENIZER_FILE):
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def ids_to_bytes(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text), 0]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids_to_bytes(
                token_ids[start:end]
            )


def get_validated_sequence_lengths(rows):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def reference_bin_packing(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            (a + b, b, a)
            for i, a in enumerate(remaining)
            for b in remaining[i + 1 :]
            if current_bin[-1] < a + b <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            _, shorter, longer = max(pairs)
            remaining.remove(shorter)
            remaining.remove(longer)
            remaining, current_bin = sorted(
                [*remaining, current_bin[-1]], reverse=True
            ), [*current_bin[:-1], longer, shorter]
        bins.append(current_bin)
    return bins


def test_corpus_pieces_match_reference_and_pack_within_one_percent_of_lower_bound(
    spark, small_dir
):
    rows = jobs.packed_pieces(spark, small_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(read_texts_by_id(small_dir).items(), 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    lengths = get_validated_sequence_lengths(rows)
    assert max(lengths) <= 2048
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = tokenizer_and_encoder(name)[1].encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        ids_to_bytes(reference_token_ids(text, name)) for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 10_000)
    encoder = tokens.CachingEncoder(
        Path(get_tokenizer_path()).read_text(), word_cache := []
    )
    for text in (generate_text(seed, 100) for seed in range(30)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            ids_to_bytes(reference_token_ids(text))
        ]
        assert sum(batch.nbytes for batch in word_cache) <= 10_000


def test_swapping_one_piece_for_two_reduces_sequence_count():
    # First-fit decreasing alone needs three sequences: 5 + 4, 4 + 3 + 2, and 2.
    assert list(packing.plan_packing(Counter([5, 4, 4, 3, 2, 2]), 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_plan_matches_reference_bin_packing(lengths):
    planned_bins = [
        pattern
        for pattern, repeats in packing.plan_packing(Counter(lengths), 20)
        for _ in range(repeats)
    ]
    assert planned_bins == reference_bin_packing(lengths, 20)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = {length: 10**9 + 7919 * length**2 % 10**9 for length in range(1, 2049)}
    assert len(list(packing.plan_packing(counts, 2048))) < 4 * 2048


def test_edge_case_rows_round_trip_despite_shuffle_loss(spark, odd_docs):
    with losing_shuffle_output(spark):
        packed_df = spooled(
            packing.pack(tokens.pieces(odd_docs, get_tokenizer_path(), 512, 0), 512)
        )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        reference_pieces(EDGE_CASE_ROWS, 512)
    )
    assert max(get_validated_sequence_lengths(rows)) == 512
    unpacked = Counter()
    for row in packing.assemble_sequences(packed_df).collect():
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 512], strict=True
        ):
            unpacked[doc_id, row.ids[4 * start : 4 * end]] += 1
    assert unpacked == Counter((row.doc_id, row.ids) for row in rows)


def test_splits_document_only_when_it_exceeds_capacity(spark):
    pieces_df = tokens.pieces(
        documents(spark, [(1, " a" * 7), (2, " a" * 8)]), get_tokenizer_path(), 8, 0
    )
    assert sorted(row[:4] for row in pieces_df.collect()) == [
        (1, 0, 0, 8),
        (2, 0, 0, 1),
        (2, 1, 1, 8),
    ]
    with pytest.raises(ValueError, match="1 to 7 tokens"):
        packing.pack(pieces_df, 7)


def test_handles_empty_input(no_docs):
    assert jobs.build_packing_manifest(no_docs).collect() == []
