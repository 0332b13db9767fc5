import zlib

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    replace_words,
    generate_text,
)
from tests.support.tables import write_dataset
from tidemill.sources.datasets import read
from tidemill.workspace import spooled

BENCHMARK_ITEM = generate_text("benchmark item", 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(200)}
# 'blorg' and 'snarf' are placeholders for toxic terms.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 60)} blorg snarf" for doc_id in range(200, 260)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[0],
    301: CLEAN_DOCS[0],
    302: replace_words(CLEAN_DOCS[1], 50),
    303: replace_words(CLEAN_DOCS[1], 50, 90),
}
CONTAMINATED_DOCS = {
    400: f"{generate_text(400, 80)} {BENCHMARK_ITEM} {generate_text(401, 80)}"
}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{generate_text(doc_id, 80)} {generate_text('common passage', 60)}"
    for doc_id in range(500, 505)
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("planted")
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | SHARED_PASSAGE_DOCS
    )
    write_dataset(
        folder,
        "documents",
        [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()],
    )
    write_dataset(
        folder,
        "labels",
        [(doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in range(0, 260, 2)],
    )
    return write_dataset(folder, "benchmark", [(1, BENCHMARK_ITEM)])


def test_stages_drop_expected_rows_and_failed_run_resumes(
    spark, planted_dir, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    failing_stage = (
        "near_dedup",
        lambda spark, docs, sf_dir: docs.filter("raise_error('stopped') IS NULL"),
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, None) for name, _ in stages[:2]), *stages[2:]],
    )
    manifest_df = corpus_pipeline.run(spark, planted_dir, str(tmp_path))

    remaining = {
        row.doc_id: row for row in read(spark, planted_dir, "documents").collect()
    }
    for num_stages, dropped_ids in enumerate(
        [TOXIC_DOCS, {0, 300}, {302, 303}, CONTAMINATED_DOCS], 1
    ):
        remaining = {
            doc_id: row
            for doc_id, row in remaining.items()
            if doc_id not in dropped_ids
        }
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:num_stages])
        assert sorted(
            corpus_pipeline.run(spark, planted_dir, str(tmp_path)).collect()
        ) == sorted(remaining.values())
    assert sorted(row.doc_id for row in manifest_df.collect()) == sorted(remaining)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name, _ in stages])
    sequences_df = corpus_pipeline.training_sequences(spark, planted_dir, str(tmp_path))
    sequence_bytes = dict(sequences_df.select("sequence_id", "ids").collect())
    pieces = manifest_df.collect()
    assert sum(map(len, sequence_bytes.values())) == sum(
        4 * piece.length for piece in pieces
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                sequence_bytes[piece.sequence_id][4 * piece.offset :][
                    : 4 * piece.length
                ]
            )
            == piece.ids_crc32
        )


def test_all_stages_handle_edge_case_rows(spark, planted_dir, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spooled(stage(spark, docs, planted_dir))
    expected = set(EDGE_CASE_ROWS) - {(1, None), (3, " \n\t")}
    assert_filtered_rows(docs, odd_docs, expected)
    assert corpus_pipeline.pack_sequences(spark, docs, planted_dir).filter(
        "piece = 0"
    ).count() == len(expected)


def test_handles_empty_tables(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
