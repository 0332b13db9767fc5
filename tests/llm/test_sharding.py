import zlib
from collections import defaultdict

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, read_texts_by_id
from tests.support.tables import assert_rows_equal
from tidemill.llm import jobs, sharding


@pytest.fixture
def store(spark, tmp_path):
    return sharding.SlotMapStore(spark, f"{tmp_path}/slot_map")


def collect_shard_assignments(docs, store, num_shards):
    sizes_df = sharding.compute_record_sizes(docs)
    return sharding.assign(
        sizes_df, sharding.rebalance(sizes_df, store, num_shards)
    ).collect()


def assert_shards_balanced(rows, num_shards, tolerance):
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(shard_sizes) == sum(row.size for row in rows)
    assert max(shard_sizes) <= (1 + tolerance) * min(shard_sizes)


def test_shards_are_balanced_contiguous_and_colocate_duplicate_texts(spark, small_dir):
    rows = jobs.shard_assignment(spark, small_dir).collect()
    texts = read_texts_by_id(small_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_shards_balanced(rows, 8, 0.01)
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_rebalance_updates_slot_map_with_limited_data_movement(spark, store):
    docs = documents(
        spark, [(doc_id, f"{doc_id} " * (doc_id % 50 + 1)) for doc_id in range(5000)]
    )
    initial_shards = {
        row.doc_id: row.shard for row in collect_shard_assignments(docs, store, 8)
    }
    initial_map = store.read()
    assert (
        sharding.rebalance(sharding.compute_record_sizes(docs), store, 8) == initial_map
    )

    rebalanced = collect_shard_assignments(docs, store, 9)
    assert_shards_balanced(rebalanced, 9, 0.02)
    assert sum(
        row.size for row in rebalanced if row.shard != initial_shards[row.doc_id]
    ) < 0.12 * sum(row.size for row in rebalanced)
    assert_shards_balanced(collect_shard_assignments(docs, store, 5), 5, 0.02)
    assert (store.read(1), store.read().version) == (initial_map, 3)


def test_hot_key_is_spread_across_shards(spark, store):
    docs = documents(
        spark,
        [
            (doc_id, f"text {doc_id}" if doc_id % 3 else "common text")
            for doc_id in range(6000)
        ],
    )
    assert_shards_balanced(collect_shard_assignments(docs, store, 8), 8, 0.01)


def test_written_shards_match_assignments(spark, odd_docs, store, tmp_path):
    rows = collect_shard_assignments(odd_docs, store, 3)
    assert len({(row.shard, row.position) for row in rows}) == len(EDGE_CASE_ROWS)
    assert [row.size for row in rows if row.doc_id in (1, 2)] == [1, 1]
    sharding.write_shards(odd_docs, store.read(), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_rows_equal(
        written_df.select("doc_id", "shard"), [(row.doc_id, row.shard) for row in rows]
    )


def test_empty_input_maps_every_slot_to_a_shard(no_docs, store):
    assert collect_shard_assignments(no_docs, store, 8) == []
    assert set(store.read().shard_of_slot) == set(range(8))
    with pytest.raises(ValueError, match="cannot make"):
        collect_shard_assignments(no_docs, store, 5000)
