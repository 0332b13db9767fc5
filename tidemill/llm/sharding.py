"""Size-balanced sharding using a fixed number of virtual slots.

Records are hashed to slots, and a small versioned map assigns each slot to a shard. Rebalancing
updates that map, so only the records in reassigned slots have to move.

Identical texts hash to the same slot, and so the same shard. The exception is a skewed text, whose
duplicates would fill over half a shard: those are spread across all slots by document id.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, pmod, when, xxhash64

from tidemill.llm import corpus
from tidemill.sources.folder import Folder

VIRTUAL_SLOTS = 4096
UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping, with the hashes of the skewed texts that are spread by id."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]

    def slot(self, doc_id: Column, text_hash: Column) -> Column:
        routing_hash = when(
            text_hash.isin(self.spread_texts), xxhash64(doc_id)
        ).otherwise(text_hash)
        return pmod(routing_hash, len(self.shard_of_slot)).cast("int")

    def shard(self, slot: Column) -> Column:
        return corpus.to_literal(self.shard_of_slot, "array<int>")[slot]


class SlotMapStore:
    """Versioned storage for a slot map. Each version is written atomically and is immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version. By default, return the latest version, or None if the store is empty."""
        version = version or self._folder.count("*.json")
        return (
            SlotMap(**json.loads(self._folder.read_text(f"{version:06}.json")))
            if version
            else None
        )

    def add(self, slot_map: SlotMap) -> SlotMap:
        self._folder.publish_text(
            f"{slot_map.version:06}.json", json.dumps(asdict(slot_map))
        )
        return slot_map


def compute_record_sizes(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``size`` (the text's UTF-8 bytes plus a separator) and ``extra_cols``."""
    size = octet_length("text").cast("long") + 1
    return corpus.select_hashed_texts(docs_df).select(
        "doc_id", "text_hash", size.alias("size"), *extra_cols
    )


def rebalance(
    sizes_df: DataFrame,
    store: SlotMapStore,
    num_shards: int,
    num_slots: int = VIRTUAL_SLOTS,
) -> SlotMap:
    """Rebalance the stored map over ``num_shards`` using :func:`compute_record_sizes` output, and save any change.

    ``num_slots`` applies only to the first version. Set it to roughly 100 times the largest expected shard count.
    """
    current_map = store.read() or SlotMap(0, 0, [UNASSIGNED] * num_slots, [])
    if not 0 < num_shards <= len(current_map.shard_of_slot):
        raise ValueError(
            f"{len(current_map.shard_of_slot)} slots cannot make {num_shards} shards"
        )
    updated_map = replace(
        current_map,
        shards=num_shards,
        spread_texts=sorted(
            {*current_map.spread_texts, *_find_skewed_texts(sizes_df, num_shards)}
        ),
    )
    slot = updated_map.slot(col("doc_id"), col("text_hash"))
    slot_bytes = dict(sizes_df.groupBy(slot).agg(F.sum("size")).collect())
    updated_map = replace(
        updated_map,
        shard_of_slot=_balance_slots(current_map.shard_of_slot, slot_bytes, num_shards),
    )
    return (
        current_map
        if updated_map == current_map
        else store.add(replace(updated_map, version=current_map.version + 1))
    )


def assign(sizes_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` to the output of :func:`compute_record_sizes`.

    Positions are zero-based and contiguous within a shard, and ordered by hash so that it is read in shuffled order.
    Every row gets its own position, including duplicates and rows with a null id or text. Texts are never split,
    and empty input returns an empty result.
    """
    slotted_df = sizes_df.withColumn(
        "virtual_slot", slot_map.slot(col("doc_id"), col("text_hash"))
    )
    sharded_df = slotted_df.withColumn("shard", slot_map.shard(col("virtual_slot")))
    return corpus.add_row_number_by_key(
        sharded_df, "shard", ["doc_id", "text_hash"], "position"
    )


def write_shards(docs_df: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to a new Parquet dataset partitioned by ``shard``, replacing any column of that name."""
    doc_key = corpus.document_key()
    shard = slot_map.shard(slot_map.slot(doc_key["doc_id"], doc_key["text_hash"]))
    docs_df.withColumn("shard", shard).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_skewed_texts(sizes_df: DataFrame, num_shards: int) -> list[int]:
    """Return the hashes of duplicated texts totalling over half a shard. There are fewer than ``2 * num_shards``."""
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    text_stats_df = sizes_df.groupBy("text_hash").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    return [
        row.text_hash
        for row in text_stats_df.filter(
            f"copies > 1 AND size > {total_bytes // (2 * num_shards)}"
        ).collect()
    ]


def _balance_slots(
    shard_of_slot: list[int], slot_bytes: dict[int, int], num_shards: int
) -> list[int]:
    """Move unassigned slots and those that fit in a shard's excess load to the least loaded shards, largest first."""
    assignments = list(shard_of_slot)
    loads = [0] * num_shards
    for slot, size in slot_bytes.items():
        if 0 <= assignments[slot] < num_shards:
            loads[assignments[slot]] += size
    target_load = sum(slot_bytes.values()) / num_shards
    slots_to_assign = []
    for slot in sorted(slot_bytes, key=lambda slot: (-slot_bytes[slot], slot)):
        if not 0 <= assignments[slot] < num_shards:
            slots_to_assign.append(slot)
        elif loads[assignments[slot]] - slot_bytes[slot] >= target_load:
            loads[assignments[slot]] -= slot_bytes[slot]
            slots_to_assign.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_to_assign:
        load, assignments[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], assignments[slot]))
    # Assign the remaining empty slots round-robin so that future records have a shard.
    return [
        shard if 0 <= shard < num_shards else slot % num_shards
        for slot, shard in enumerate(assignments)
    ]
