"""Near-duplicate clustering: LSH on DartMinHash signatures finds candidates, and exact similarity verifies them.

Texts that share a bucket in any band are candidates. Buckets can be huge, so their pairs are never enumerated:

1. Collapse exact duplicates into a single node.
2. Select a pivot per bucket, and assign each node to the lowest-hash pivot among its buckets. Split each
   pivot's nodes into blocks of bounded size, and cluster each block and its pivot exactly in one task.
   This resolves small clusters, and large dense ones in linear time.
3. If a bucket still spans multiple clusters and blocks, nodes outside its largest cluster probe its other
   blocks. This covers every candidate pair that could still merge two clusters, so no link is lost. If such a
   bucket is larger than a block, shingle counts are first used to prune texts with too many unique shingles
   to reach the threshold with any other text, such as those that only share a long passage.
4. Merge the linked clusters by graph contraction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tidemill.llm import arrays, corpus, darts, overlap
from tidemill.operators import traversal
from tidemill.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    sharded_lookup_join,
    with_group_totals,
)
from tidemill.workspace import spooled, get_task_count


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Near-duplicate detection settings. The default bands miss 1 in 16,000 pairs at the similarity threshold.

    A block holds about ``block_bytes`` of text or ``block_texts`` texts, whichever is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    block_bytes: int = 2 << 20
    block_texts: int = 1536


def cluster_documents(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_hash``, its cluster's ``class_id`` and ``class_size``, and a ``kept`` flag.

    Texts are linked if the weighted Jaccard similarity of their shingles meets the threshold, and each connected
    component is a cluster. The lowest id identifies the cluster and is kept; null ids rank last. Texts that are
    null or have no words form one cluster, and long texts use all their shingles. Rows sharing an id are one
    document, which can match on any of its texts. Other columns are ignored, and empty input returns no rows.
    """
    texts = corpus.select_hashed_texts(docs)
    node_id = coalesce(F.min("doc_id"), F.min("text_hash"))
    members = with_group_totals(
        spooled(_assign_lsh_buckets(texts, settings)),
        ["digest"],
        "doc_id",
        node=node_id,
    )
    members = spooled(members.drop("digest"))
    nodes = members.filter("node = coalesce(doc_id, text_hash)").select(
        corpus.finding_key(), "node", "cost", "buckets"
    )

    entries = spooled(_find_candidate_buckets(nodes))
    node_blocks = spooled(_assign_blocks(entries, nodes))
    texts = spooled(_get_node_texts(node_blocks, texts))
    local_labels = spooled(
        _link(
            _build_comparison_groups(node_blocks, _build_pivot_probes(node_blocks)),
            texts,
            settings,
        )
    )
    labeled_nodes = node_blocks.join(
        local_labels.filter("resident")
        .groupBy("node")
        .agg(F.min("label").alias("label")),
        "node",
    )
    probes = spooled(
        _plan_block_probes(
            _find_unresolved_entries(entries, labeled_nodes, texts, settings)
        )
    )
    edges = (
        local_labels
        if probes.isEmpty()
        else local_labels.union(
            spooled(
                _link(_build_comparison_groups(node_blocks, probes), texts, settings)
            )
        )
    )

    clustered = sharded_lookup_join(members, _merged(edges), ["node"], "doc_id")
    clustered = spooled(
        clustered.select(
            "doc_id", "text_hash", coalesce("leader", "node").alias("leader")
        )
    )
    clustered = with_group_totals(
        clustered, ["leader"], "doc_id", class_id=F.min("doc_id"), class_size=count("*")
    )
    return clustered.drop("leader").withColumn("kept", expr("doc_id <=> class_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_documents`: a single copy of the row with the lowest id."""
    return corpus.deduplicate_groups(
        docs, spooled(cluster_documents(docs, settings).filter("class_size > 1"))
    )


def _assign_lsh_buckets(texts: DataFrame, settings: NearDuplicateConfig) -> DataFrame:
    """Compute each text's LSH ``buckets``, one per band, and its ``cost`` as a fraction of block capacity."""

    def compute_buckets(batches: arrays.BatchIterator) -> arrays.BatchIterator:
        for batch in batches:
            shingle_sets = darts.build_shingles(batch["text"], settings.shingle_words)
            bands = darts.compute_minhash_signatures(
                shingle_sets, settings.bands * settings.band_size
            ).reshape(-1, settings.band_size)
            buckets = arrays.to_list_array(
                bands.sum(axis=1).view(np.int64), np.full(len(batch), settings.bands)
            )
            yield batch.drop_columns("text").append_column("buckets", buckets)

    cost = greatest(
        octet_length("text") / settings.block_bytes, lit(1 / settings.block_texts)
    )
    with_metadata = texts.withColumns(
        {"digest": unhex(sha2("text", 256)), "cost": cost}
    )
    schema = (
        "doc_id long, text_hash long, digest binary, cost double, buckets array<long>"
    )
    return arrays.map_text_batches(with_metadata, compute_buckets, schema)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the ``bucket``, ``node`` and selected ``pivot`` for each entry in a bucket with multiple nodes."""
    entries = nodes.select(explode("buckets").alias("bucket"), "node")
    is_shared = F.min("node") < F.max("node")
    shared_buckets = (
        entries.groupBy("bucket").agg(is_shared.alias("shared")).filter("shared")
    )
    entries, _ = split_by_bloom_filter(
        entries, col("bucket"), shared_buckets, col("bucket")
    )
    with_pivots = with_group_totals(
        entries, ["bucket"], "node", pivot=_select_pivot("node"), shared=is_shared
    )
    return with_pivots.filter("shared").drop("shared")


def _select_pivot(node: str) -> Column:
    """Select a pivot pseudorandomly by hash, so it is likely to be representative of its cluster."""
    return min_by(node, xxhash64(node))


def _assign_blocks(entries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each candidate ``node`` with its ``document``, ``cost`` and assigned ``block``."""
    node_pivots = entries.groupBy("node").agg(_select_pivot("pivot").alias("pivot"))
    node_pivots = node_pivots.join(
        nodes.select("node", "document", "cost").distinct(), "node"
    )
    partitioned = _split_by_cost(node_pivots, "pivot")
    return partitioned.select(
        "node", "document", "cost", struct("pivot", "part").alias("block")
    )


def _split_by_cost(nodes: DataFrame, key: str) -> DataFrame:
    """Hash-partition each key's nodes into roughly block-sized parts, based on their total cost."""
    # Sum costs as integers so that task retries compute the same number of parts.
    num_parts = ceil(F.sum(ceil(col("cost") * 1e6)) / 1e6)
    with_part_counts = with_group_totals(nodes, [key], "node", parts=num_parts)
    return with_part_counts.withColumn(
        "part", pmod(xxhash64(lit(key), "node"), "parts")
    ).drop("parts")


def _get_node_texts(node_blocks: DataFrame, texts: DataFrame) -> DataFrame:
    prefiltered, _ = split_by_bloom_filter(
        texts, corpus.finding_key(), node_blocks, col("document")
    )
    unique_texts = prefiltered.select(corpus.finding_key(), "text").dropDuplicates(
        ["document"]
    )
    return unique_texts.join(node_blocks, "document").select("node", "text")


def _build_pivot_probes(node_blocks: DataFrame) -> DataFrame:
    return (
        node_blocks.select("block")
        .distinct()
        .selectExpr("block.pivot AS node", "block", "0L AS part")
    )


def _find_unresolved_entries(
    entries: DataFrame,
    labeled_nodes: DataFrame,
    texts: DataFrame,
    settings: NearDuplicateConfig,
) -> DataFrame:
    """Return entries of buckets spanning multiple clusters and blocks. ``inside`` flags the largest cluster's members."""
    labeled_entries = spooled(
        entries.drop("pivot").join(
            labeled_nodes.select("node", "cost", "block", "label"), "node"
        )
    )
    label_counts = labeled_entries.groupBy("bucket", "block", "label").count()
    largest_cluster = max_by("label", struct("count", "label")).alias("largest")
    is_unresolved = (
        (F.min("label") < F.max("label")) & (F.min("block") < F.max("block"))
    ).alias("open")
    is_oversized = (F.sum("count") > settings.block_texts).alias("crowded")
    buckets = spooled(
        label_counts.groupBy("bucket")
        .agg(largest_cluster, is_unresolved, is_oversized)
        .filter("open")
    )

    labeled_entries = sharded_lookup_join(
        labeled_entries, buckets, ["bucket"], "node", "inner"
    )
    labeled_entries = spooled(
        labeled_entries.selectExpr(
            "bucket", "node", "cost", "block", "label = largest AS inside"
        )
    )
    if buckets.filter("crowded").isEmpty():
        return labeled_entries
    return labeled_entries.join(
        spooled(
            _filter_linkable_nodes(
                texts.join(labeled_entries, "node", "left_semi"), settings
            )
        ),
        "node",
        "left_semi",
    )


def _filter_linkable_nodes(
    texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Return nodes that could match another. A text's fraction of shared shingle weight is an upper bound on similarity."""

    def compute_shingle_stats(batches: arrays.BatchIterator) -> arrays.BatchIterator:
        for batch in batches:
            shingle_sets = darts.build_shingles(batch["text"], settings.shingle_words)
            shingles, first_indices, doc_freqs = np.unique(
                shingle_sets.hashes.view(np.int64),
                return_index=True,
                return_counts=True,
            )
            weight_fractions = (
                shingle_sets.weights / shingle_sets.text_weights[shingle_sets.owners]
            )[first_indices]
            text_keys = batch["owner"].take(shingle_sets.owners[first_indices])
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "holders": doc_freqs,
                    "share": weight_fractions,
                    "owner": text_keys,
                }
            )

    keyed_texts = texts.select(
        struct("node", xxhash64("text").alias("text_hash")).alias("owner"), "text"
    )
    schema = "shingle long, holders long, share double, owner struct<node long, text_hash long>"
    shingle_stats = arrays.map_text_batches(keyed_texts, compute_shingle_stats, schema)
    passthrough_aggs = [
        F.max(name).alias(name) for name in ("node", "text_hash", "share")
    ]
    unique_weights = (
        shingle_stats.select("*", "owner.*")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), *passthrough_aggs)
    )
    unique_weights = (
        unique_weights.filter("holders = 1")
        .groupBy("node", "text_hash")
        .agg(F.sum("share").alias("share"))
    )
    unlinkable = unique_weights.filter(col("share") > 1 - settings.threshold + 1e-6)
    return (
        keyed_texts.select("owner.*")
        .join(unlinkable, ["node", "text_hash"], "left_anti")
        .select("node")
    )


def _plan_block_probes(unresolved_entries: DataFrame) -> DataFrame:
    """Return each ``node`` with every other ``block`` it must probe, and its ``part`` among that block's probes."""
    target_blocks = unresolved_entries.groupBy(
        "bucket", col("block").alias("host")
    ).agg(bool_or("inside").alias("has_insiders"))
    # Two nodes outside the largest cluster need only one comparison, which runs in the lower of their blocks.
    probes = lookup_join(
        unresolved_entries.filter("NOT inside"), target_blocks, ["bucket"], "inner"
    )
    probes = probes.filter("host < block OR (host > block AND has_insiders)")
    return _split_by_cost(
        probes.selectExpr("node", "cost", "host AS block").distinct(), "block"
    ).drop("cost")


def _build_comparison_groups(node_blocks: DataFrame, probes: DataFrame) -> DataFrame:
    """Group each part of a block's probes with all nodes assigned to that block, which are flagged ``resident``."""
    block_members = lookup_join(
        probes.select("block", "part").distinct(),
        node_blocks.select("node", "block"),
        ["block"],
        "inner",
    )
    group_members = block_members.withColumn("resident", lit(True)).unionByName(
        probes.withColumn("resident", lit(False))
    )
    return group_members.groupBy("node", "block", "part").agg(
        bool_or("resident").alias("resident")
    )


def _link(
    seats: DataFrame, texts: DataFrame, settings: NearDuplicateConfig
) -> DataFrame:
    """Find connected components within each comparison group in ``seats``.

    Each ``node`` gets a ``label``: a node in the same component, preferring the pivot.
    """

    def label_components(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [("resident", "ascending"), ("follows", "ascending"), ("node", "ascending")]
        )
        shingle_sets = darts.build_shingles(
            block["text"].combine_chunks(), settings.shingle_words
        )
        roots = overlap.find_component_roots(
            shingle_sets, int(np.sum(block["resident"])), settings.threshold
        )
        return block.select(["node", "resident"]).append_column(
            "label", block["node"].take(roots)
        )

    prefiltered, _ = split_by_bloom_filter(
        texts, col("node"), seats := spooled(seats), col("node")
    )
    with_texts = lookup_join(seats, prefiltered, ["node"], "inner").withColumn(
        "follows", expr("node != block.pivot")
    )
    groups = with_texts.repartition(
        get_task_count(seats.sparkSession), "block", "part"
    ).groupBy("block", "part")
    return groups.applyInArrow(
        label_components, "node long, resident boolean, label long"
    )


def _merged(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its cluster's ``leader``. Only labels that share a node enter the graph contraction."""
    node_labels = (
        edges.filter("node != label")
        .selectExpr("explode(array(node, label)) AS node", "label")
        .distinct()
    )
    node_labels = spooled(
        with_group_totals(node_labels, ["node"], "label", first=F.min("label"))
    )
    leaders = traversal.find_component_leaders(
        node_labels.selectExpr("first AS src", "label AS dst")
    ).toDF("label", "leader")
    with_leaders = sharded_lookup_join(
        node_labels.filter("label = first"), leaders, ["label"], "node"
    )
    return with_leaders.select("node", coalesce("leader", "label").alias("leader"))
