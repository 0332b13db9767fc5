"""Finding benchmark items in documents: SimHash windows and shingles propose places, and an exact check confirms.

Item lengths are rounded down to a ladder of window widths. A document is fingerprinted in windows of
those widths at every few words, and an item at every word, so each copy of an item contains a window
with exactly one of its fingerprints. A few edits can move all such windows beyond the Hamming radius, so
the shingles of every item are looked up too, at every word. No copy that reaches the threshold escapes them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemill.functions.binding import let, evaluate_once
from tidemill.llm import corpus, simhash
from tidemill.operators.joins import (
    split_by_bloom_filter,
    sharded_lookup_join,
    with_group_totals,
)
from tidemill.workspace import spooled

# Widths are odd to avoid ties in the majority vote for each fingerprint bit.
WINDOW_WIDTHS = (1, 3, 5, 7, 11, 15, 21, 29, 41, 55)
# Each index row holds two numbers. A larger index is broadcast in chunks, with one corpus scan per chunk.
MAX_BROADCAST_KEYS = 8_000_000

CONTAMINATION_SCHEMA = (
    "doc_id bigint, text_hash bigint, item_id bigint, start int, similarity double"
)

# A match span adds a quarter of the item length on each side to allow for inserted words.
_MATCH_SPAN_WORDS_SQL = "(item.length + 2 * int(item.length / 4))"
# Relax similarity bounds by this much so that floating-point summation order cannot exclude a candidate.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for benchmark matching.

    ``radius`` is the maximum Hamming distance between 64-bit fingerprints. A lower value makes lookups more
    selective, which suits very large benchmarks.
    """

    radius: int = 7
    stride: int = 4
    shingle_words: int = 3
    threshold: float = 0.6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and matching ``item_id``, with the best ``similarity`` and its ``start`` word offset.

    Similarity is the fraction of an item's shingles found in the best-matching span of the document. Shingles
    are IDF-weighted over the benchmark, so wording shared by many items contributes little. A span is about 1.5
    times the item length, and every pair that meets the threshold is reported. Case and punctuation are
    ignored. Ties are broken by the highest window and shingle agreement, then by the earliest position.

    Texts that are null or have no words, on either side, produce no matches, nor do empty tables. Long texts are
    not truncated. Duplicate rows are reported once, null ids are preserved, and other columns are ignored.
    """
    items = spooled(_prepare_benchmark_items(benchmark, config.shingle_words))
    min_item_words = items.agg(F.min("item_words")).first()[0]
    if min_item_words is None:
        return corpus.create_literal_df(docs.sparkSession, [], CONTAMINATION_SCHEMA)
    # Reduce the stride for very short items, whose windows would otherwise be too narrow to be selective.
    stride = min(config.stride, max(min_item_words - 5, 1))
    reach = min(min_item_words - 1, 1)
    hashed_items = _add_item_hashes(items, stride, reach)
    widths = [
        row.own_width for row in hashed_items.select("own_width").distinct().collect()
    ]
    item_windows = simhash.fingerprint_windows(hashed_items, widths, 1).filter(
        "width = own_width"
    )
    item_windows = spooled(
        item_windows.selectExpr("item", "start AS offset", "width", "fingerprint")
    )

    texts = corpus.select_hashed_texts(docs)
    hashes = evaluate_once(
        let(corpus.extract_words("text"), lambda words: simhash.features(words, reach))
    ).alias("hashes")
    doc_windows = simhash.fingerprint_windows(
        texts.select("doc_id", "text_hash", hashes), widths, stride
    )
    window_matches = _find_similar_windows(doc_windows, item_windows, config.radius)
    window_matches = sharded_lookup_join(
        window_matches, item_windows, ["width", "fingerprint"], "doc_id", "inner"
    )
    matches = window_matches.select(
        corpus.finding_key(), "item", expr("start - offset AS start"), "distance"
    )
    matches = matches.unionByName(
        _find_anchor_matches(texts, items, config).withColumn("distance", lit(0))
    )
    candidates = spooled(
        matches.groupBy("document", "item", "start").agg(
            F.sum(F.pow(0.5, "distance")).alias("agreement")
        )
    )
    confirmed = _score_candidates(candidates, texts, items, config).filter(
        col("similarity") >= config.threshold
    )
    best_match = F.min(
        struct(-col("similarity"), -col("agreement"), "start", "similarity")
    ).alias("best")
    return (
        confirmed.groupBy("document", "item_id")
        .agg(best_match)
        .selectExpr(
            "document.*",
            "item_id",
            "greatest(best.start, 0) AS start",
            "best.similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`. The remaining rows are not deduplicated."""
    return corpus.drop_flagged_documents(
        docs, spooled(find_contamination(docs, benchmark, config))
    )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct item with its ``words`` and ``shingles``, including their first offset and IDF weight."""
    tokenized = benchmark.select(
        col("item_id").cast("long"), corpus.extract_words(corpus.text()).alias("words")
    )
    tokenized = tokenized.filter("size(words) > 0").distinct()
    item_key = struct(
        "item_id", xxhash64("words").alias("hash"), F.size("words").alias("length")
    ).alias("item")
    item_shingles = tokenized.select(
        item_key,
        posexplode(_hash_shingles("words", lit(shingle_words))).alias(
            "offset", "shingle"
        ),
    )
    item_shingles = item_shingles.groupBy("item", "shingle").agg(
        F.min("offset").alias("offset")
    )
    shingle_counts = with_group_totals(
        item_shingles, ["shingle"], "item", holders=count("*")
    )
    weighted_shingle = struct(
        "shingle", log1p(tokenized.count() / col("holders")).alias("weight"), "offset"
    )
    weights = shingle_counts.groupBy("item").agg(
        sort_array(collect_list(weighted_shingle)).alias("shingles")
    )
    return tokenized.select(
        item_key, "words", F.size("words").alias("item_words")
    ).join(weights, "item")


def _hash_shingles(words_col: str, size: Column) -> Column:
    """Hash each shingle of ``size`` words, in order. An array with fewer words is hashed as a single shingle."""
    starts = sequence(lit(1), greatest(F.size(words_col) - size + 1, lit(1)))
    return transform(starts, lambda start: xxhash64(F.slice(words_col, start, size)))


def _add_item_hashes(items: DataFrame, stride: int, reach: int) -> DataFrame:
    """Compute each item's feature ``hashes`` and the largest window width guaranteed to fit inside any copy."""
    valid_widths = F.filter(
        lit(list(WINDOW_WIDTHS)),
        lambda width: width <= col("item_words") - reach - stride + 1,
    )
    hashes = evaluate_once(simhash.features(col("words"), reach))
    return items.select(
        "item", array_max(valid_widths).alias("own_width"), hashes.alias("hashes")
    )


def _select_anchor_shingles(items: DataFrame, threshold: float) -> DataFrame:
    """Select each item's lookup shingles, with their ``share`` of its weight and the total share ``needed`` to match.

    This is prefix filtering: an item's most common shingles are assumed present, provided they cannot reach the
    threshold on their own. Wording shared by many items therefore does not join a document to all of them.
    """
    item_shingles = items.select(
        "item",
        evaluate_once(_sum_shingle_weights(col("shingles"))).alias("total"),
        "shingles",
    )
    item_shingles = item_shingles.select(
        "item", "total", inline("shingles")
    ).withColumn("share", expr("weight / total"))
    window_spec = Window.partitionBy("item")
    item_shingles = item_shingles.withColumn(
        "with_commoner", F.sum("share").over(window_spec.orderBy("weight"))
    )
    anchors = item_shingles.filter(col("with_commoner") >= threshold - _FLOAT_TOLERANCE)
    required_share = (
        threshold - _FLOAT_TOLERANCE - (1 - F.sum("share").over(window_spec))
    )
    return anchors.select(
        "item", "shingle", "offset", "share", required_share.alias("needed")
    )


def _find_anchor_matches(
    texts: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return the item ``start`` implied by each anchor match, for document-item pairs with enough matched weight."""
    anchors = spooled(_select_anchor_shingles(items, config.threshold))
    shingle_sizes = [
        size for (size,) in items.select(_get_shingle_size(config)).distinct().collect()
    ]
    tokenized = texts.select(
        "doc_id",
        "text_hash",
        evaluate_once(corpus.extract_words("text")).alias("words"),
    )
    shingles = posexplode(_hash_shingles("words", col("size"))).alias(
        "position", "shingle"
    )
    doc_shingles = tokenized.withColumn("size", explode(lit(shingle_sizes))).select(
        "doc_id", "text_hash", shingles
    )
    matches, _ = split_by_bloom_filter(
        doc_shingles, col("shingle"), anchors, col("shingle")
    )
    matches = sharded_lookup_join(
        spooled(matches), anchors, ["shingle"], "doc_id", "inner"
    )
    pairs = matches.groupBy(corpus.finding_key(), "item", "needed").agg(
        collect_set(struct("shingle", col("share").alias("weight"))).alias("present"),
        collect_list(expr("position - offset")).alias("starts"),
    )
    candidate_pairs = pairs.filter(
        _sum_shingle_weights(col("present")) >= col("needed")
    )
    return candidate_pairs.select("document", "item", explode("starts").alias("start"))


def _find_similar_windows(
    doc_windows: DataFrame, item_windows: DataFrame, radius: int
) -> DataFrame:
    """Pair each document window with the ``fingerprint`` of every item window within the Hamming radius."""
    index = item_windows.select("width", "fingerprint").distinct()
    index = index.select(
        explode(simhash.build_index_keys(radius)).alias("key"),
        col("fingerprint").alias("indexed"),
    )
    probes = doc_windows.withColumn("key", explode(simhash.build_probe_keys(radius)))
    num_chunks = math.ceil(index.count() / MAX_BROADCAST_KEYS)
    chunk_matches = []
    for chunk_id in range(num_chunks):
        joined = probes.join(
            broadcast(index.filter(pmod(xxhash64("indexed"), num_chunks) == chunk_id)),
            "key",
        )
        matches = joined.withColumn(
            "distance", expr("bit_count(fingerprint ^ indexed)")
        ).filter(col("distance") <= radius)
        chunk_matches.append(
            spooled(
                matches.drop("key", "fingerprint").withColumnRenamed(
                    "indexed", "fingerprint"
                )
            )
        )
    return reduce(DataFrame.union, chunk_matches)


def _score_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    """Compute the exact ``similarity`` of the best span overlapping each candidate match.

    Each document is fetched and tokenized only once.
    """
    candidate_docs, _ = split_by_bloom_filter(
        texts, corpus.finding_key(), candidates, col("document")
    )
    candidate_docs = candidate_docs.select(corpus.finding_key(), "text").dropDuplicates(
        ["document"]
    )
    candidates_by_doc = candidates.groupBy("document").agg(
        collect_list(struct("item", "start", "agreement")).alias("places")
    )
    tokenized = candidate_docs.join(candidates_by_doc, "document").select(
        "document", "places", evaluate_once(corpus.extract_words("text")).alias("words")
    )
    passage_sql = f"slice(words, greatest(start - {_MATCH_SPAN_WORDS_SQL}, 0) + 1, item.length + 2 * {_MATCH_SPAN_WORDS_SQL}) AS around"
    passages = (
        tokenized.select("document", "words", inline("places"))
        .selectExpr("*", passage_sql)
        .drop("words")
    )

    joined = sharded_lookup_join(
        spooled(passages),
        items.select("item", "shingles"),
        ["item"],
        "document",
        "inner",
    )
    size = _get_shingle_size(config)
    # Map each passage shingle to its 1-based index in the item's shingles, or 0 if absent.
    shingle_indices = let(
        col("shingles.shingle"),
        lambda item_shingles: transform(
            _hash_shingles("around", size),
            lambda shingle: array_position(item_shingles, shingle).cast("int"),
        ),
    )

    def compute_span_weight(shingle_index: Column, span_start: Column) -> Column:
        span = F.slice(
            "numbers", span_start + 1, expr(_MATCH_SPAN_WORDS_SQL) - size + 1
        )
        matched_indices = sort_array(array_distinct(array_remove(span, 0)))
        return when(
            shingle_index > 0,
            _sum_shingle_weights(
                transform(matched_indices, lambda index: element_at("shingles", index))
            ),
        )

    max_weight = coalesce(
        array_max(transform("numbers", compute_span_weight)), lit(0.0)
    )
    similarity = evaluate_once(
        max_weight / _sum_shingle_weights(col("shingles"))
    ).alias("similarity")
    joined = joined.withColumn("numbers", evaluate_once(shingle_indices))
    return joined.select("document", "item.item_id", "start", "agreement", similarity)


def _get_shingle_size(config: DecontaminationConfig) -> Column:
    return least(lit(config.shingle_words), col("item.length"))


def _sum_shingle_weights(shingles: Column) -> Column:
    return aggregate(shingles, lit(0.0), lambda acc, shingle: acc + shingle["weight"])
