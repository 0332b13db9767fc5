"""Jobs that run each corpus operator on a dataset directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    crc32,
    expr,
    lit,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    when,
)

from tidemill.llm import (
    corpus,
    decontamination,
    exact_duplicates,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    span_candidates,
    span_practice,
    tokens,
    toxicity,
    urls,
)
from tidemill.operators.joins import lookup_join
from tidemill.sources import datasets
from tidemill.workspace import spooled, resolve_work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
URL_LIST = (
    urls.ListEntry("allow", "com", "/"),
    urls.ListEntry("block", "example.com", "/en/"),
    urls.ListEntry("allow", "www.example.com", "/en/"),
    urls.ListEntry("block", "net", "/es/"),
    urls.ListEntry("block", "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on the unlabeled corpus itself."""
    docs = _documents(spark, data_dir)
    return quality.score_documents(docs, quality.fit(docs))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices in each document and report their license families."""
    return licenses.scan_documents(_documents(spark, data_dir), licenses.fit(spark))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, ordered by kind and start offset.

    The counts and digest cover only the four rule-based PII kinds, so they do not depend on the model.
    """
    docs = _documents(spark, data_dir)
    kind = col("kind")
    pii_spans = personal_data.spans(
        docs, personal_data.fit(span_practice.generate_annotated_sentences(spark))
    )
    label = concat_ws(":", "kind", "start", "end").alias("label")
    sortable_span = struct(
        array_position(lit(span_candidates.PII_KINDS), kind), "start", label
    )
    report = corpus.aggregate_per_document(
        docs,
        pii_spans,
        *[
            count_if(kind == name).alias(name)
            for name in span_candidates.RULE_BASED_GENERATORS
        ],
        sort_array(
            collect_list(
                when(kind.isin(*span_candidates.RULE_BASED_GENERATORS), sortable_span)
            )
        ).alias("certain"),
        sort_array(collect_list(sortable_span)).alias("spans"),
    )
    return report.select(
        "doc_id",
        *[
            coalesce(name, lit(0)).alias(f"n_{name}")
            for name in span_candidates.RULE_BASED_GENERATORS
        ],
        sha2(concat_ws(",", "certain.label"), 256).alias("base_sha256"),
        concat_ws(",", "spans.label").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the curated list, falling back to rules mined from labels.

    A page inherits the labels of the document whose id appears in its URL path. It is a blocked training
    example if that document is toxic or low quality, or if the list blocks the URL.
    """
    pages = datasets.read(spark, data_dir, "pages")
    url = col("url")
    doc_id = (
        regexp_extract(urls.path(url), r"/(\d+)", 1).try_cast("long").alias("doc_id")
    )
    labeled_urls = lookup_join(
        pages.select(url, doc_id).distinct(),
        datasets.read(spark, data_dir, "labels"),
        ["doc_id"],
        "inner",
    )
    is_blocked = expr("toxic = 1 OR quality = 0") | urls.match_list_entry(
        url, URL_LIST
    )["verdict"].eqNullSafe("block")
    return urls.classify_urls(
        pages,
        URL_LIST,
        urls.mine_rules(labeled_urls.select(url, is_blocked.alias("blocked"))),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% from training to evaluate the classifier."""
    scores = toxicity.scored(
        _documents(spark, data_dir), train_toxicity_classifier(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_toxicity_classifier(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityClassifier:
    """Train the toxicity classifier on the labeled documents, excluding the holdout set."""
    labels = datasets.read(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit(toxicity.join_labels(_documents(spark, data_dir), labels))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical row of its exact duplicate group, the one with the largest id."""
    docs = corpus.select_hashed_texts(datasets.read(spark, data_dir, "documents"))
    groups = (
        exact_duplicates.copies(docs)
        .select(corpus.finding_key(), "keep_id", "group_size", "kept")
        .distinct()
    )
    digests = docs.select(corpus.finding_key(), sha2("text", 256).alias("text_sha256"))
    return digests.join(groups, "document", "left").selectExpr(
        "document.doc_id",
        "coalesce(keep_id, document.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(kept, true) AS kept",
        "text_sha256",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, shards: int = 8
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size; ``slot`` is the position within the shard.

    The slot map is persisted in the work directory. Later runs update it to minimize data movement.
    """
    docs = datasets.read(spark, data_dir, "documents")
    record_sizes = spooled(
        sharding.compute_record_sizes(docs, crc32("text").alias("text_crc32"))
    )
    store = sharding.SlotMapStore(
        spark, f"{resolve_work_folder(spark, work_dir)}/slot_map"
    )
    slot_map = sharding.rebalance(record_sizes, store, shards)
    return sharding.assign(record_sizes, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack all documents into 2048-token sequences and list each chunk's position and token id checksum.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    return build_packing_manifest(_documents(spark, data_dir), tokenizer_dir)


def build_packing_manifest(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Build the :func:`packed_pieces` output for ``docs``. Token ids are reduced to checksums before packing."""
    return packing.pack(
        _tokenize_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def build_token_sequences(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Build the training sequences described by :func:`build_packing_manifest`, one row of token ids per sequence."""
    return packing.assemble_sequences(
        packing.pack(_tokenize_documents(docs, tokenizer_dir))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicates.cluster_documents(_documents(spark, data_dir)).drop(
        "text_hash"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document whether it contains benchmark items, how many, and which of them most closely."""
    docs = _documents(spark, data_dir)
    report = corpus.aggregate_per_document(
        docs,
        decontamination.find_contamination(
            docs, datasets.read(spark, data_dir, "benchmark")
        ),
        count("*").alias("items"),
        F.min(struct(-col("similarity"), "item_id", "similarity")).alias("best"),
    )
    return report.selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.similarity, 0) AS similarity",
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.read_repartitioned(spark, data_dir, "documents")


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.pieces(docs, tokenizer_path, packing.SEQUENCE_TOKENS, EOS_TOKEN_ID)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
