"""PII detection and redaction: patterns generate candidate spans, and gradient-boosted trees classify them.

Emails, IPv4 addresses, card numbers and international phone numbers are always accepted if their format is
valid. Other candidates are scored on format and context, and accepted if they meet the threshold for their
kind, which is calibrated on held-out examples. The trees are compiled to a SQL expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    exp,
    expr,
    format_string,
    greatest,
    inline,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from tidemill.functions.binding import let, evaluate_once
from tidemill.llm import corpus, span_candidates
from tidemill.llm.span_candidates import RULE_BASED_GENERATORS, MODEL_SCORED_GENERATORS
from tidemill.workspace import spooled

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to ``max_examples`` annotated texts are used, with 25% held out for threshold tuning."""

    max_examples: int = 100_000
    trees: int = 12
    depth: int = 5
    min_precision: float = 0.98


@dataclass(frozen=True)
class PiiDetector:
    """The tree ensemble's margin as SQL over a ``features`` column, and the probability threshold for each PII kind."""

    margin: str
    thresholds: dict[str, float]

    def probability(self) -> Column:
        return 1 / (1 + exp(-2 * expr(self.margin)))


def fit(annotated: DataFrame, config: TrainingConfig = TrainingConfig()) -> PiiDetector:
    """Train on documents whose ``spans`` list the ``kind``, ``start`` and ``end`` of all their PII.

    A kind that never reaches the minimum precision on the holdout set gets no threshold and is not reported.
    """
    annotated = spooled(annotated.select("doc_id", "text", "spans"))
    sample = corpus.sample_by_hash(
        annotated, ["doc_id", "text"], config.max_examples, annotated.count()
    )
    ground_truth = sample.select(
        corpus.document_key(), inline("spans"), lit(1).alias("label")
    ).distinct()
    candidates = span_candidates.extract_candidates(sample).filter(
        col("kind").isin(*MODEL_SCORED_GENERATORS)
    )
    examples = candidates.join(
        ground_truth, ["document", "kind", "start", "end"], "left"
    ).select(
        "kind",
        coalesce("label", lit(0)).alias("label"),
        expr("pmod(xxhash64(document), 4) = 0 AS held_out"),
        span_candidates.features().alias("features"),
    )
    # Sort the examples so that training is deterministic across runs.
    examples = spooled(spooled(examples).orderBy("features", "label"))
    train_df = examples.filter("NOT held_out").withColumn(
        "features", array_to_vector("features")
    )
    if train_df.isEmpty():
        return PiiDetector("0", {})
    model = GBTClassifier(
        maxIter=config.trees, maxDepth=config.depth, stepSize=0.3, seed=0
    ).fit(train_df)
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    margin = " + ".join(
        f"{weight}D * {tree}"
        for weight, tree in zip(model.treeWeights, tree_exprs, strict=True)
    )
    predictions = examples.filter("held_out").withColumn(
        "probability", PiiDetector(margin, {}).probability()
    )
    return PiiDetector(margin, _select_thresholds(predictions, config.min_precision))


def spans(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each PII span's document, ``kind``, ``start`` and exclusive ``end`` in code points, and ``probability``.

    Rule-based spans are always kept, even if they overlap. A model-scored span is dropped if a longer span
    contains it, or a span with the same offsets ranks higher (rule-based first, then by probability, then by kind).
    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows are reported once, null
    ids are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    is_rule_based = col("kind").isin(*RULE_BASED_GENERATORS)
    with_features = span_candidates.extract_candidates(docs).withColumn(
        "features", evaluate_once(span_candidates.features())
    )
    scored = with_features.withColumn(
        "probability",
        evaluate_once(when(is_rule_based, 1.0).otherwise(detector.probability())),
    )
    threshold = try_element_at(
        corpus.to_literal(detector.thresholds, "map<string, double>"), "kind"
    )
    accepted = scored.filter(
        when(is_rule_based, span_candidates.is_valid()).otherwise(
            col("probability") >= threshold
        )
    )

    sort_keys = "start", desc("end"), ~is_rule_based, desc("probability"), "kind"
    preceding_window = (
        Window.partitionBy("document")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deduplicated = accepted.withColumn(
        "covered_to", F.max("end").over(preceding_window)
    )
    deduplicated = deduplicated.filter(
        is_rule_based | expr("end > coalesce(covered_to, 0)")
    )
    return deduplicated.select("document.*", "kind", "start", "end", "probability")


def redact_documents(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return all rows, replacing each span from :func:`spans` with its kind in brackets, such as ``[EMAIL]``."""
    pii_spans = spooled(spans(docs, detector))
    candidate_docs, clean_docs = corpus.split_by_findings(docs, pii_spans)
    span_window = Window.partitionBy("document").orderBy("start", desc("end"), "kind")
    prev_max_end = coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    redactions = pii_spans.select(
        corpus.finding_key(), "kind", "start", "end"
    ).withColumn("covered_to", prev_max_end)
    redactions = redactions.filter("end > covered_to").groupBy("document")
    redactions = redactions.agg(
        sort_array(collect_list(struct("start", "end", "covered_to", "kind"))).alias(
            "cuts"
        )
    )

    def apply_redactions(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(
                    characters, (start + 1).cast("int"), greatest(end - start, lit(0))
                ),
                "",
            )

        def redact_segment(span: Column) -> Column:
            return concat(
                slice_text(span["covered_to"], span["start"]),
                format_string("[%s]", upper(span["kind"])),
            )

        suffix = slice_text(element_at("cuts", -1)["end"], size(characters))
        return concat(array_join(transform("cuts", redact_segment), ""), suffix)

    text = when(col("cuts").isNull(), col("row.text")).otherwise(
        let(F.split("row.text", ""), apply_redactions)
    )
    redacted_docs = candidate_docs.join(redactions, "document", "left").select(
        col("row").withField("text", text).alias("row")
    )
    return clean_docs.union(redacted_docs.select("row.*"))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Compile the subtree starting at the next line of a Spark tree's ``toDebugString`` to a SQL expression."""
    line = next(lines).strip()
    if not (split := _TREE_SPLIT_PATTERN.fullmatch(line)):
        return f"{float(line.removeprefix('Predict: '))}D"
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"


def _select_thresholds(
    predictions: DataFrame, min_precision: float
) -> dict[str, float]:
    """Select each kind's lowest-error threshold that meets ``min_precision``, midway between two adjacent scores."""
    score_counts = predictions.groupBy("kind", "probability").agg(
        F.sum("label").alias("right"), count("*").alias("taken")
    )
    score_window = Window.partitionBy("kind").orderBy(desc("probability"))
    thresholds = score_counts.select(
        "kind",
        (
            (col("probability") + lead("probability", 1, 0.0).over(score_window)) / 2
        ).alias("cut"),
        *[F.sum(name).over(score_window).alias(name) for name in ("right", "taken")],
    )
    eligible = thresholds.filter(col("right") >= min_precision * col("taken"))
    return dict(
        eligible.groupBy("kind")
        .agg(expr("max_by(cut, struct(2 * right - taken, cut))"))
        .collect()
    )
