"""License notice detection: classify paragraphs by license family, then verify each match against a template.

The classifier is a multinomial logistic regression on sparse word unigrams and bigrams, with a catch-all
unknown class. Each family's logit margin over that class is calibrated on held-out paragraphs, so the
result is a probability and low-confidence paragraphs remain unknown.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    exp,
    explode,
    expr,
    forall,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tidemill.functions.binding import let, evaluate_once
from tidemill.llm import corpus
from tidemill.llm.license_templates import (
    TEMPLATES,
    UNKNOWN_LICENSE,
    generate_training_paragraphs,
)
from tidemill.workspace import spooled

EXAMPLES_PER_FAMILY = 150
MIN_PROBABILITY = 0.5
MIN_OVERLAP = 0.75

# A paragraph ends at a blank line or where a line ends a sentence, so hard-wrapped text stays together.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"


@dataclass(frozen=True)
class LicenseClassifier:
    """Trained n-gram weights (unknown class first, then each family) and the template bigrams for each family.

    ``wordings`` holds the full text of the same templates. Model size depends only on the templates.
    """

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]
    wordings: dict[str, list[str]]
    slope: float = 1.0
    offset: float = 0.0


def fit(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    examples_per_family: int = EXAMPLES_PER_FAMILY,
) -> LicenseClassifier:
    """Train on synthetic paragraphs generated from the templates, and calibrate on a 25% holdout set."""
    template_rows = [
        (family, text) for family, variants in templates.items() for text in variants
    ]
    templates_df = corpus.create_literal_df(
        spark, template_rows, "family string, text string"
    ).withColumn("words", _words())
    bigrams = {family: [] for family in templates}
    template_texts = {family: [] for family in templates}
    vocabulary = set()
    for family, words, template_bigrams in templates_df.select(
        "family", "words", _extract_bigrams()
    ).collect():
        bigrams[family].append(template_bigrams or words)
        template_texts[family].append(" ".join(words))
        vocabulary.update(words, template_bigrams)

    classes = [UNKNOWN_LICENSE, *templates]
    vocabulary = sorted(vocabulary)
    synthetic_rows = [
        (classes.index(family), text)
        for family, text in generate_training_paragraphs(templates, examples_per_family)
    ]
    examples = corpus.create_literal_df(
        spark, synthetic_rows, "label int, text string"
    ).withColumn("words", _words())
    examples = spooled(
        examples.select(
            "label",
            "text",
            _extract_ngrams(),
            expr("pmod(xxhash64(text), 4) = 0 AS held_out"),
        )
    )
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    estimator = LogisticRegression(
        family="multinomial", regParam=0.001, standardization=False, maxIter=40
    )
    model = estimator.fit(vectorizer.transform(examples.filter("NOT held_out")))
    weights = dict(
        zip(vocabulary, model.coefficientMatrix.toArray().T.tolist(), strict=True)
    )
    uncalibrated = LicenseClassifier(
        list(templates),
        weights,
        model.interceptVector.toArray().tolist(),
        bigrams,
        template_texts,
    )

    holdout = _score_paragraphs(
        examples.filter("held_out"), ["label", "text"], uncalibrated
    )
    max_margin = array_max("leads")
    is_correct = (array_position("leads", max_margin) == col("label")).cast("int")
    holdout = spooled(
        holdout.select(
            is_correct.alias("label"),
            array_to_vector(array(max_margin)).alias("features"),
        )
    )
    calibrator = LogisticRegression(regParam=0.001, maxIter=20).fit(holdout)
    return replace(
        uncalibrated,
        slope=float(calibrator.coefficients[0]),
        offset=calibrator.intercept,
    )


def find_notices(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = MIN_PROBABILITY,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Return each verified notice with its document, ``paragraph`` index, ``family``, ``probability`` and ``overlap``.

    Overlap is the fraction of a template's bigrams found in the paragraph, excluding text matched by a more
    specific template from another family. A paragraph produces one row per family that meets both thresholds.
    Empty texts have no notices, duplicate rows are reported once, and null ids are preserved.
    """
    exploded = posexplode(split("text", _PARAGRAPH_END_PATTERN)).alias(
        "paragraph", "text"
    )
    paragraphs = (
        corpus.select_hashed_texts(docs)
        .select("doc_id", "text_hash", exploded)
        .withColumn("words", _words())
    )
    if min_overlap > 0:
        prefilter_words = _get_prefilter_words(classifier, min_overlap)
        paragraphs = paragraphs.filter(
            exists("words", lambda word: word.isin(prefilter_words))
        )
    padded_text = concat(lit(" "), array_join("words", "  "), lit(" "))
    with_overlaps = paragraphs.withColumn(
        "spaced", evaluate_once(padded_text)
    ).withColumn("overlaps", evaluate_once(_compute_template_overlaps(classifier)))
    keys = ["doc_id", "text_hash", "paragraph"]
    scored = _score_paragraphs(
        with_overlaps.select("*", _extract_ngrams()), [*keys, "overlaps"], classifier
    )

    per_family = scored.select(
        "*", posexplode(lit(classifier.families)).alias("number", "family")
    )
    margin, overlap = (col(name)[col("number")] for name in ("leads", "overlaps"))
    probability = 1 / (1 + exp(-classifier.slope * margin - classifier.offset))
    candidates = per_family.select(
        *keys, "family", probability.alias("probability"), overlap.alias("overlap")
    )
    return candidates.filter(
        (col("probability") >= min_probability) & (col("overlap") >= min_overlap)
    )


def scan_documents(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Return each row's ``doc_id``, most likely ``license`` (or 'unknown'), its ``probability``, and all ``families``.

    Ties go to the family whose name sorts last. Null or empty texts are 'unknown', and long texts are not truncated.
    Duplicate rows each get a result, other columns are ignored, and empty input returns an empty DataFrame.
    """
    summary = corpus.aggregate_per_document(
        docs,
        find_notices(docs, classifier),
        F.max(struct("probability", "family")).alias("surest"),
        sort_array(collect_set("family")).alias("families"),
        count("*").alias("notices"),
    )
    return summary.selectExpr(
        "doc_id",
        f"coalesce(surest.family, '{UNKNOWN_LICENSE}') AS license",
        "surest.probability",
        "coalesce(families, array()) AS families",
        "coalesce(notices, 0) AS n_notices",
    )


def _words() -> Column:
    """Tokenize ``text`` into words, normalizing the spelling "licence" to "license"."""
    normalized = F.replace(
        F.replace("text", lit("icence"), lit("icense")), lit("ICENCE"), lit("ICENSE")
    )
    return evaluate_once(corpus.extract_words(normalized))


def _extract_bigrams() -> Column:
    left_words, right_words = (
        F.slice("words", start, greatest(size("words") - 1, lit(0))) for start in (1, 2)
    )
    return array_distinct(
        zip_with(
            left_words, right_words, lambda left, right: concat_ws(" ", left, right)
        )
    )


def _extract_ngrams() -> Column:
    return array_union("words", _extract_bigrams()).alias("grams")


def _score_paragraphs(
    paragraphs: DataFrame, keys: Sequence[str], classifier: LicenseClassifier
) -> DataFrame:
    """Compute ``leads`` for each paragraph: every family's logit margin over the unknown class."""
    schema = "gram string, weights array<double>"
    weights = corpus.create_literal_df(
        paragraphs.sparkSession, classifier.weights.items(), schema
    )
    matched_ngrams = paragraphs.select(*keys, explode("grams").alias("gram")).join(
        broadcast(weights), "gram"
    )
    paragraph_weights = matched_ngrams.groupBy(*keys).agg(
        sort_array(collect_set(struct("gram", "weights"))).alias("known")
    )
    intercepts = corpus.to_literal(classifier.intercepts, "array<double>")
    logits = aggregate(
        "known.weights", intercepts, lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
    )
    family_logits = F.slice("logits", 2, len(classifier.families))
    margins = transform(family_logits, lambda logit: logit - col("logits")[0])
    return paragraph_weights.withColumn("logits", evaluate_once(logits)).select(
        *keys, margins.alias("leads")
    )


def _compute_template_overlaps(classifier: LicenseClassifier) -> Column:
    """Compute each family's highest template overlap with the padded paragraph text in ``spaced``.

    Conflicting templates are masked out first. A partial match scores zero if one of them contains all matched bigrams.
    """

    def compute_overlap(template: Column) -> Column:
        bigrams = template["pairs"]
        conflicts = template["rivals"]

        def score_match(matched: Column) -> Column:
            is_ambiguous = exists(
                conflicts,
                lambda conflict: forall(
                    matched, lambda bigram: conflict.contains(bigram)
                ),
            )
            return when((size(matched) < size(bigrams)) & is_ambiguous, 0.0).otherwise(
                size(matched) / size(bigrams)
            )

        masked_text = aggregate(
            conflicts,
            col("spaced"),
            lambda text, conflict: F.replace(text, conflict, lit("|")),
        )
        return let(
            let(
                masked_text,
                lambda text: F.filter(bigrams, lambda bigram: text.contains(bigram)),
            ),
            score_match,
        )

    family_templates = [
        list(_iter_templates_with_conflicts(classifier, family))
        for family in classifier.families
    ]
    families = corpus.to_literal(
        family_templates,
        "array<array<struct<pairs: array<string>, rivals: array<string>>>>",
    )
    return transform(
        families, lambda templates: array_max(transform(templates, compute_overlap))
    )


def _iter_templates_with_conflicts(
    classifier: LicenseClassifier, family: str
) -> Iterator[dict[str, list[str]]]:
    """Yield each template's bigrams and conflicting templates.

    A template from another family conflicts if it shares a bigram with this one and is not a substring of it.
    """
    other_texts = [
        _pad_words(text)
        for name, variants in classifier.wordings.items()
        if name != family
        for text in variants
    ]
    for text, bigrams in zip(
        classifier.wordings[family], classifier.templates[family], strict=True
    ):
        padded_bigrams = [_pad_words(bigram) for bigram in bigrams]
        conflicts = [
            other
            for other in other_texts
            if other not in _pad_words(text)
            and any(bigram in other for bigram in padded_bigrams)
        ]
        yield {
            "pairs": padded_bigrams,
            "rivals": sorted(conflicts, key=len, reverse=True),
        }


def _pad_words(text: str) -> str:
    """Pad each word with its own spaces, so substring searches match whole words only and find adjacent repeats."""
    return f" {'  '.join(text.split())} "


def _get_prefilter_words(
    classifier: LicenseClassifier, min_overlap: float
) -> list[str]:
    """Return prefilter keywords. A paragraph with none of them cannot reach ``min_overlap`` and needs no scoring."""
    keywords: set[str] = set()
    for template in (
        template
        for templates in classifier.templates.values()
        for template in templates
    ):
        bigrams = [bigram.split() for bigram in template]
        while len(
            uncovered := [bigram for bigram in bigrams if keywords.isdisjoint(bigram)]
        ) >= min_overlap * len(bigrams):
            keywords.add(
                max((word for bigram in uncovered for word in bigram), key=len)
            )
    return sorted(keywords)
