"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions the group it targets, so a naive classifier learns to flag the identity term itself.
Here each labelled sentence containing an identity term is paired with counterfactuals that substitute other
terms, and the difference between their logits is penalised. The model is linear in word and stem features.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    log,
    sqrt,
)

from tidemill.llm import arrays, corpus, linear
from tidemill.llm.linear import LinearModel, SparseRows
from tidemill.operators.joins import is_small, split_by_bloom_filter

# Single-word terms for gender, orientation, religion, origin, age and disability.
IDENTITY_TERMS = tuple("""woman women man men female male transgender trans nonbinary
    gay gays lesbian lesbians bisexual queer homosexual heterosexual straight
    muslim muslims jew jews jewish christian christians catholic hindu hindus buddhist sikh atheist
    black white asian african arab latino latina hispanic indigenous european
    american mexican chinese indian immigrant immigrants refugee refugees
    elderly young teenage disabled blind deaf autistic""".split())
# Replacement for an identity term that refers to no specific group.
NEUTRAL_TERM = "some"
# Short stems match variants of an insult unseen in training; long stems distinguish it from similar harmless words.
STEM_LENGTHS = (4, 6)
# Feature values are scaled down by length for texts with more words than this.
SHORT_TEXT_WORDS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Terms are ranked on all labelled rows; weights are fitted on at most ``max_examples``."""

    max_examples: int = 50_000
    terms: int = 8192
    pairing_weight: float = 4.0
    swaps: int = 2
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted classifier, holding the sorted term hashes and their weights."""

    terms: np.ndarray
    model: LinearModel

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                self.model.probabilities(_extract_features(texts[chunk], self.terms))
                for chunk in arrays.iter_text_slices(texts)
            ]
            return pa.array(np.concatenate([[], *chunk_scores]))

        return arrow_udf(score_batch, "double")(coalesce(text, lit("")))


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``toxic`` for labelled documents. Nulls are ignored; conflicting labels give 1."""
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(expr("int(toxic > 0)")).alias("toxic"))
    texts = corpus.select_hashed_texts(docs).drop("text_hash")
    if is_small(doc_labels):
        return texts.join(broadcast(doc_labels), "doc_id")
    return split_by_bloom_filter(texts, col("doc_id"), doc_labels, col("doc_id"))[
        0
    ].join(doc_labels, "doc_id")


def fit(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityClassifier:
    """Train a classifier on the output of :func:`join_labels`, adding the empty text as a non-toxic example.

    If there are no toxic examples, the classifier therefore predicts non-toxic for every text.
    """
    total_count, toxic_count = labelled.agg(
        count("*"), coalesce(F.sum("toxic"), lit(0))
    ).first()
    terms, lifts = _select_toxic_terms(
        labelled, (toxic_count + 1) / (total_count + 2), config.terms
    )

    def build_examples(batches: arrays.BatchIterator) -> arrays.BatchIterator:
        for batch in batches:
            yield pa.record_batch(
                _extract_features(batch["text"], terms).to_columns()
                | {"toxic": batch["toxic"]}
            )
            deltas = _counterfactual_deltas(batch["text"], terms, config)
            yield pa.record_batch(
                deltas.to_columns() | {"toxic": pa.nulls(deltas.row_count, pa.int32())}
            )

    sample = corpus.sample_by_hash(
        labelled, ["doc_id", "text"], config.max_examples, total_count
    )
    model = _fit_model(
        *_collect_training_data(
            arrays.map_text_batches(
                sample, build_examples, f"{linear.SPARSE_ROW_SCHEMA}, toxic int"
            )
        ),
        lifts,
    )
    arrays.release_memory()
    return ToxicityClassifier(terms, model)


def scored(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` label, which is 1 when the score is at least 0.5.

    Null text is treated as empty, and long text is not truncated. Duplicate rows and null ids are scored
    normally, other columns are ignored, and empty input produces empty output.
    """
    arrays.set_default_batch_size(docs.sparkSession)
    scores = docs.select("doc_id", classifier.score(col("text")).alias("score"))
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Keep rows with a toxicity score below 0.5 (see :func:`scored`), preserving all columns."""
    arrays.set_default_batch_size(docs.sparkSession)
    return docs.filter(classifier.score(col("text")) < 0.5)


def _collect_training_data(
    examples: DataFrame,
) -> tuple[SparseRows, np.ndarray, SparseRows]:
    """Collect the features, labels and counterfactual deltas (the unlabelled rows) to the driver."""
    table = examples.toArrow()
    labelled = table.drop_null()
    deltas = table.filter(table["toxic"].is_null())
    return (
        SparseRows.from_table(labelled),
        np.array(labelled["toxic"]),
        SparseRows.from_table(deltas),
    )


def _fit_model(
    features: SparseRows, labels: np.ndarray, deltas: SparseRows, lifts: np.ndarray
) -> LinearModel:
    return linear.fit(
        features._replace(row_count=len(labels) + 1),
        np.append(labels, 0),
        lifts,
        deltas,
    )


def _hash_terms(words: arrays.TokenizedTexts) -> list[np.ndarray]:
    """Hash each vocabulary word and its stems, after lowercasing and trimming surrounding punctuation."""
    normalised = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation + "“”‘’«»¿¡…"
    )
    hashes = [arrays.hash_strings(normalised)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalised, 0, stem_length).dictionary_encode()
        hashes.append(
            arrays.hash_strings(stems.dictionary)[np.asarray(stems.indices)]
            + np.uint64(stem_length)
        )
    return hashes


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    words = arrays.split_words(texts)
    term_indices = [
        np.asarray(pc.index_in(hashes, pa.array(terms)).fill_null(-1))[words.codes]
        for hashes in _hash_terms(words)
    ]
    row_indices = np.concatenate(
        [words.owners[indices >= 0] for indices in term_indices]
    )
    counts = SparseRows.counted(
        row_indices,
        np.concatenate([indices[indices >= 0] for indices in term_indices]),
        len(texts),
    )
    length_scale = 2 * np.sqrt(
        SHORT_TEXT_WORDS / np.maximum(words.total(), SHORT_TEXT_WORDS)
    )
    return counts._replace(
        values=(1 + np.log(counts.values)) * length_scale[counts.rows]
    )


def _select_toxic_terms(
    labelled: DataFrame, toxic_rate: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most significantly associated with toxic texts, and the log-odds lift of each."""

    def count_terms(batches: arrays.BatchIterator) -> arrays.BatchIterator:
        for batch in batches:
            words = arrays.split_words(batch["text"])
            terms, inverse = np.unique(
                np.concatenate(_hash_terms(words)), return_inverse=True
            )
            term_indices = inverse.reshape(1 + len(STEM_LENGTHS), -1)[:, words.codes]
            doc_terms = SparseRows.counted(
                np.tile(words.owners, len(term_indices)),
                term_indices.ravel(),
                len(batch),
            )
            toxic_counts = np.bincount(
                doc_terms.features, np.asarray(batch["toxic"])[doc_terms.rows]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": terms.view(np.int64),
                    "texts": np.bincount(doc_terms.features),
                    "toxic": toxic_counts,
                }
            )

    counts = arrays.map_text_batches(
        labelled.select("text", "toxic"),
        count_terms,
        "term long, texts long, toxic long",
    )
    counts = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    toxic_count = col("toxic")
    clean_count = col("texts") - col("toxic")
    expected_count = col("texts") * toxic_rate
    z_score = (toxic_count - expected_count) / sqrt(expected_count * (1 - toxic_rate))
    lift = log(
        (toxic_count / toxic_rate + 4) / (clean_count / (1 - toxic_rate) + 4)
    ).alias("lift")
    top_terms = (
        counts.filter((toxic_count > 1) & (z_score > 3))
        .orderBy(z_score.desc(), "term")
        .limit(max_terms)
    )
    selected = top_terms.select("term", lift).toArrow()
    terms = selected["term"].to_numpy().view(np.uint64)
    return np.sort(terms), selected["lift"].to_numpy()[np.argsort(terms)]


def _counterfactual_deltas(
    texts: pa.Array, terms: np.ndarray, config: TrainingConfig
) -> SparseRows:
    """Return the feature deltas from replacing each sentence's identity terms with other or neutral terms."""
    identity_regex = re.compile(
        rf"(?i)\b(?:{'|'.join(map(re.escape, config.identity_terms))})\b"
    )
    sentences = pc.split_pattern_regex(
        texts.filter(pc.match_substring_regex(texts, identity_regex.pattern)),
        r"[.!?]\s|\n",
    )
    sentences = sentences.flatten()
    originals = []
    counterfactuals = []
    for sentence in sentences.filter(
        pc.match_substring_regex(sentences, identity_regex.pattern)
    ).to_pylist():
        for term in [
            NEUTRAL_TERM,
            *random.Random(sentence).choices(config.identity_terms, k=config.swaps),
        ]:
            originals.append(sentence)
            counterfactuals.append(identity_regex.sub(term, sentence))

    before, after = (
        _extract_features(pa.array(side, pa.string()), terms)
        for side in (originals, counterfactuals)
    )
    packed_indices = np.concatenate(
        [side.rows << 32 | side.features for side in (before, after)]
    )
    packed_indices, inverse = np.unique(packed_indices, return_inverse=True)
    deltas = (
        np.bincount(inverse, np.concatenate([before.values, -after.values]))
        * config.pairing_weight**0.5
    )
    packed_indices = packed_indices[deltas != 0]
    deltas = deltas[deltas != 0]
    pair_ids, row_indices = np.unique(packed_indices >> 32, return_inverse=True)
    return SparseRows(row_indices, packed_indices & 0xFFFFFFFF, deltas, len(pair_ids))
