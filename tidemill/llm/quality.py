"""A weakly supervised document quality classifier.

Overlapping labelling functions vote on every document. Expectation-maximisation estimates their accuracies
from their agreement (Dawid and Skene, 1979), which gives the probability that a document is good. These
probabilities are the soft labels for a linear model over hashed word-shape features, which also scores
the documents on which the labelling functions abstain.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemill.llm import arrays, corpus, linear
from tidemill.llm.linear import LinearModel, SparseRows

NUM_FEATURES = 1 << 16
MAX_EXAMPLES = 20_000
# Ratios are unreliable below this word count, so every labelling function abstains.
MIN_VOTING_WORDS = 12


class LabellingFunction(NamedTuple):
    """A threshold rule that votes bad at or beyond ``bad``, good at or beyond ``good``, and abstains in between."""

    measure: str
    bad: float
    good: float


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_words", bad=0.2, good=0.05),
    LabellingFunction("letters", bad=0.75, good=0.9),
    LabellingFunction("plain_words", bad=0.4, good=0.55),
    LabellingFunction("capital_words", bad=0.4, good=0.1),
    LabellingFunction("exclamations", bad=0.2, good=0.05),
    LabellingFunction("short_words", bad=0.06, good=0.15),
    LabellingFunction("top_word", bad=0.3, good=0.15),
    LabellingFunction("stutter", bad=0.2, good=0.05),
    LabellingFunction("repeated_pairs", bad=0.6, good=0.3),
    LabellingFunction("variety", bad=0.7, good=0.8),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labelling function's accuracy on good and on bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of votes, where a vote is 1 (good), -1 (bad) or 0 (abstain)."""
        good_vote_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_vote_weights = np.log((1 - self.right_on_good) / self.right_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return linear.sigmoid(
            prior_log_odds
            + (votes > 0) @ good_vote_weights
            + (votes < 0) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    labels: LabelModel
    scorer: LinearModel


def fit(docs_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityClassifier:
    """Fit the label model on all documents, and train the scorer on at most ``max_examples`` of them.

    The label model collects only a count per vote pattern; ten labelling functions give at most 3 ** 10 patterns.
    """

    def compute_votes(batches: arrays.BatchIterator) -> arrays.BatchIterator:
        for batch in batches:
            votes = _WordProfile(batch["text"]).votes()
            yield pa.record_batch(
                {
                    "votes": arrays.to_list_array(
                        votes.ravel(), np.full(len(batch), len(LABELLING_FUNCTIONS))
                    )
                }
            )

    texts_df = corpus.select_hashed_texts(docs_df).drop("text_hash")
    vote_patterns = arrays.map_text_batches(
        texts_df.select("text"), compute_votes, "votes array<tinyint>"
    )
    vote_patterns = vote_patterns.groupBy("votes").count().toArrow()
    counts = vote_patterns["count"].to_numpy()
    label_model = estimate_accuracies(
        pc.list_flatten(vote_patterns["votes"])
        .to_numpy()
        .reshape(-1, len(LABELLING_FUNCTIONS)),
        counts,
    )

    def build_training_examples(batches: arrays.BatchIterator) -> arrays.BatchIterator:
        for batch in batches:
            profile = _WordProfile(batch["text"])
            yield pa.record_batch(
                profile.features().to_columns()
                | {"good": label_model.posterior(profile.votes())}
            )

    sample_df = corpus.sample_by_hash(
        texts_df, ["doc_id", "text"], max_examples, int(counts.sum())
    )
    examples = arrays.map_text_batches(
        sample_df, build_training_examples, f"{linear.SPARSE_ROW_SCHEMA}, good double"
    ).toArrow()
    return QualityClassifier(
        label_model,
        linear.fit(
            SparseRows.from_table(examples),
            examples["good"].to_numpy(),
            np.full(NUM_FEATURES, 3.0),
        ),
    )


def score_documents(docs_df: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id``, the label model's ``weak_label``, the scorer's ``score`` and a ``keep`` flag.

    ``weak_label`` and ``score`` both estimate P(good), and ``keep`` is true for a score of at least 0.5. Both are 0
    for a text that is null or has no words. Long texts are not truncated. Duplicate rows and null ids are scored
    normally, other columns are ignored, and empty input returns an empty result.
    """

    def score_batches(batches: arrays.BatchIterator) -> arrays.BatchIterator:
        for batch in batches:
            profile = _WordProfile(batch["text"])
            has_words = profile.word_counts > 0
            score = classifier.scorer.probabilities(profile.features()) * has_words
            weak_label = classifier.labels.posterior(profile.votes()) * has_words
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": score, "weak_label": weak_label}
            )

    scored_df = arrays.map_text_batches(
        corpus.select_hashed_texts(docs_df),
        score_batches,
        "doc_id long, score double, weak_label double",
    )
    return scored_df.selectExpr("*", "score >= 0.5 AS keep")


def estimate_accuracies(vote_patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model by expectation-maximisation over vote patterns weighted by ``counts``.

    P(good) is initialised by halving it for every bad vote. Each labelling function is smoothed with pseudo-counts
    of two correct votes and one incorrect vote, which stabilises the estimates when a class is absent.
    """
    p_good = 0.5 ** (vote_patterns < 0).sum(axis=1)
    while True:
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            (good_counts.sum() + 2) / (counts.sum() + 3),
            (good_counts @ (vote_patterns > 0) + 2)
            / (good_counts @ (vote_patterns != 0) + 3),
            (bad_counts @ (vote_patterns < 0) + 2)
            / (bad_counts @ (vote_patterns != 0) + 3),
        )
        p_good, prev_p_good = model.posterior(vote_patterns), p_good
        if counts @ np.abs(p_good - prev_p_good) <= 1e-7 * counts.sum():
            return model


class _WordProfile:
    """A batch of texts split into words, with the shape attributes of each distinct word."""

    def __init__(self, texts: pa.Array):
        self._words = words = arrays.split_words(texts)
        self.word_counts = words.total()
        stripped_words = pc.utf8_trim(words.vocabulary, string.punctuation)
        self._length, self._core_length = (
            np.asarray(pc.utf8_length(vocab))
            for vocab in (words.vocabulary, stripped_words)
        )
        predicates = (
            pc.utf8_is_alpha,
            pc.utf8_is_upper,
            pc.utf8_is_title,
            pc.utf8_is_numeric,
        )
        self._alphabetic, self._capital, self._titled, self._numeric = (
            np.asarray(predicate(stripped_words)) for predicate in predicates
        )
        last_chars = pc.utf8_slice_codeunits(words.vocabulary, -1)
        self._last_mark = np.asarray(
            pc.index_in(last_chars, pa.array(list(string.punctuation))).fill_null(-1)
        )
        self._previous = np.where(
            np.diff(words.owners, prepend=-1) == 0, np.roll(words.codes, 1), -1
        )

    def votes(self) -> np.ndarray:
        measures, votes = self._measures(), []
        for measure, bad_threshold, good_threshold in LABELLING_FUNCTIONS:
            normalised = (measures[measure] - bad_threshold) / (
                good_threshold - bad_threshold
            )
            votes.append((normalised >= 1).astype(np.int8) - (normalised <= 0))
        return np.stack(votes, axis=1) * (self.word_counts >= MIN_VOTING_WORDS)[:, None]

    def features(self) -> SparseRows:
        """Return square-rooted relative frequencies of word shapes (case, length, trailing punctuation, repetition)."""
        words = self._words
        shape_hashes = np.zeros(len(words.vocabulary), np.uint64)
        length_buckets = np.minimum(self._core_length // 2, 8), np.minimum(
            self._length - self._core_length, 3
        )
        for attribute in (
            self._alphabetic,
            self._capital,
            self._titled,
            self._numeric,
            self._last_mark + 1,
            *length_buckets,
        ):
            shape_hashes = arrays.derive_hashes(shape_hashes, attribute)
        feature_indices = (shape_hashes % np.uint64(NUM_FEATURES)).astype(np.int64)[
            words.codes
        ] ^ (words.codes == self._previous)
        counts = SparseRows.counted(words.owners, feature_indices, words.text_count)
        return counts._replace(
            values=np.sqrt(counts.values / self.word_counts[counts.rows])
        )

    def _measures(self) -> dict[str, np.ndarray]:
        words = self._words
        doc_lengths = np.maximum(self.word_counts, 2)
        term_counts = SparseRows.counted(words.owners, words.codes, words.text_count)
        max_term_counts = np.zeros(words.text_count, np.int64)
        np.maximum.at(max_term_counts, term_counts.rows, term_counts.values)
        bigrams = (
            pa.array(self._previous.astype(np.int64) << 32 | words.codes)
            .dictionary_encode()
            .indices
        )
        bigrams = SparseRows.counted(
            words.owners, np.asarray(bigrams), words.text_count
        )
        return {
            "symbol_words": term_counts.times(
                (self._core_length == 0) | self._ends_with("#$%&*+<=>@\\^_|~")
            )
            / doc_lengths,
            "letters": term_counts.times(self._core_length * self._alphabetic)
            / np.maximum(term_counts.times(self._length), 1),
            "plain_words": term_counts.times(
                self._alphabetic & (self._length == self._core_length)
            )
            / doc_lengths,
            "capital_words": term_counts.times(self._capital & (self._core_length > 1))
            / doc_lengths,
            "exclamations": term_counts.times(self._ends_with("!")) / doc_lengths,
            "short_words": term_counts.times(
                self._alphabetic & (self._core_length <= 3)
            )
            / doc_lengths,
            "top_word": max_term_counts / doc_lengths,
            "stutter": words.total(words.codes == self._previous) / doc_lengths,
            "repeated_pairs": 1
            - np.bincount(bigrams.rows, minlength=words.text_count) / doc_lengths,
            "variety": np.log(
                np.maximum(np.bincount(term_counts.rows, minlength=words.text_count), 1)
            )
            / np.log(doc_lengths),
        }

    def _ends_with(self, chars: str) -> np.ndarray:
        return np.isin(
            self._last_mark, [string.punctuation.index(char) for char in chars]
        )
