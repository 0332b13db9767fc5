"""High-recall regexes that generate candidate PII spans, and the features used to score them.

Every pattern runs in time linear in the text length: none can restart in the middle of a run that it has
already failed to match, and none backtracks through an unbounded group.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    conv,
    flatten,
    forall,
    inline,
    left,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from tidemill.functions.binding import let, evaluate_once
from tidemill.functions.text import translate_term
from tidemill.llm import corpus

CONTEXT_CHARACTERS = 40


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind. ``needs`` names the prefilter flag that a text must have for ``pattern`` to match.

    ``usual`` is the kind's standard format, and ``cues`` are keywords that precede it. Both are used only as features.
    """

    needs: str
    pattern: str
    usual: str = ""
    cues: str = ""


# PII kinds identifiable by format alone. They are always reported if they pass :func:`is_valid`.
RULE_BASED_GENERATORS = {
    "email": CandidateGenerator(
        "at_sign",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": CandidateGenerator("digit", r"(?<!\d)\d++\.\d++\.\d++\.\d++"),
    "card": CandidateGenerator("digit", r"\d(?:[ -]?\d){12,}+"),
    "phone": CandidateGenerator("digit", r"\+\d[ ().\d-]+\d"),
}
# PII kinds with ambiguous formats, which the model has to score.
MODEL_SCORED_GENERATORS = {
    "tel": CandidateGenerator(
        "digit",
        r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
        r"\(\d+\) ?\d+[ -]\d+|\d{3}([.-])\d{3}\1\d{4}|0\d(?: \d\d){4}",
        "phone|tel|telephone|call|mobile|cell|fax|telefon|teléfono|téléphone",
    ),
    "ssn": CandidateGenerator(
        "digit",
        r"(?<![\w-])\d{3}[ -]?\d\d[ -]?\d{4}(?![\w-])",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        "ssn|social security|tax id|national id",
    ),
    "birthdate": CandidateGenerator(
        "digit",
        r"(?<![\w./-])\d{1,4}[./-]\d\d?[./-]\d{2,4}(?![\w/-]|\.\d)",
        r"(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d([./])[0-3]?\d\1(?:19|20)\d\d",
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    "iban": CandidateGenerator(
        "digit",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}[\d ]{10,}",
        "iban|account|bank|konto|compte|cuenta",
    ),
    "netaddress": CandidateGenerator(
        "digit",
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
        r"\w+(?::\w+){7}|[\w:]+::[\w:]+|\w\w(?::\w\w){5}",
        "ip|ipv6|mac|address|host|client",
    ),
    "mailbox": CandidateGenerator(
        "spelled_at",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)*+",
        r".+(?:\.|dot[\])] ?)[a-z]{2,}",
        "mail|email|contact|write",
    ),
    "secret": CandidateGenerator(
        "digit",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+",
        r"(?:AKIA|ASIA)[A-Z\d]{16}|(?:ghp_|xox[bp]-|sk[_-])[\w-]{16,}",
        "password|passwd|pwd|passwort|secret|token|key|bearer",
    ),
}
PII_KINDS = [*RULE_BASED_GENERATORS, *MODEL_SCORED_GENERATORS]

# Keywords indicating that the following number or code is not PII.
_NON_PII_CUES = "order|invoice|isbn|version|build|commit|checksum|sha|serial|part|item|ticket|published|updated|total"
_UNIT_PATTERN = r"\A ?(?:%|€|usd|eur|kg|km|bytes|items|am|pm)(?!\p{L})"


def extract_candidates(docs_df: DataFrame) -> DataFrame:
    """Return one row per match: ``document``, ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    Matches of one kind are leftmost and do not overlap; those of different kinds may. Offsets are in code
    points, computed as the cumulative length of the matches and the gaps between them.
    """
    text = col("text")
    prefilter_flags = struct(
        text.rlike(r"\d").alias("digit"),
        text.contains("@").alias("at_sign"),
        (text.contains("at]") | text.contains("at)")).alias("spelled_at"),
    )
    prefiltered_df = (
        corpus.select_hashed_texts(docs_df)
        .withColumn("has", evaluate_once(prefilter_flags))
        .filter("has.digit OR has.at_sign OR has.spelled_at")
    )
    matches_by_kind = array(
        *[
            _matches(kind, generator)
            for kind, generator in (
                RULE_BASED_GENERATORS | MODEL_SCORED_GENERATORS
            ).items()
        ]
    )
    matches_df = prefiltered_df.select(
        corpus.finding_key(), inline(flatten(array_compact(matches_by_kind)))
    ).distinct()
    end = F.sum("advance").over(
        Window.partitionBy("document", "kind").orderBy("number")
    )
    return matches_df.select(
        "document",
        "kind",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        "before",
        "after",
    )


def is_valid() -> Column:
    """Return whether a rule-based candidate passes the validation check for its kind."""
    kind = col("kind")
    num_digits = F.length(_extract_digits())
    has_valid_octets = forall(
        split("value", r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", num_digits.between(13, 19) & _passes_luhn())
        .when(kind == "phone", num_digits.between(9, 15))
        .otherwise(kind == "email")
    )


def features() -> Column:
    """Return a numeric array of format and context features for a model-scored candidate."""
    kind = col("kind")
    value = col("value")
    length = F.length("value")
    standard_pattern = translate_term(
        kind,
        {
            name: rf"\A(?:{generator.usual})\z"
            for name, generator in MODEL_SCORED_GENERATORS.items()
        },
    )
    pii_cue_proximity = _compute_cue_proximity(
        translate_term(
            kind,
            {
                name: _build_cue_pattern(generator.cues)
                for name, generator in MODEL_SCORED_GENERATORS.items()
            },
        )
    )
    non_pii_cue_proximity = _compute_cue_proximity(
        lit(_build_cue_pattern(_NON_PII_CUES))
    )
    feature_cols = [
        *[kind == name for name in MODEL_SCORED_GENERATORS],
        length,
        F.length(_extract_digits()),
        *[
            regexp_count(value, lit(char_class)) / length
            for char_class in ("[a-z]", "[A-Z]", r"\W")
        ],
        regexp_like(value, standard_pattern),
        (kind == "iban") & _passes_mod_97(),
        pii_cue_proximity,
        non_pii_cue_proximity,
        pii_cue_proximity - non_pii_cue_proximity,
        col("before").rlike(r"""[=:] ?["']?\z"""),
        lower("after").rlike(_UNIT_PATTERN),
    ]
    return array(*[feature.cast("double") for feature in feature_cols])


def _matches(kind: str, generator: CandidateGenerator) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                right(gaps[index], lit(CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(
                split("text", generator.pattern),
                lambda gaps: build_match_structs(values, gaps),
            ),
        )

    matched_values = regexp_extract_all("text", lit(generator.pattern), 0)
    return when(col("has")[generator.needs], let(matched_values, add_context))


def _build_cue_pattern(cues: str) -> str:
    return rf"(?s)\A.*(?<!\p{{L}})(?:{cues})(?!\p{{L}})"


def _compute_cue_proximity(cue_pattern: Column) -> Column:
    """Score the nearest preceding cue from 1 (directly before the candidate) to 0 (none in the context window)."""
    left_context = lower(lpad("before", CONTEXT_CHARACTERS, " "))
    return (
        coalesce(F.length(regexp_substr(left_context, cue_pattern)), lit(0))
        / CONTEXT_CHARACTERS
    )


def _extract_digits() -> Column:
    return regexp_replace("value", r"\D", "")


def _passes_luhn() -> Column:
    digits = split(reverse(_extract_digits()), "").cast("array<int>")
    terms = transform(digits, lambda digit, index: digit * (index % 2 + 1))
    checksum = aggregate(
        terms, lit(0), lambda acc, term: acc + when(term > 9, term - 9).otherwise(term)
    )
    return checksum % 10 == 0


def _passes_mod_97() -> Column:
    rotated = split(
        regexp_replace(replace("value", lit(" ")), r"\A(....)(.*)", "$2$1"), ""
    )
    numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )
