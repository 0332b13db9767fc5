"""Offline relation extraction from English prose, supporting lists, passive voice and embedded clauses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tidemill.functions.binding import let
from tidemill.operators.extraction import build_graph_documents

# Verb patterns, keyed by relation type and whether the subject is the source of the edge.
RELATION_PATTERNS = {
    (
        "REPORTS_TO",
        True,
    ): "reports? (?:directly )?to|reporting to|answers? to|supervised by",
    ("REPORTS_TO", False): "supervises?|supervising",
    (
        "WORKS_ON",
        True,
    ): "works? on|working on|helps? (?:out )?with|helping (?:out )?with|contributes? to",
    ("MANAGES", True): "manages?|managing|runs?(?! by)|in charge of",
    ("MANAGES", False): "run by|managed by",
}
# Modifiers and negations allowed between an entity name and its verb, and other stop words excluded from names.
MODIFIERS = "who|which|is|are|do|does|has|have|been|being|also|still|now|currently|directly|all|both|each|mainly|only"
NEGATIONS = "no longer|not|never|(?:do|does|is|are)n['’]t|was|were|used to|stopped|formerly|previously|once"
FUNCTION_WORDS = (
    "the|and|but|to|on|by|with|out|for|of|since|after|when|while|because|although|"
    "today|yesterday|however|meanwhile|then|lately|recently"
)

_WORD_END = r"(?![\p{L}\p{M}\p{Nd}-])"
_VERB = f"(?i:{'|'.join(RELATION_PATTERNS.values())}){_WORD_END}"
_VERB_PREFIX = f"(?: (?i:{NEGATIONS}|{MODIFIERS}){_WORD_END})*+"
_WORD = rf"(?=\p{{Lu}})(?!{_VERB}|(?i:{NEGATIONS}|{MODIFIERS}|{FUNCTION_WORDS}){_WORD_END})[\p{{L}}\p{{M}}-]++"
_NAME = f"{_WORD}(?: {_WORD})*+"
_NAME_LIST_TAIL = f"(?:(?:, {_NAME})++,?)? (?i:and) {_NAME}"
# In 'A manages B and C manages D', the second verb marks C as a new subject rather than a list item.
_SUBJECTS = (
    rf"{_NAME}(?:{_NAME_LIST_TAIL}(?! (?i:is|has|does) |{_VERB_PREFIX} \p{{L}}*[sS] ))?"
)
_OBJECTS = f"{_NAME}(?:{_NAME_LIST_TAIL}(?!{_VERB_PREFIX} {_VERB}))?"
_PREDICATE = f"({_VERB_PREFIX}) ({_VERB}) (?:(?i:the|both) )?({_OBJECTS})"
# Match predicates in a lookahead so that an object can also be the subject of the next statement.
_STATEMENT = rf"(?<![\p{{L}}\p{{M}}\p{{Nd}}-]|\bnor )({_SUBJECTS})(?=(,?{_PREDICATE}(?:,? (?i:and|but){_PREDICATE})*+))"
_NOT_ASSERTED = r"(?i)\A ?if |\b(?:whether|not true that|false that) |\?\z"


def by_prose(texts: DataFrame, key: str) -> DataFrame:
    """Build one graph document per key from the relations asserted in the text, excluding negated and past ones."""

    def parse_sentence(sentence: Column) -> Column:
        subjects, predicates = (
            regexp_extract_all(sentence, lit(_STATEMENT), group) for group in (1, 2)
        )
        return flatten(zip_with(subjects, predicates, _extract_edges))

    sentences = split(
        regexp_replace(coalesce("text", lit("")), r"(?U)\s+", " "), "(?<=[.;!?])"
    )
    assertions = F.filter(
        sentences,
        lambda sentence: sentence.rlike(f" {_VERB}") & ~sentence.rlike(_NOT_ASSERTED),
    )
    return build_graph_documents(
        texts, key, flatten(transform(assertions, parse_sentence))
    )


def _extract_edges(subjects: Column, predicates: Column) -> Column:
    def parse_predicate(predicate: Column) -> Column:
        prefix, verb, objects = (
            regexp_extract(predicate, _PREDICATE, group) for group in (1, 2, 3)
        )
        candidates = [
            when(
                verb.rlike(rf"(?i)\A(?:{pattern})\z"),
                _build_edge_pairs(rel, *(subjects, objects)[:: 1 if forward else -1]),
            )
            for (rel, forward), pattern in RELATION_PATTERNS.items()
        ]
        return when(
            ~prefix.rlike(f"(?i) (?:{NEGATIONS}){_WORD_END}"), coalesce(*candidates)
        )

    return flatten(
        array_compact(
            transform(
                regexp_extract_all(predicates, lit(_PREDICATE), 0), parse_predicate
            )
        )
    )


def _build_edge_pairs(rel: str, sources: Column, targets: Column) -> Column:
    def build_all_edges(target_names: Column) -> Column:
        def build_outgoing_edges(src: Column) -> Column:
            return transform(
                target_names,
                lambda dst: struct(
                    src.alias("src"), lit(rel).alias("rel"), dst.alias("dst")
                ),
            )

        return flatten(transform(_split_names(sources), build_outgoing_edges))

    return let(_split_names(targets), build_all_edges)


def _split_names(names: Column) -> Column:
    return split(names, "(?i),? and |, ")
