"""Unicode-aware text expressions and prompt templates."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, create_map, lit

# A word is a sequence of letters and decimal digits. Java and Arrow interpret this character class identically.
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def is_blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(r"(?U)\S")


def has_word(text: Column) -> Column:
    return text.rlike(f"[{WORD_CHARACTERS}]")


def translate_term(term: Column, glossary: Mapping[str, str]) -> Column:
    """Look up a term in the glossary, returning null if it is not found."""
    return create_map(*[lit(text) for entry in glossary.items() for text in entry])[
        term
    ]


def fill_template(template: str, **values: Column) -> Column:
    """Fill a template's ``{name}`` placeholders. Nulls become empty, and placeholders inside values are not expanded."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            if name not in values:
                raise ValueError(
                    f"The template may use {sorted(values)}, but not {name!r}"
                )
            parts.append(values[name])
    return concat_ws("", *parts)
