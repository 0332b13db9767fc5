"""Extract visible text and metadata from stored HTML pages. Tolerates malformed markup and does not build a DOM.

All scans run in linear time. If a tag, comment or script is unclosed, all later ones of the same type are too, so
the rest of the page is passed through as capture group 1 instead of being rescanned for each of them.
"""

from __future__ import annotations

import html
import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tidemill.functions.binding import let

# Matches the attributes after a tag name. A '>' inside a quoted value does not end the tag.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TAG_NAME_END_PATTERN = r"(?=[\s/>])"
# Maps the opening pattern of each type of hidden content to its closing pattern.
_HIDDEN_CONTENT_PATTERNS = {"!--": ".*?-->"} | {
    f"{name}{_TAG_NAME_END_PATTERN}": rf"{_ATTRIBUTES_PATTERN}>.*?</{name}{_TAG_NAME_END_PATTERN}[^<>]*+>"
    for name in ("script", "style")
}
_TAG_PATTERNS = {"/?[A-Za-z]": f"{_ATTRIBUTES_PATTERN}>", r"(?:!(?!--)|\?)": "[^>]*+>"}
_TITLE_PATTERN = rf"(?is)\A(?>.*?<title{_TAG_NAME_END_PATTERN}){_ATTRIBUTES_PATTERN}>(.*?)(?:</title{_TAG_NAME_END_PATTERN}|\z)"
_ROOT_TAG_PATTERN = (
    rf"(?is)\A(?>.*?<html{_TAG_NAME_END_PATTERN})({_ATTRIBUTES_PATTERN})>"
)
_SINGLE_ATTRIBUTE_PATTERN = r"""[^\s=/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?"""
_LANG_ATTRIBUTE_PATTERN = r"""(?is)\Alang(?:\s*+=\s*+(?:"(.*)"|'(.*)'|(.*)))?\z"""

# Eight digits already exceed the Unicode range. Thousands of digits would make Python's integer parser raise.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def strip_hidden_content(markup: Column | str) -> Column:
    """Remove comments, scripts and styles. Apply this before the other functions in this module."""

    def strip_remaining(stripped: Column) -> Column:
        stripped_by_type = reduce(
            _strip_markup,
            [{opener: closer} for opener, closer in _HIDDEN_CONTENT_PATTERNS.items()],
            stripped,
        )
        return when(
            stripped.rlike(f"(?i)<(?:{'|'.join(_HIDDEN_CONTENT_PATTERNS)})"),
            stripped_by_type,
        ).otherwise(stripped)

    return let(_strip_markup(markup, _HIDDEN_CONTENT_PATTERNS), strip_remaining)


def text(markup: Column) -> Column:
    """Strip tags and decode HTML character references once."""
    return arrow_udf(_decode_html_entities, "string")(
        _strip_markup(markup, _TAG_PATTERNS)
    )


def title(markup: Column) -> Column:
    """Return the text of the first title element, or null if there is none."""
    return text(get(regexp_extract_all(markup, lit(_TITLE_PATTERN), 1), 0))


def language(markup: Column) -> Column:
    """Return the raw ``lang`` attribute of the html tag, or null if there is none."""
    attributes = regexp_extract_all(
        regexp_extract(markup, _ROOT_TAG_PATTERN, 1), lit(_SINGLE_ATTRIBUTE_PATTERN), 0
    )
    return regexp_replace(
        get(F.filter(attributes, lambda attr: attr.rlike(_LANG_ATTRIBUTE_PATTERN)), 0),
        _LANG_ATTRIBUTE_PATTERN,
        "$1$2$3",
    )


def _strip_markup(markup: Column | str, kinds: dict[str, str]) -> Column:
    closed_pattern = "|".join(opener + closer for opener, closer in kinds.items())
    return regexp_replace(
        markup, f"(?is)<(?:{closed_pattern})|(<(?:{'|'.join(kinds)}).*)", "$1"
    )


def _decode_html_entities(texts: pa.Array) -> pa.Array:
    decoded = [
        value and html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", value))
        for value in texts.to_pylist()
    ]
    return pa.array(decoded, pa.string())
