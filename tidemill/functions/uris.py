"""Parse user-supplied URIs. Unlike ``parse_url``, these functions accept unescaped spaces and decode their results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_url_decode,
    when,
)

INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def has_scheme(uri: Column, scheme: str) -> Column:
    """Check that the URI starts with ``scheme://`` (case-insensitive) and has no control characters."""
    return uri.rlike(rf"(?i)\A{scheme}://[^\x00-\x1F\x7F]*+\z")


def path(uri: Column) -> Column:
    """Return the decoded path with its leading slash: empty if absent, or null if it has an invalid escape."""
    raw_path = regexp_extract(uri, r"\A[^:]*+://[^/?#]*+([^?#]*+)", 1)
    return when(
        ~raw_path.rlike(INVALID_ESCAPE_PATTERN),
        try_url_decode(replace(raw_path, lit("+"), lit("%2B"))),
    )


def parameters(uri: Column) -> Column:
    """Return each query parameter's decoded ``name`` and ``value`` in order, skipping pairs with invalid escapes."""
    pairs = split(regexp_extract(uri, r"\A[^?#]*+\?([^#]*+)", 1), "&")

    def decode_pair(pair: Column) -> Column:
        name = substring_index(pair, "=", 1)
        value = substr(pair, length(name) + 2)
        return struct(
            try_url_decode(name).alias("name"), try_url_decode(value).alias("value")
        )

    return transform(
        F.filter(pairs, lambda pair: ~pair.rlike(INVALID_ESCAPE_PATTERN)), decode_pair
    )


def get_first_parameter(pairs: Column, name: str) -> Column:
    """Return the first value for ``name`` in the output of :func:`parameters`, or an empty string if absent."""
    return coalesce(
        get(F.filter(pairs, lambda pair: pair["name"] == name), 0)["value"], lit("")
    )
