"""Helpers for evaluating an expensive expression only once.

The optimizer inlines an expression into every filter and branch that references it, which repeats
expensive work such as JSON parsing, decryption and regex matching.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters and projections reuse without recomputing."""
    return explode(array(value))
