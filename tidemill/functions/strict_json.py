"""Strict JSON parsing that rejects invalid input accepted by ``from_json``."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from tidemill.functions.binding import let

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unfit",
}


def parse_object(text: Column, schema: str) -> Column:
    """Parse text into a struct, returning null unless it is exactly one JSON object matching ``schema``.

    All leaves of ``schema`` must be string fields with ASCII names. Missing, null and unknown fields are
    allowed. Single quotes, truncated documents, trailing content and numbers in string fields are rejected.
    """
    struct_type = StructType.fromDDL(schema)
    # The parser stops after the first value. To detect trailing content, wrap the object in an array
    # whose second and final element must be a sentinel.
    sentinel = xxhash64(text).cast("string")
    envelope = concat(
        lit('{"_parts":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        envelope,
        f"_parts array<struct<{schema}, _seal string>>, unfit string",
        _JSON_OPTIONS,
    )

    # The parser also coerces any value to a string. Checking the original types requires a second, slower parse.
    typed = from_json(text, _to_variant_schema(struct_type))
    full_type_check = let(
        typed, lambda value: _has_only_string_leaves(value, struct_type)
    )
    only_strings = when(_passes_fast_string_check(text, struct_type), True).otherwise(
        full_type_check
    )

    def validate(result: Column) -> Column:
        document = get(result["_parts"], 0)
        trailer = get(result["_parts"], 1)
        return when(
            result["unfit"].isNull() & (trailer["_seal"] == sentinel) & only_strings,
            document.dropFields("_seal"),
        )

    return let(parsed, validate)


def _passes_fast_string_check(text: Column, data_type: DataType) -> Column:
    """Check leaf types with a regex. Nearly all documents pass this fast path.

    Every colon must either precede a string or null, or not follow a leaf field name. The text must
    also be free of Unicode escapes that could encode such a name.
    """
    names = "|".join(f'"{name}"' for name in _get_leaf_names(data_type))
    safe_colon_pattern = rf':(?:\s*+["n]|(?<!(?:{names}|\s):))'
    has_escaped_letter = text.contains(r"\u00") & text.rlike(r"\\u00[3-7]")
    return (
        text.rlike(rf"\A(?:[^:]*+{safe_colon_pattern})*+[^:]*+\z") & ~has_escaped_letter
    )


def _get_leaf_names(data_type: DataType, name: str = "") -> list[str]:
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in _get_leaf_names(field.dataType, field.name)
        ]
    return (
        _get_leaf_names(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else [name]
    )


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace each leaf type with ``VariantType``, which preserves the original JSON type."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_to_variant_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else VariantType()
    )


def _has_only_string_leaves(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            and_,
            (
                _has_only_string_leaves(value[field.name], field.dataType)
                for field in data_type
            ),
        )
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value,
            lambda element: _has_only_string_leaves(element, data_type.elementType),
        )
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
