"""Strict JSON parsing.

Spark's typed JSON reader is lenient in ways that lose data silently: it drops anything after the
first object on a line, turns quoted numbers into nulls and truncates fractions in integer fields.
These expressions return null for anything that does not fit exactly, so callers can detect it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    get_json_object,
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# The RFC 8259 number grammar, and the subset of integers that cannot overflow a bigint.
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_PLAIN_INTEGER = r"^-?(0|[1-9][0-9]{0,17})\z"
# Captures everything before the next number outside a string literal, then the number itself.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

_END_SENTINEL_KEY = "playmart end mark"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_blank(text: Column) -> Column:
    """Check whether ``text`` contains only spaces, tabs and line breaks."""
    return ~text.rlike(r"[^ \t\r\n]")


def parse_members(
    text: Column, field_types: Mapping[str, DataType] | None = None
) -> Column:
    """Parse ``text`` in one pass. Store the result in a column and pass it to :func:`members`.

    The text is wrapped in an array between two sentinels containing its own hash, which it cannot
    forge. The sentinels are therefore first and third only if the text is exactly one JSON value.

    Args:
        text: The JSON text.
        field_types: The top-level keys to read and their types, returned as fields ``_0``, ``_1``
            and so on. A string field holds non-string values as JSON; a variant field preserves all
            digits of a number. If omitted, all members are read into a map of variants.
    """

    def build_wrapper_schema(element_type: DataType) -> StructType:
        return (
            StructType().add("list", ArrayType(element_type)).add("corrupt", "string")
        )

    def build_record_schema(names: Iterable[str]) -> StructType:
        return StructType(list(map(StructField, names, field_types.values()))).add(
            _END_SENTINEL_KEY, "string"
        )

    sentinel = concat(
        lit(f'{{"{_END_SENTINEL_KEY}":"'), xxhash64(text).cast("string"), lit('"}')
    )
    wrapped = concat(
        lit('{"list":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    if field_types is None:
        return from_json(
            wrapped,
            build_wrapper_schema(MapType(StringType(), VariantType())),
            _STRICT_JSON_OPTIONS,
        )
    positional_schema = build_record_schema(
        f"_{position}" for position in range(len(field_types))
    )
    return from_json(
        wrapped,
        build_wrapper_schema(build_record_schema(field_types)),
        _STRICT_JSON_OPTIONS,
    ).cast(build_wrapper_schema(positional_schema))


def members(parsed_column: str, text_column: str) -> Column:
    """Return the parsed members, or null unless ``text_column`` is exactly one JSON object."""
    sentinels_match = " AND ".join(
        f"string(get(`{parsed_column}`.list, {index})['{_END_SENTINEL_KEY}']) = string(xxhash64(`{text_column}`))"
        for index in (0, 2)
    )
    return expr(
        f"if(`{parsed_column}`.corrupt IS NULL AND {sentinels_match}, get(`{parsed_column}`.list, 1), NULL)"
    )


def json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` to 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    outer_type = lower(substring_index(coalesce(variant_schema, lit("VOID")), "<", 1))
    return (
        when(outer_type.isin("string", "boolean", "object", "array"), outer_type)
        .when(outer_type == "void", "null")
        .otherwise("number")
    )


def parse_json_number(text_column: str, sql_type: str) -> Column:
    """Parse ``text_column`` as ``sql_type``; return null unless it is a JSON number within range.

    Integer types round to the nearest whole number, so check the result with :func:`is_same_number`.
    """
    text_sql = f"`{text_column}`"
    is_number = f"{text_sql} RLIKE r'{_JSON_NUMBER}'"
    if sql_type == "double":
        cast_sql = f"try_cast({text_sql} AS double)"
        return expr(
            f"if({is_number} AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
        )
    cast_sql = (
        f"CASE WHEN {text_sql} RLIKE r'{_PLAIN_INTEGER}' THEN bigint({text_sql}) "
        f"WHEN {is_number} THEN try_cast(try_cast({text_sql} AS decimal(38, 0)) AS bigint) END"
    )
    return expr(f"try_cast({cast_sql} AS {sql_type})")


def is_same_number(text_column: str, int_column: str) -> Column:
    """Check whether the number in ``text_column`` equals its rounded value in ``int_column``.

    Rounding changes the significant digits of every non-integer, so comparing them is sufficient.
    """
    mantissa = (
        f"replace(substring_index(replace(`{text_column}`, 'e', 'E'), 'E', 1), '.')"
    )
    return expr(
        f"`{text_column}` = string(`{int_column}`) "
        f"OR trim(BOTH '-0' FROM {mantissa}) = trim(BOTH '-0' FROM string(`{int_column}`))"
    )


def preserve_number_literals(value: Column, text_column: str, path: str) -> Column:
    """Restore the original number literals in ``value``, parsed from ``path`` in ``text_column``.

    Parsers normalize numbers, e.g. ``1.10`` to ``1.1``. The few values that may contain one are
    re-parsed from a copy of the JSON in which every number is quoted and wrapped in sentinels.
    """
    sentinel = concat(lit("#"), xxhash64(text_column).cast("string"), lit("#"))
    prefix = concat(lit('"'), sentinel)
    suffix = concat(sentinel, lit('"'))
    replacement = concat(lit("$1"), prefix, lit("$2"), suffix)
    reparsed = get_json_object(
        regexp_replace(text_column, lit(_UP_TO_NUMBER), replacement), path
    )
    for delimiter in (prefix, suffix, sentinel):
        reparsed = replace(reparsed, delimiter)
    may_contain_number = F.ascii(value).isin(*b"-0123456789[{") | value.contains(
        "Infinity"
    )
    return coalesce(when(may_contain_number, reparsed), value)
