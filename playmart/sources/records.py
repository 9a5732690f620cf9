"""Parse raw JSON records against a declared table schema, without schema inference.

A raw record is a row of ``file_path``, ``line_no`` and ``text``.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, VariantType

from playmart.functions import json_values
from playmart.operators.constraints import LoadRefused, raise_violation_sql
from playmart.schema import QUARANTINE
from playmart.warehouse import Table

LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

_RAW_COLUMNS = ("file_path", "line_no", "text")
_TOP_LEVEL_PATH = re.compile(r"\$\['([^']*)'\]")
_JSON_PATH = re.compile(r"""\$(\['[^']*'\]|\["[^"]*"\]|\[[0-9]{1,9}\]|\.[^.\[]+)*""")


def build_default_mapping(table: Table) -> list[str]:
    """Map each column to the top-level JSON key of the same name."""
    return [f"$['{name}']" for name in table.columns]


def validate_mapping(table: Table, paths: Sequence[str]) -> None:
    """Raise unless the mapping has exactly one well-formed JSON path per column."""
    if len(paths) != len(table.columns):
        raise LoadRefused(
            f"the mapping has {len(paths)} paths, but {table.name} has {len(table.columns)} columns"
        )
    for path in paths:
        if not _JSON_PATH.fullmatch(path):
            raise LoadRefused(f"the mapping holds {path!r}, which is not a JSON path")


def ensure_parallelism(raw_df: DataFrame) -> DataFrame:
    """Repartition raw records across all cores if the scan would use fewer than half of them.

    Parsing costs far more than reading, and compressed text yields few or unsplittable blocks.
    """
    num_cores = raw_df.sparkSession.sparkContext.defaultParallelism
    if 2 * raw_df.rdd.getNumPartitions() >= num_cores:
        return raw_df
    return raw_df.repartition(num_cores)


def _drop_blank_records(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(~json_values.is_blank(col("text")))


def explode_json_members(raw_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``key`` and variant ``value`` for each top-level object member."""
    return (
        _drop_blank_records(raw_df)
        .withColumn("_parsed", json_values.parse_members(col("text")))
        .select("file_path", explode_outer(json_values.members("_parsed", "text")))
        .filter(isnotnull("key"))
    )


def parse_records(raw_df: DataFrame, table: Table, paths: Sequence[str]) -> DataFrame:
    """Add the table's columns to raw records, with an ``outcome`` and the first ``bad_column``.

    Path *i* maps to column *i*. A missing key or a JSON null yields null. Numeric columns accept
    quoted and unquoted numbers and treat the empty string as null; integer columns accept only
    whole numbers within their range. The outcome is ``malformed`` for anything but exactly one JSON
    object, ``bad_value`` if a value is invalid for its column type, and otherwise ``loaded``.

    Raises:
        LoadRefused: The mapping is invalid for the table. Raised before any record
            is read.
    """
    validate_mapping(table, paths)
    numeric_types = {
        name: sql_type
        for name, sql_type in table.columns.items()
        if sql_type != "string"
    }
    parsed_numbers = (
        json_values.parse_json_number(name, numeric_types[name]).alias(f"_{name}")
        for name in numeric_types
    )
    typed_columns = (
        col(f"_{name}").alias(name) if name in numeric_types else name
        for name in table.columns
    )
    invalid_names = (
        _column_name_if_invalid(name, f"_{name}", numeric_types[name])
        for name in numeric_types
    )
    bad_column = coalesce(*invalid_names, lit(None).cast("string"))
    outcome_sql = f"if(_malformed, '{MALFORMED}', if(bad_column IS NULL, '{LOADED}', '{BAD_VALUE}'))"
    return (
        _extract_json_values(
            _drop_blank_records(raw_df), dict(zip(table.columns, paths)), numeric_types
        )
        .select("*", *parsed_numbers)
        .select(
            *_RAW_COLUMNS,
            _evaluate_once(
                "_malformed", bad_column.alias("bad_column"), *typed_columns
            ),
        )
        .select(
            *_RAW_COLUMNS,
            expr(outcome_sql).alias("outcome"),
            "bad_column",
            *table.columns,
        )
    )


def _column_name_if_invalid(text_col: str, number_col: str, sql_type: str) -> Column:
    is_valid = (
        isnotnull(number_col)
        if sql_type == "double"
        else json_values.is_same_number(text_col, number_col)
    )
    return when(is_valid, None).otherwise(
        expr(f"if(`{text_col}` != '', '{text_col}', NULL)")
    )


def _evaluate_once(*columns: Column | str) -> Column:
    # Predicate pushdown inlines a projection into each downstream filter, which would parse every
    # record many times. A generator acts as an optimization barrier.
    return inline(array(struct(*columns)))


def _extract_json_values(
    raw_df: DataFrame, paths: Mapping[str, str], numeric_columns: Collection[str]
) -> DataFrame:
    """Extract each column's value as a string and add a ``_malformed`` flag.

    All top-level keys are extracted in one streaming parse. Only a mapping with nested paths needs
    a second parse, which converts the whole record to a variant.
    """
    matches = {name: _TOP_LEVEL_PATH.fullmatch(path) for name, path in paths.items()}
    top_level_keys = {name: match[1] for name, match in matches.items() if match}
    key_types = dict.fromkeys(top_level_keys.values(), StringType())
    key_types |= {
        top_level_keys[name]: VariantType()
        for name in numeric_columns
        if name in top_level_keys
    }

    def extract_value(name: str) -> Column:
        if name in top_level_keys:
            value = expr(
                f"string(_members._{list(key_types).index(top_level_keys[name])})"
            )
        else:
            value = try_variant_get("_variant", paths[name], "string")
        if name not in numeric_columns:
            value = json_values.preserve_number_literals(value, "text", paths[name])
        return value.alias(name)

    return (
        raw_df.withColumn("_parsed", json_values.parse_members(col("text"), key_types))
        .withColumn("_members", json_values.members("_parsed", "text"))
        .withColumn("_variant", when(isnotnull("_members"), try_parse_json("text")))
        .select(
            *_RAW_COLUMNS,
            isnull("_members").alias("_malformed"),
            *map(extract_value, paths),
        )
    )


def get_valid_records(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Return the valid parsed records, with the columns of ``table``."""
    return parsed_df.filter(col("outcome") == LOADED).select(*table.columns)


def get_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid parsed records, with the columns of the quarantine table."""
    return parsed_df.filter(col("outcome") != LOADED).select(*QUARANTINE.columns)


def require_valid_records(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Select the columns of ``table``, failing the load at execution time on an invalid record."""
    reason_sql = "concat_ws(' ', outcome, 'for ' || bad_column, 'in', file_path, 'at line ' || line_no)"
    validation_sql = (
        f"if(outcome = '{LOADED}', true, {raise_violation_sql(reason_sql)})"
    )
    return parsed_df.filter(validation_sql).select(*table.columns)
