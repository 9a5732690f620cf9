"""Column helpers that let operators accept DataFrames with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)


def get_passthrough_names(rows: DataFrame) -> list[str]:
    """Return the internal aliases that :func:`set_aside` assigns to the columns of ``rows``."""
    return [f"_given_{index}" for index in range(len(rows.columns))]


def set_aside(rows: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Alias the input columns to avoid name collisions, then append ``working_columns``."""
    return rows.select("*", *working_columns.values()).toDF(
        *get_passthrough_names(rows), *working_columns
    )


def restore_columns(
    working_df: DataFrame, rows: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo :func:`set_aside` and append ``result_columns``, replacing same-named input columns."""
    replaced_names = {name.lower() for name in result_columns}
    passthrough_columns = [
        col(alias).alias(name)
        for alias, name in zip(get_passthrough_names(rows), rows.columns)
        if name.lower() not in replaced_names
    ]
    return working_df.select(*passthrough_columns, *result_columns)


def text_bytes(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_column).cast("string"), lit("")).cast("binary")


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key that sorts by id, nulls last, and distinguishes texts with the same id."""
    return struct(
        isnull(id_column).alias("lacks_id"),
        col(id_column).alias("id"),
        xxhash64(text_bytes(text_column)).alias("text_hash"),
    )


def digest(content: Column | str) -> Column:
    """Return the SHA-256 digest of ``content``, for use as a join or grouping key."""
    return unhex(sha2(content, 256))


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it per element."""
    return transform(array(value), func)[0]
