"""Enforce type, not-null and key constraints, which Parquet tables do not enforce themselves."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

_VIOLATION_PATTERN = re.compile(r"refused <<(.*?)>>", re.DOTALL)


class LoadRefused(Exception):
    """Raised when data violates a table constraint. None of the data is stored."""


def raise_violation_sql(reason_sql: str) -> str:
    """Return SQL that fails the running job with a reason :func:`raising_refusals` can report."""
    return f"raise_error(concat('refused <<', {reason_sql}, '>>'))"


@contextmanager
def raising_refusals() -> Iterator[None]:
    """Convert :func:`raise_violation_sql` job failures to :class:`LoadRefused`.

    Other errors propagate unchanged.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        violation = _VIOLATION_PATTERN.search(
            str(error).partition("USER_RAISED_EXCEPTION")[2]
        )
        if violation is None:
            raise
        raise LoadRefused(violation.group(1)) from error


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Reorder and cast the columns of ``df`` to match ``schema``. Missing columns become null."""
    input_columns = set(df.columns)
    if extra_columns := input_columns - set(schema):
        raise ValueError(
            f"no such columns in the target: {', '.join(sorted(extra_columns))}"
        )
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in input_columns else 'NULL'} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of ``columns`` is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns) or "false")


def where_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows filter pushdown."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true"
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail the job on a null in any of ``columns``. The check runs inline, with no extra pass."""
    error_exprs = {
        name: raise_violation_sql(f"'null in required column {name}'")
        for name in columns
    }
    return df.withColumns(
        {
            name: F.expr(f"coalesce(`{name}`, {expr})")
            for name, expr in error_exprs.items()
        }
    )


def count_rows_where(condition: str = "true") -> Column:
    """Sum ``row_count`` over rows matching the SQL ``condition``, or return 0 if none match."""
    return F.expr(f"coalesce(sum(row_count) FILTER (WHERE {condition}), 0)")


def count_rows_per_key(
    df: DataFrame, key: str, count_col: str = "row_count"
) -> DataFrame:
    """Count the rows for each value of ``key``."""
    return df.groupBy(key).agg(count("*").alias(count_col))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of ``key`` with their ``row_count``."""
    return count_rows_per_key(df, key).filter(col("row_count") > 1)
