"""Helpers for creating test data and comparing query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from playmart.schema import STAGING_EVENTS, STAGING_SONGS

LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
INPUT_TABLES = {
    "staging_events": STAGING_EVENTS.columns,
    "staging_songs": STAGING_SONGS.columns,
    "log_lines": LINE_COLUMNS,
    "retry_lines": LINE_COLUMNS,
    "song_files": {"file_path": "string", "file_text": "string"},
    "log_paths": {"column_no": "bigint", "json_path": "string"},
    "erasure_requests": {
        "request_id": "bigint",
        "user_id": "bigint",
        "requested_ts": "bigint",
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def log_key(column: str) -> str:
    """Convert a column name to the camelCase key used in the event log."""
    first, *rest = column.split("_")
    return first + "".join(word.title() for word in rest)


LOG_MAPPING = [f"$['{log_key(name)}']" for name in STAGING_EVENTS.columns]


def epoch_ms(timestamp: str) -> int:
    """Convert an ISO date or timestamp in UTC to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def create_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Create an Arrow table from mappings or positional rows. Omitted columns are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, columns: Mapping[str, str] | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from ``rows``; ``columns`` is a name-to-type mapping or schema string."""
    if isinstance(columns, str):
        columns = dict(column.split() for column in columns.split(","))
    return spark.createDataFrame(create_arrow_table(columns, rows))


def write_data_folder(folder: Path, **tables: Iterable) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path.

    Omitted tables are empty, except ``log_paths``, which defaults to ``LOG_MAPPING``.
    """
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault("log_paths", enumerate(LOG_MAPPING, start=1))
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(folder: str):
    """Open an in-process DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a data folder and return all rows."""
    return connect_duckdb(folder).sql(sql).fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    def value_sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, round(value, 9))
        return (0, 0) if value is None else (1, value)

    return tuple(map(value_sort_key, row))


def to_sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_row_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates, within a float tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(folder).sql(sql)
    types = (str(sql_type).lower() for sql_type in expected.types)
    assert actual_df.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, types)
    ]
    assert_same_rows(actual_df, expected.fetchall())


def assert_unique_ids(plays_df: DataFrame) -> None:
    """Assert that every ``songplay_id`` is unique and non-negative."""
    ids = [row.songplay_id for row in plays_df.select("songplay_id").collect()]
    assert len(set(ids)) == len(ids)
    assert min(ids, default=0) >= 0


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
