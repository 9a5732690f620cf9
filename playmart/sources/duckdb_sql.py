"""Independent DuckDB implementation of raw record parsing, used as a reference in tests.

Each ``*_RECORDS`` constant is a list of CTEs over views named after a dataset folder's tables.
"""

from __future__ import annotations

from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.warehouse import Table

EVENT_COLUMNS = ", ".join(STAGING_EVENTS.columns)
CATALOG_COLUMNS = ", ".join(STAGING_SONGS.columns)


def _typed_value_sql(raw_col: str, sql_type: str) -> str:
    if sql_type == "string":
        return raw_col
    is_numeric = rf"regexp_full_match({raw_col}, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    if sql_type == "double":
        as_double = f"try_cast({raw_col} AS double)"
        return f"CASE WHEN {is_numeric} AND isfinite({as_double}) THEN {as_double} END"
    as_decimal = f"try_cast({raw_col} AS decimal(38, 18))"
    return f"CASE WHEN {is_numeric} AND {as_decimal} = trunc({as_decimal}) THEN try_cast({as_decimal} AS {sql_type}) END"


def _records_sql(cte_name: str, source_sql: str, table: Table, paths: list[str]) -> str:
    columns = table.columns.items()
    extract_exprs = ", ".join(
        f"object ->> ({p}) AS found_{c}" for c, p in zip(table.columns, paths)
    )
    cast_exprs = ", ".join(
        f'{_typed_value_sql(f"found_{c}", sql_type)} AS "{c}"'
        for c, sql_type in columns
    )
    bad_column_cases = " ".join(
        f"WHEN \"{c}\" IS NULL AND found_{c} <> '' THEN '{c}'"
        for c, sql_type in columns
        if sql_type != "string"
    )
    return rf"""
{cte_name}_objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') THEN text END AS object
    FROM ({source_sql}) WHERE regexp_matches(text, '[^ \t\r\n]')
),
{cte_name} AS (
    SELECT *, CASE {bad_column_cases} END AS bad_column,
        CASE WHEN object IS NULL THEN 'malformed'
             WHEN bad_column IS NOT NULL THEN 'bad_value' ELSE 'loaded' END AS outcome
    FROM (SELECT *, {cast_exprs} FROM (SELECT *, {extract_exprs} FROM {cte_name}_objects))
)"""


def _log_records_sql(source_relation: str) -> str:
    mapping_sql = r"""(
        SELECT list(regexp_replace(json_path, '\[''([^'']*)''\]', '."\1"', 'g') ORDER BY column_no)
        FROM log_paths)"""
    source_sql = f"SELECT file_path, line_no, line_text AS text, {mapping_sql} AS paths FROM {source_relation}"
    paths = [f"paths[{i + 1}]" for i in range(len(STAGING_EVENTS.columns))]
    return f"""{_records_sql("log_records", source_sql, STAGING_EVENTS, paths)},
delivered_events AS (SELECT {EVENT_COLUMNS} FROM log_records WHERE outcome = 'loaded')"""


SERVER_LOG_RECORDS = _log_records_sql("log_lines")
UPLOADED_LOG_RECORDS = _log_records_sql("retry_lines")
ALL_LOG_RECORDS = _log_records_sql("(FROM log_lines UNION ALL FROM retry_lines)")

_SONG_TEXTS = "SELECT file_path, file_text AS text FROM song_files"
_SONG_PATHS = [f"'$.{name}'" for name in STAGING_SONGS.columns]
SONG_RECORDS = f"""{_records_sql("song_records", _SONG_TEXTS, STAGING_SONGS, _SONG_PATHS)},
delivered_songs AS (SELECT {CATALOG_COLUMNS} FROM song_records WHERE outcome = 'loaded')"""
