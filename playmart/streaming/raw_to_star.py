"""End-to-end streaming ETL: raw logs and song files, via staging, to the five star schema tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from playmart.operators.joins import union_all
from playmart.plans.loads import clear_valid_raw_text
from playmart.plans.update import stage_star_additions
from playmart.schema import (
    ALL_TABLES,
    QUARANTINE,
    REJECTS,
    SONG_QUARANTINE,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.session import cached
from playmart.sources.dataset import LINES_SCHEMA
from playmart.sources.delivery import parse_log_lines, parse_song_files
from playmart.sources.json_files import read_mapping
from playmart.sources.records import (
    ensure_parallelism,
    get_invalid_records,
    validate_mapping,
    get_valid_records,
)
from playmart.streaming.runner import (
    DEFAULT_BATCH_BYTES,
    build_stream_writer,
    read_log_stream,
    read_song_stream,
)
from playmart.warehouse import Load, Table, Warehouse

# A row is either a log line or a whole song file.
RAW_SCHEMA = f"{LINES_SCHEMA}, file_text string"

_QUARANTINE_TABLES = {STAGING_EVENTS: QUARANTINE, STAGING_SONGS: SONG_QUARANTINE}


def stream_folders(
    spark: SparkSession,
    log_folders: Sequence[str],
    mapping_file: str,
    song_folder: str,
    location: str,
    buckets: int | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataStreamWriter:
    """Return a writer that loads incoming JSON files into the warehouse at ``location``.

    The caller sets a trigger and starts the query. On restart, it resumes from its checkpoint.
    """
    mapping = read_mapping(spark, mapping_file)
    validate_mapping(STAGING_EVENTS, mapping)
    lines_df = union_all(
        read_log_stream(spark, folder, batch_bytes) for folder in log_folders
    )
    songs_df = read_song_stream(spark, song_folder, batch_bytes)
    raw_df = lines_df.unionByName(songs_df, allowMissingColumns=True)
    warehouse = Warehouse(spark, location, buckets=buckets, sized_for=log_folders)
    return build_stream_writer(
        raw_df, warehouse, "raw-to-star", partial(load_raw, mapping=mapping)
    )


def load_raw(
    warehouse: Warehouse, raw: DataFrame, mapping: Sequence[str]
) -> list[Load]:
    """Stage a batch's valid records, quarantine invalid ones, and append to the star schema.

    An event is joined exactly once to every matching song, regardless of arrival order. Existing
    rows are never updated.
    """

    def select_raw_records(text_col: str) -> DataFrame:
        text_df = raw.filter(isnotnull(text_col)).withColumnRenamed(text_col, "text")
        return ensure_parallelism(text_df.select("file_path", "line_no", "text"))

    with (
        cached(
            clear_valid_raw_text(
                parse_log_lines(select_raw_records("line_text"), mapping)
            )
        ) as events_df,
        cached(
            clear_valid_raw_text(parse_song_files(select_raw_records("file_text")))
        ) as songs_df,
    ):
        events_load, songs_load, *quarantine_loads = warehouse.stage_all(
            (STAGING_EVENTS, get_valid_records(events_df, STAGING_EVENTS)),
            (STAGING_SONGS, get_valid_records(songs_df, STAGING_SONGS)),
            (QUARANTINE, get_invalid_records(events_df)),
            (SONG_QUARANTINE, get_invalid_records(songs_df)),
        )
    star_loads = stage_star_additions(warehouse, events_load, songs_load)
    return [events_load, songs_load, *quarantine_loads, *star_loads]


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys and rejected or quarantined rows for each of the seven tables."""

    def compute_totals(table: Table) -> DataFrame:
        if table in _QUARANTINE_TABLES:
            rejected_df = warehouse.read(_QUARANTINE_TABLES[table])
        else:
            rejected_df = warehouse.read(REJECTS).filter(
                col("table_name") == table.name
            )
        key_count = count_distinct(table.key) if table.key else lit(None).cast("bigint")
        counts_df = warehouse.read(table).agg(
            count("*").alias("row_count"), key_count.alias("key_count")
        )
        rejected_count = rejected_df.agg(count("*")).scalar().alias("set_aside")
        return counts_df.select(
            lit(table.name).alias("table_name"), "*", rejected_count
        )

    return union_all(map(compute_totals, ALL_TABLES))
