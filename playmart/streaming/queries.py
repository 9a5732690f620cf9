"""Streaming job entry points. Each replays a data folder's tables into a new warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import SONGPLAYS, STAGING_EVENTS
from playmart.sources.dataset import LINES_SCHEMA, Dataset
from playmart.sources.records import validate_mapping
from playmart.streaming import journeys, loading, raw_to_star, totals
from playmart.streaming.runner import BatchJob, replay
from playmart.warehouse import Table, Warehouse


def _replay_into_warehouse(
    data: Dataset, job: BatchJob, warehouse_name: str
) -> Warehouse:
    warehouse = data.new_warehouse(warehouse_name)
    replay([data.path(STAGING_EVENTS.name)], STAGING_EVENTS.ddl, warehouse, job)
    return warehouse


def _replay_and_read(
    spark: SparkSession, folder: str, job: BatchJob, table: Table
) -> DataFrame:
    warehouse = _replay_into_warehouse(Dataset(spark, folder), job, table.name)
    return warehouse.read(table).drop(*table.partitioned_by)


def stream_raw_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw logs and song files into all seven tables and return their completeness counts."""
    data = Dataset(spark, folder)
    warehouse = data.new_warehouse("streamed-star")
    mapping = data.log_mapping()
    validate_mapping(STAGING_EVENTS, mapping)
    source_paths = [
        data.path(name) for name in ("log_lines", "retry_lines", "song_files")
    ]
    job = partial(raw_to_star.load_raw, mapping=mapping)
    replay(source_paths, raw_to_star.RAW_SCHEMA, warehouse, job)
    return raw_to_star.compute_table_totals(warehouse)


def stream_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream server logs and client uploads into staging and return load totals per file."""
    data = Dataset(spark, folder)
    warehouse = data.new_warehouse("streamed-log")
    mapping = data.log_mapping()
    validate_mapping(STAGING_EVENTS, mapping)
    job = partial(loading.load_lines, mapping=mapping)
    replay(
        [data.path("log_lines"), data.path("retry_lines")], LINES_SCHEMA, warehouse, job
    )
    return loading.compute_file_totals(warehouse)


def stream_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load the fact and time tables from the event stream and return songplays."""
    job = loading.append_plays.given(catalog=Dataset(spark, folder).catalog())
    return _replay_and_read(spark, folder, job, SONGPLAYS)


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the event stream, regardless of how late duplicates arrive."""
    return _replay_and_read(
        spark, folder, loading.append_distinct_events, loading.DISTINCT_EVENTS
    )


def stream_users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert users from the event stream, keeping one current row per user."""
    warehouse = _replay_into_warehouse(
        Dataset(spark, folder), totals.upsert_users, totals.LIVE_USERS.name
    )
    totals.compact_user_changes(warehouse)
    return warehouse.read(totals.LIVE_USERS)


def stream_hourly_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly counts of requests, listens and errors per subscription level."""
    return _replay_and_read(spark, folder, totals.count_hours, totals.HOURLY_COUNTS)


def stream_trending_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the top five songs by play count per 24-hour window, sliding every six hours."""
    return _replay_and_read(
        spark, folder, totals.update_trending, totals.TRENDING_SONGS
    )


def stream_listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's activity into visits using a 30-minute inactivity gap."""
    return _replay_and_read(spark, folder, journeys.update_visits, journeys.VISITS)


def stream_advert_upgrades(spark: SparkSession, folder: str) -> DataFrame:
    """Join each upgrade to the same user's advert impressions in the preceding 30 minutes."""
    return _replay_and_read(
        spark, folder, journeys.update_advert_upgrades, journeys.ADVERT_UPGRADES
    )
