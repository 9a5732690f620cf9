"""End-to-end load jobs, each reading a data folder and writing to a new warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, lit

from playmart.operators.constraints import LoadRefused
from playmart.operators.joins import union_all
from playmart.plans import (
    builds,
    dimensions,
    etl,
    exports,
    increments,
    loads,
    update,
    upkeep,
)
from playmart.plans.etl import RunMode
from playmart.plans.star import StagedStar
from playmart.schema import (
    ALL_TABLES,
    ARTISTS,
    PLAY_PAGE,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.scratch import materialize, new_output_path
from playmart.session import run_concurrently
from playmart.sources.dataset import Dataset
from playmart.sources.delivery import parse_log_lines, parse_song_files
from playmart.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


def reset_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a warehouse with populated staging tables and describe the seven empty tables."""
    data = Dataset(spark, folder)
    warehouse = data.new_warehouse("reset")
    warehouse.append_all(
        (STAGING_EVENTS, data.events()), (STAGING_SONGS, data.catalog())
    )
    etl.reset_schema(warehouse)
    return etl.describe_schema(warehouse)


def etl_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw delivery into all seven tables and report each step's status and row count."""
    warehouse = Dataset(spark, folder).new_warehouse("etl")
    outcomes = etl.run_etl(warehouse, Dataset(spark, folder).delivery())
    return etl.build_run_report(warehouse, outcomes).drop("completed_in", "cause")


def etl_rerun_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load a delivery twice in both append and overwrite modes and report row counts per run."""
    delivery = Dataset(spark, folder).delivery()

    def run_twice(mode: RunMode) -> DataFrame:
        warehouse = Dataset(spark, folder).new_warehouse(f"etl-{mode}")
        etl.run_etl(warehouse, delivery, mode)
        counts = warehouse.row_counts(ALL_TABLES).collect()
        first_counts = create_map(*(lit(value) for row in counts for value in row))
        etl.run_etl(warehouse, delivery, mode)
        return warehouse.row_counts(ALL_TABLES).select(
            lit(mode.value).alias("run_mode"),
            "table_name",
            first_counts[col("table_name")].cast("bigint").alias("first_count"),
            col("row_count").alias("second_count"),
        )

    runs = (partial(run_twice, mode) for mode in (RunMode.APPEND, RunMode.OVERWRITE))
    return union_all(run_concurrently(spark, *runs))


class _SimulatedCrash(Exception):
    """Abort a run without cleanup to simulate a killed job."""


def etl_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Crash between writing and committing the plays, then resume from persisted state only."""

    def crash_on_songplays(table: Table) -> None:
        if table is SONGPLAYS:
            raise _SimulatedCrash

    data = Dataset(spark, folder)
    delivery = data.delivery()
    warehouse = data.new_warehouse("etl-resumed")
    with suppress(_SimulatedCrash):
        etl.run_etl(warehouse, delivery, before_commit=crash_on_songplays)

    reopened = Warehouse(spark, warehouse.location)
    outcomes = etl.run_etl(reopened, delivery, RunMode.RESUME)
    return etl.build_run_report(reopened, outcomes).select(
        "table_name", "row_count", "completed_in"
    )


def _load_and_read(
    spark: SparkSession, table: Table, records: Callable[[], DataFrame]
) -> DataFrame:
    warehouse = Warehouse.new(spark, table.name)
    try:
        loads.load_atomically(warehouse, table, records())
    except LoadRefused as error:
        logger.error("%s was not loaded: %s", table.name, error)
    return warehouse.read(table)


def load_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw log using its mapping; on any invalid record, log it and load nothing."""
    data = Dataset(spark, folder)
    return _load_and_read(
        spark,
        STAGING_EVENTS,
        lambda: parse_log_lines(data.log_lines(), data.log_mapping()),
    )


def load_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw song files by key name; on any invalid record, log it and load nothing."""
    return _load_and_read(
        spark,
        STAGING_SONGS,
        lambda: parse_song_files(Dataset(spark, folder).song_files()),
    )


def load_files_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each client upload file atomically and report which files were rejected."""
    data = Dataset(spark, folder)
    warehouse = data.new_warehouse("uploads")
    return loads.load_valid_files(warehouse, data.retry_lines(), data.log_mapping())


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stage valid lines from client uploads, quarantine the rest and report each line's outcome."""
    data = Dataset(spark, folder)
    warehouse = data.new_warehouse("uploads")
    records = parse_log_lines(data.retry_lines(), data.log_mapping())
    warehouse.commit(*loads.stage_with_quarantine(warehouse, records))
    return loads.get_line_outcomes(warehouse)


def _build_and_read(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    warehouse = Dataset(spark, folder).new_warehouse(table.name)
    builds.store_star(warehouse, StagedStar.of(Dataset(spark, folder)), [table])
    return warehouse.read(table)


def build_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table: one row per event and catalog row joined on title and artist."""
    return _build_and_read(spark, folder, SONGPLAYS)


def build_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user dimension: every combination of name, gender and level seen for a user."""
    return _build_and_read(spark, folder, USERS)


def build_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the song dimension: every version of every song in the catalog."""
    return _build_and_read(spark, folder, SONGS)


def build_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Write the artist dimension: every version of every artist in the catalog."""
    return _build_and_read(spark, folder, ARTISTS)


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the time dimension: each distinct event second with its calendar fields."""
    return _build_and_read(spark, folder, TIME)


def star_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all five star schema tables in one commit and return their row counts."""
    warehouse = Dataset(spark, folder).new_warehouse("star")
    builds.store_star(warehouse, StagedStar.of(Dataset(spark, folder)))
    return warehouse.row_counts(STAR_TABLES)


def guarded_star_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Load each star schema table that passes its NOT NULL checks and report the outcomes."""
    star = StagedStar.of(Dataset(spark, folder))
    return builds.insert_if_valid(Dataset(spark, folder).new_warehouse("star"), star)


def assign_songplay_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to the plays, starting at 0."""
    return builds.numbered_songplays(StagedStar.of(Dataset(spark, folder)))


def users_one_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest profile and subscription level for each user."""
    return dimensions.current_users(Dataset(spark, folder).events())


def artists_one_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent version of each artist."""
    return dimensions.current_artists(Dataset(spark, folder).catalog())


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each user's subscription level history as validity periods."""
    warehouse = Dataset(spark, folder).new_warehouse("level-history")
    history = dimensions.level_history(Dataset(spark, folder).events())
    return warehouse.read_load(warehouse.replace(dimensions.LEVEL_HISTORY, history))


def _prepare_incremental_load(
    data: Dataset, staging_table: Table, *seed_tables: tuple[Table, DataFrame]
) -> tuple[Warehouse, DataFrame]:
    """Return a warehouse with ``seed_tables`` loaded and the delivery's valid staging records."""
    warehouse = data.new_warehouse("increment")

    def validate_delivery() -> DataFrame:
        if staging_table is STAGING_EVENTS:
            records = parse_log_lines(data.log_lines(), data.log_mapping())
        else:
            records = parse_song_files(data.song_files())
        return loads.validate_and_quarantine(warehouse, staging_table, records)

    _, valid_records = run_concurrently(
        data.spark, partial(warehouse.append_all, *seed_tables), validate_delivery
    )
    return warehouse, valid_records


def append_new_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the log delivery to a populated warehouse twice and return all appended plays."""
    data = Dataset(spark, folder)
    star = StagedStar.of(data)
    warehouse, incoming_events = _prepare_incremental_load(
        data,
        STAGING_EVENTS,
        (STAGING_EVENTS, star.events),
        (SONGPLAYS, star.table(SONGPLAYS)),
    )
    first_run_plays = increments.append_new_plays(
        warehouse, incoming_events, star.catalog
    )
    second_run_plays = increments.append_new_plays(
        warehouse, incoming_events, star.catalog
    )
    return first_run_plays.unionByName(second_run_plays)


def upsert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert users from the log delivery and report the outcome for each user."""
    data = Dataset(spark, folder)
    seed_table = (dimensions.CURRENT_USERS, dimensions.current_users(data.events()))
    return dimensions.upsert_users(
        *_prepare_incremental_load(data, STAGING_EVENTS, seed_table)
    )


def upsert_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert songs from the catalog delivery and report the outcome for each song."""
    data = Dataset(spark, folder)
    seed_table = (dimensions.CURRENT_SONGS, dimensions.current_songs(data.catalog()))
    return dimensions.upsert_songs(
        *_prepare_incremental_load(data, STAGING_SONGS, seed_table)
    )


def upsert_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert artists from the catalog delivery and report the outcome for each artist."""
    data = Dataset(spark, folder)
    artists = dimensions.current_artists(data.catalog()).drop("versions")
    seed_table = (dimensions.CURRENT_ARTISTS, artists)
    return dimensions.upsert_artists(
        *_prepare_incremental_load(data, STAGING_SONGS, seed_table)
    )


def extend_time(spark: SparkSession, folder: str) -> DataFrame:
    """Append the log delivery's new timestamps to the time dimension and return the new rows."""
    data = Dataset(spark, folder)
    seed_table = (TIME, StagedStar.of(data).table(TIME))
    return increments.extend_time(
        *_prepare_incremental_load(data, STAGING_EVENTS, seed_table)
    )


def backfill_unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the plays that match late-arriving songs in the catalog delivery."""
    data = Dataset(spark, folder)
    star = StagedStar(data.events(), data.catalog(), deal_hits=True)
    plays = (SONGPLAYS, star.table(SONGPLAYS))
    unmatched = (
        increments.WAITING_EVENTS,
        increments.find_unmatched_events(star.events, star.catalog),
    )
    return increments.backfill_plays(
        *_prepare_incremental_load(data, STAGING_SONGS, plays, unmatched)
    )


def refresh_touched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily summary only for dates with plays in the log delivery."""
    data = Dataset(spark, folder)
    events, catalog = data.events(), data.catalog()
    summary = (increments.DAILY_PLAYS, increments.daily_plays(events, catalog))
    warehouse, incoming_events = _prepare_incremental_load(
        data, STAGING_EVENTS, (STAGING_EVENTS, events), summary
    )
    return increments.refresh_daily_plays(warehouse, incoming_events, catalog)


def _create_populated_warehouse(data: Dataset, label: str) -> Warehouse:
    """Create a warehouse with the dataset's staging tables, star schema and rejects."""
    warehouse = data.new_warehouse(label)
    star = StagedStar.of(data)
    run_concurrently(
        data.spark,
        partial(
            warehouse.append_all,
            (STAGING_EVENTS, star.events),
            (STAGING_SONGS, star.catalog),
        ),
        partial(builds.store_star, warehouse, star),
    )
    return warehouse


def apply_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delivery to all seven tables of a populated warehouse in one commit."""
    data = Dataset(spark, folder)
    return update.apply_delivery(
        _create_populated_warehouse(data, "updated"), data.delivery()
    )


def compact_small_loads(
    spark: SparkSession, folder: str, appends: int = 12
) -> DataFrame:
    """Append the plays in small batches, run compaction twice and return the rows."""
    data = Dataset(spark, folder)
    warehouse = data.new_warehouse("compacted")
    plays = builds.numbered_songplays(StagedStar.of(data))
    for batch_id in range(appends):
        warehouse.append(
            SONGPLAYS, plays.filter(col(SONGPLAYS.key) % appends == batch_id)
        )
    files_before = len(warehouse.files(SONGPLAYS))
    for _ in range(2):
        upkeep.compact_songplays(spark, warehouse.location)

    reopened = Warehouse(spark, warehouse.location)
    return reopened.read(SONGPLAYS).selectExpr(
        "*",
        f"{files_before}L AS files_before",
        f"{len(reopened.files(SONGPLAYS))}L AS files_after",
    )


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply erasure requests to a populated warehouse and report row counts before and after."""
    data = Dataset(spark, folder)
    location = _create_populated_warehouse(data, "erased").location
    requests = data.erasure_requests()

    def snapshot_row_counts(name: str) -> DataFrame:
        row_counts = upkeep.count_rows_per_user(Warehouse(spark, location), requests)
        return materialize(row_counts.withColumnRenamed("row_count", name), name)

    counts_before = snapshot_row_counts("rows_before")
    upkeep.erase_users(spark, location, requests)
    combined_counts = counts_before.unionByName(
        snapshot_row_counts("rows_after"), allowMissingColumns=True
    )
    return combined_counts.groupBy("table_name", "user_id").agg(
        *(F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    )


def export_wide_plays(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Export one denormalized row per play, partitioned by month, and return the written rows."""
    data = Dataset(spark, folder)
    destination = destination or new_output_path(spark, "wide-plays")
    logger.info("exporting the plays to %s", destination)
    return exports.export_wide_plays(data.events(), data.catalog(), destination)


def sample_users_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write all events for a deterministic 10% sample of users and return counts per user."""
    warehouse = Dataset(spark, folder).new_warehouse("sample")
    warehouse.replace(
        exports.SAMPLED_EVENTS, exports.sample_users(Dataset(spark, folder).events())
    )
    return (
        warehouse.read(exports.SAMPLED_EVENTS)
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            count_if(col("page") == PLAY_PAGE).alias("listens"),
        )
    )
