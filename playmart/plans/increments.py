"""Incremental loads into a populated warehouse. Each job is idempotent and makes a single commit.

Existing tables are read only for the dates in the incoming batch, so the cost scales with the
batch size rather than the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnull, lit

from playmart.functions import calendar
from playmart.operators.constraints import where_not_null
from playmart.operators.days import (
    day_range_filter,
    collect_distinct_days,
    day_partition_filter,
)
from playmart.operators.joins import salted_join, split_by_bloom_filter
from playmart.operators.repeats import exclude_existing_rows_by_hash
from playmart.plans.dimensions import with_merge_action
from playmart.plans.star import (
    CATALOG_IDS,
    MATCH_KEY,
    StagedStar,
    select_with_match_key,
    filter_complete_rows,
    build_time_candidates,
)
from playmart.schema import SONGPLAYS, STAGING_EVENTS, TIME
from playmart.warehouse import Load, Mode, Table, Warehouse

# Unmatched events that can be backfilled as plays once their song appears in the catalog.
WAITING_EVENTS = Table(
    "waiting_events",
    STAGING_EVENTS.columns,
    required=("song", "artist", "ts", "user_id"),
    keeps_arrival_order=True,
)

DAILY_PLAYS = Table(
    "daily_plays",
    {"play_date": "date", "plays": "bigint", "listeners": "bigint"},
    required=("play_date", "plays", "listeners"),
    key="play_date",
    partitioned_by=("play_date",),
)


def stage_new_events(warehouse: Warehouse, incoming_events: DataFrame) -> Load:
    """Stage incoming events, excluding those that match an existing event on all 18 columns."""
    days = collect_distinct_days(incoming_events, calendar.utc_date("ts"))
    existing_events = warehouse.read(STAGING_EVENTS).filter(
        day_range_filter("ts", days)
    )
    return warehouse.stage(
        STAGING_EVENTS, exclude_existing_rows_by_hash(incoming_events, existing_events)
    )


def append_new_plays(
    warehouse: Warehouse, incoming_events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Stage incoming events that are not already loaded, then append and return their plays."""
    events_load = stage_new_events(warehouse, incoming_events)
    star = StagedStar(warehouse.read_load(events_load), catalog)
    plays_load = warehouse.stage(SONGPLAYS, star.table(SONGPLAYS))
    warehouse.commit(events_load, plays_load)
    return warehouse.read_load(plays_load)


def find_missing_time_rows(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return the time dimension rows for ``events`` that are not yet in the warehouse."""
    days = collect_distinct_days(where_not_null(events, "ts"), calendar.utc_date("ts"))
    existing = warehouse.read(TIME).filter(
        day_range_filter("start_time", days, calendar.epoch_ms_to_timestamp)
    )
    return filter_complete_rows(TIME, build_time_candidates(events)).join(
        existing, "start_time", "left_anti"
    )


def extend_time(warehouse: Warehouse, incoming_events: DataFrame) -> DataFrame:
    """Append and return the missing time dimension rows, one per distinct event second."""
    return warehouse.read_load(
        warehouse.append(TIME, find_missing_time_rows(warehouse, incoming_events))
    )


def find_unmatched_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return events that have a song, artist, user and timestamp but match no catalog row.

    Unmatched join keys are found first, so that few matching events are shuffled.
    """
    events = filter_complete_rows(WAITING_EVENTS, events)
    catalog_keys = select_with_match_key(catalog).distinct()
    # Spark would push an anti join below ``distinct``, sending all rows of a hot key to one task.
    event_keys = events.select(*MATCH_KEY).distinct()
    event_keys = event_keys.join(
        catalog_keys.withColumn("listed", lit(True)), MATCH_KEY, "left"
    )
    possibly_unmatched, _ = split_by_bloom_filter(
        events, event_keys.filter(isnull("listed")), MATCH_KEY
    )
    unmatched_events = salted_join(
        possibly_unmatched, catalog_keys, MATCH_KEY, "left_anti"
    )
    return unmatched_events.select(*WAITING_EVENTS.columns)


def backfill_plays(warehouse: Warehouse, incoming_catalog: DataFrame) -> DataFrame:
    """Move pending events that match the incoming catalog to songplays and return the new plays."""
    pending_events = warehouse.read(WAITING_EVENTS)
    valid_catalog = where_not_null(incoming_catalog, *CATALOG_IDS)
    plays_load, unmatched_load = warehouse.stage_all(
        (
            SONGPLAYS,
            StagedStar(pending_events, valid_catalog, deal_hits=True).table(SONGPLAYS),
        ),
        (
            WAITING_EVENTS,
            find_unmatched_events(pending_events, valid_catalog),
            Mode.REPLACE,
        ),
    )
    warehouse.commit(plays_load, unmatched_load)
    return warehouse.read_load(plays_load)


def daily_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count plays and distinct listeners per UTC date."""
    return (
        StagedStar(events, catalog)
        .weighted_plays()
        .groupBy("play_date")
        .agg(
            F.sum("plays").alias("plays"), count_distinct("user_id").alias("listeners")
        )
    )


def refresh_daily_plays(
    warehouse: Warehouse, incoming_events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Stage new events and overwrite the daily summary partitions for the dates of their plays.

    Returns:
        The full summary with each date's ``action``: 'added', 'rewritten' or 'kept'.
    """
    before = warehouse.read(DAILY_PLAYS)
    events_load = stage_new_events(warehouse, incoming_events)
    new_events = warehouse.read_load(events_load)
    days = collect_distinct_days(
        StagedStar(new_events, catalog).weighted_plays(), "play_date"
    )

    existing_events = warehouse.read(STAGING_EVENTS).filter(
        day_range_filter("ts", days)
    )
    daily_counts = daily_plays(existing_events.unionByName(new_events), catalog).filter(
        day_partition_filter("play_date", days)
    )
    warehouse.commit(
        events_load, warehouse.stage(DAILY_PLAYS, daily_counts, Mode.REPLACE_PARTITIONS)
    )
    after = warehouse.read(DAILY_PLAYS)
    return with_merge_action(after, before, DAILY_PLAYS, ("added", "rewritten", "kept"))
