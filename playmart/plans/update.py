"""Daily incremental load: apply a delivery to all seven tables in one commit.

The resulting star schema has the same rows as a full rebuild from staging, but existing rows and
their IDs are preserved. The load is idempotent: reapplying a delivery adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from playmart.operators.joins import split_by_bloom_filter, union_all
from playmart.operators.repeats import exclude_existing_rows
from playmart.plans.builds import build_rejects, build_time_rejects
from playmart.plans.increments import find_missing_time_rows, stage_new_events
from playmart.plans.loads import validate_and_quarantine
from playmart.plans.star import (
    MATCH_KEY,
    StagedStar,
    select_with_match_key,
    filter_complete_rows,
    build_songplay_candidates,
)
from playmart.schema import (
    ALL_TABLES,
    ARTISTS,
    REJECTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
)
from playmart.session import cached, run_concurrently
from playmart.sources.delivery import Delivery, parse_log_lines, parse_song_files
from playmart.warehouse import Load, Warehouse

_VERSIONED_DIMENSIONS = (USERS, SONGS, ARTISTS)


def apply_delivery(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Append a delivery's new records and report each table's ``added_rows`` and ``row_count``.

    Invalid records are quarantined, records already in staging are skipped, and rows with a null
    in a required column go to the rejects table.
    """

    def stage_events() -> Load:
        records = parse_log_lines(delivery.log_lines, delivery.log_mapping)
        return stage_new_events(
            warehouse, validate_and_quarantine(warehouse, STAGING_EVENTS, records)
        )

    def stage_songs() -> Load:
        songs = validate_and_quarantine(
            warehouse, STAGING_SONGS, parse_song_files(delivery.song_files)
        )
        return warehouse.stage(
            STAGING_SONGS, exclude_existing_rows(songs, warehouse.read(STAGING_SONGS))
        )

    staging_loads = run_concurrently(warehouse.spark, stage_events, stage_songs)
    loads = [*staging_loads, *stage_star_additions(warehouse, *staging_loads)]
    warehouse.commit(*loads)

    added_counts = (
        warehouse.read_load(load).select(lit(load.table), count("*"))
        for load in loads
        if load.table != REJECTS.name
    )
    report = union_all(
        counts.toDF("table_name", "added_rows") for counts in added_counts
    )
    return report.join(warehouse.row_counts(ALL_TABLES), "table_name")


def stage_star_additions(
    warehouse: Warehouse, events_load: Load, songs_load: Load
) -> list[Load]:
    """Stage the new star schema rows and rejects derived from two uncommitted staging loads.

    New events are joined to the full catalog. Existing events are scanned once, and only if there
    are new songs. A Bloom filter drops those that cannot match a new song before the shuffle.
    """
    existing = StagedStar(*map(warehouse.read, STAGING_TABLES))
    incoming = StagedStar(
        warehouse.read_load(events_load), warehouse.read_load(songs_load)
    )
    matches = build_songplay_candidates(
        incoming.events, existing.catalog.unionByName(incoming.catalog)
    )
    if not incoming.catalog.isEmpty():
        candidate_events, _ = split_by_bloom_filter(
            existing.events, select_with_match_key(incoming.catalog), MATCH_KEY
        )
        matches = matches.unionByName(
            build_songplay_candidates(candidate_events, incoming.catalog)
        )

    is_versioned_dim = col("table_name").isin(
        [table.name for table in _VERSIONED_DIMENSIONS]
    )
    dim_rejects = union_all(
        build_rejects(table, incoming.candidates(table))
        for table in _VERSIONED_DIMENSIONS
    )
    dim_rejects = exclude_existing_rows(
        dim_rejects, warehouse.read(REJECTS).filter(is_versioned_dim)
    )
    with cached(matches):
        rejects = [
            build_rejects(SONGPLAYS, matches),
            dim_rejects,
            build_time_rejects(incoming.events),
        ]
        return warehouse.stage_all(
            (SONGPLAYS, filter_complete_rows(SONGPLAYS, matches)),
            *(
                (t, exclude_existing_rows(incoming.table(t), warehouse.read(t)))
                for t in _VERSIONED_DIMENSIONS
            ),
            (TIME, find_missing_time_rows(warehouse, incoming.events)),
            (REJECTS, union_all(rejects)),
        )
