"""Exports for analysts: a denormalized plays table and all events for a sample of users."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, month, pmod, xxhash64, year

from playmart import storage
from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join
from playmart.plans.dimensions import current_artists, current_users
from playmart.plans.star import filter_complete_rows, match_catalog
from playmart.schema import SONGPLAYS, STAGING_EVENTS
from playmart.warehouse import Table

logger = logging.getLogger(__name__)

WIDE_PLAYS = Table(
    "wide_plays",
    {
        "start_time": "timestamp_ntz",
        "year": "int",
        "month": "int",
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "level": "string",
        "song_id": "string",
        "title": "string",
        "release_year": "int",
        "artist_id": "string",
        "artist_name": "string",
        "artist_location": "string",
    },
    partitioned_by=("year", "month"),
)

SAMPLED_EVENTS = Table(
    "sampled_events", STAGING_EVENTS.columns, keeps_arrival_order=True
)

_EXPORT_MARKER = "_EXPORT"
_SAMPLE_HASH_BUCKETS = 2**32


def build_wide_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Denormalize plays with current user and artist attributes, keeping exactly one row per play.

    Artists are joined to the catalog before events are matched, saving one shuffle of the plays.
    """
    artists = current_artists(catalog).selectExpr(
        "artist_id", "name", "location AS home"
    )
    enriched_catalog = spread_join(
        where_not_null(catalog, "artist_id"), artists, ["artist_id"], "left"
    )
    events_without_names = events.drop("first_name", "last_name")
    plays = filter_complete_rows(
        SONGPLAYS,
        match_catalog(events_without_names, enriched_catalog, "year", "name", "home"),
    )
    users = current_users(events).select("user_id", "first_name", "last_name")
    column_renames = {
        "song": "title",
        "year": "release_year",
        "name": "artist_name",
        "home": "artist_location",
    }
    return (
        spread_join(plays, users, ["user_id"], "left")
        .withColumnsRenamed(column_renames)
        .withColumns({"year": year("start_time"), "month": month("start_time")})
        .select(*WIDE_PLAYS.columns)
    )


def overwrite_export(
    df: DataFrame, destination: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the export at ``destination`` with ``df`` and return the rows read back from it.

    The data is written to a temporary sibling directory first, so a failed write leaves the
    previous export intact. The previous export is then renamed and its new path logged, because
    the library never deletes a caller-supplied path.

    Raises:
        FileExistsError: ``destination`` contains something other than a previous export.
    """
    spark = df.sparkSession
    destination = storage.qualify_path(spark, destination)
    is_export = storage.exists(spark, f"{destination}/{_EXPORT_MARKER}")
    if not is_export and storage.glob_paths(spark, f"{destination}/*"):
        raise FileExistsError(f"{destination} is neither empty nor an earlier export")

    export_id = uuid.uuid4().hex
    temp_path = f"{destination}.draft-{export_id}"
    backup_path = f"{destination}.replaced-{export_id}"
    df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    ).parquet(temp_path)
    storage.create_file_atomically(spark, f"{temp_path}/{_EXPORT_MARKER}", "")
    if storage.exists(spark, destination):
        storage.rename(spark, destination, backup_path)
        logger.warning(
            "the earlier export is kept in %s, and may be cleared", backup_path
        )
    storage.rename(spark, temp_path, destination)
    return spark.read.schema(df.schema).parquet(destination).select(*df.columns)


def export_wide_plays(
    events: DataFrame, catalog: DataFrame, destination: str
) -> DataFrame:
    """Overwrite ``destination`` with wide plays partitioned by year and month, and return them."""
    return overwrite_export(
        build_wide_plays(events, catalog), destination, WIDE_PLAYS.partitioned_by
    )


def sample_users(events: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all events for a deterministic user sample, based on a hash of ID and ``seed``."""
    hash_bucket = pmod(xxhash64(lit(seed), "user_id"), lit(_SAMPLE_HASH_BUCKETS))
    return where_not_null(events, "user_id").filter(
        hash_bucket < fraction * _SAMPLE_HASH_BUCKETS
    )
