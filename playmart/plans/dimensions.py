"""Deduplicated dimensions, dimension upserts, and user level history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from playmart.functions.calendar import utc_date
from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join
from playmart.operators.timeline import with_next, with_position, with_previous
from playmart.plans.star import select_artist_columns, filter_complete_rows
from playmart.schema import ARTISTS, SONGS, USERS
from playmart.scratch import materialize
from playmart.warehouse import Table, Warehouse

CURRENT_USERS = replace(
    USERS, name="current_users", columns={**USERS.columns, "as_of_ts": "bigint"}
)
CURRENT_SONGS = replace(SONGS, name="current_songs")
CURRENT_ARTISTS = replace(ARTISTS, name="current_artists")

LEVEL_HISTORY = Table(
    "user_level_history",
    {
        "user_id": "bigint",
        "version": "int",
        "level": "string",
        "valid_from_ts": "bigint",
        "valid_to_ts": "bigint",
        "is_current": "boolean",
    },
    required=("user_id", "version", "level", "valid_from_ts", "is_current"),
    sorted_by="user_id",
)

# Deduplication keeps the row that sorts highest on these columns; nulls sort lowest.
USER_PRECEDENCE = ("as_of_ts", "level", "first_name", "last_name", "gender")
SONG_PRECEDENCE = ("year", "duration", "title", "artist_id")


def _deduplicate_by_precedence(
    df: DataFrame, table: Table, precedence: Sequence[str]
) -> DataFrame:
    deduplicated = df.groupBy(table.key).agg(F.max(struct(*precedence)).alias("winner"))
    return deduplicated.select(table.key, "winner.*").select(*table.columns)


def current_users(events: DataFrame) -> DataFrame:
    """Return each user's latest complete profile and level, with the event time in ``as_of_ts``."""
    versions = (
        filter_complete_rows(USERS, events)
        .groupBy(*USERS.columns)
        .agg(F.max("ts").alias("as_of_ts"))
    )
    return _deduplicate_by_precedence(versions, CURRENT_USERS, USER_PRECEDENCE)


def current_songs(catalog: DataFrame) -> DataFrame:
    """Return each song's complete row with the greatest year, then duration, title and artist."""
    return _deduplicate_by_precedence(
        filter_complete_rows(SONGS, catalog), CURRENT_SONGS, SONG_PRECEDENCE
    )


def current_artists(catalog: DataFrame) -> DataFrame:
    """Return each artist's most frequent catalog version, with the number of ``versions``.

    Ties are broken by name, location, latitude and longitude, ascending with nulls last.
    """
    attribute_columns = [name for name in ARTISTS.columns if name != ARTISTS.key]
    sort_key = struct(
        (-col("count")).alias("rarity"),
        *(
            expr
            for name in attribute_columns
            for expr in (isnull(name).alias(f"no_{name}"), col(name))
        ),
    )
    return (
        filter_complete_rows(ARTISTS, select_artist_columns(catalog))
        .groupBy(*ARTISTS.columns)
        .count()
        .groupBy(ARTISTS.key)
        .agg(F.min(sort_key).alias("winner"), count("*").alias("versions"))
        .select(
            ARTISTS.key, *(f"winner.{name}" for name in attribute_columns), "versions"
        )
    )


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert users from incoming events. A late-arriving event never overwrites a newer one.

    Returns:
        The merged table with each row's ``action``. A change to ``as_of_ts`` alone does not count
        as an update.
    """
    existing = warehouse.read(CURRENT_USERS)
    combined = existing.unionByName(current_users(events))
    warehouse.replace(
        CURRENT_USERS,
        _deduplicate_by_precedence(combined, CURRENT_USERS, USER_PRECEDENCE),
    )
    return with_merge_action(warehouse.read(CURRENT_USERS), existing, USERS)


def upsert_songs(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert songs from incoming catalog rows, overwriting all columns of a matching song.

    Returns:
        The merged table with each row's ``action``.
    """
    existing = warehouse.read(CURRENT_SONGS)
    incoming = filter_complete_rows(SONGS, catalog).select(
        *SONGS.columns, lit(True).alias("delivered")
    )
    combined = existing.withColumn("delivered", lit(False)).unionByName(incoming)
    merged = _deduplicate_by_precedence(
        combined, CURRENT_SONGS, ["delivered", *SONG_PRECEDENCE]
    )
    warehouse.replace(CURRENT_SONGS, merged)
    return with_merge_action(warehouse.read(CURRENT_SONGS), existing, SONGS)


def upsert_artists(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Upsert artists from incoming catalog rows without clearing existing location data.

    The name is always updated, the location only if the incoming value is non-empty, and the
    coordinates only if both latitude and longitude are non-null.

    Returns:
        The merged table with each row's ``action``.
    """
    existing = warehouse.read(CURRENT_ARTISTS)
    joined = existing.alias("old").join(
        current_artists(catalog).alias("new"), "artist_id", "full"
    )
    is_new = isnull("old.name")
    has_location = col("new.location") != ""
    has_coordinates = isnotnull("new.latitude") & isnotnull("new.longitude")
    update_conditions = {
        "name": isnotnull("new.name"),
        "location": is_new | has_location,
        "latitude": is_new | has_coordinates,
        "longitude": is_new | has_coordinates,
    }
    merged = joined.select(
        "artist_id",
        *(
            when(condition, col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
            for name, condition in update_conditions.items()
        ),
    )
    warehouse.replace(CURRENT_ARTISTS, merged)
    return with_merge_action(warehouse.read(CURRENT_ARTISTS), existing, ARTISTS)


def with_merge_action(
    after: DataFrame,
    before: DataFrame,
    table: Table,
    action_labels: tuple[str, str, str] = ("inserted", "updated", "unchanged"),
) -> DataFrame:
    """Add ``action``, labeling each row as inserted, updated or unchanged in ``table.columns``."""
    inserted_label, updated_label, unchanged_label = action_labels
    values = struct(*table.columns)
    previous_values = before.select(table.key, values.alias("_before"))
    action = (
        when(isnull("_before"), inserted_label)
        .when(values.eqNullSafe(col("_before")), unchanged_label)
        .otherwise(updated_label)
    )
    return after.join(previous_values, table.key, "left").select(
        *after.columns, action.alias("action")
    )


def level_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of user levels. Timestamp ties resolve to the greatest level.

    Most user-days have a single level and can be reduced to their first event. Only user-days
    with multiple levels have all their events shuffled and sorted.
    """
    user_key = ["user_id"]
    order_by = ["ts"]
    user_day_key = ["user_id", "day"]
    valid_events = where_not_null(events, "user_id", "ts", "level").withColumn(
        "day", utc_date("ts")
    )
    daily_levels = valid_events.groupBy(*user_day_key, "level").agg(
        F.min("ts").alias("ts")
    )
    daily_levels = materialize(daily_levels, "daily-levels")
    multi_level_days = (
        daily_levels.groupBy(*user_day_key).count().filter(col("count") > 1)
    )
    levels_by_ts = (
        spread_join(
            valid_events,
            materialize(multi_level_days, "mixed-days"),
            user_day_key,
            "left_semi",
        )
        .select(*daily_levels.columns)
        .unionByName(daily_levels)
        .groupBy("user_id", "ts")
        .agg(F.max("level").alias("level"))
    )
    changes = materialize(
        with_previous(levels_by_ts, user_key, order_by, ["level"])
        .filter(~col("level").eqNullSafe(col("previous.level")))
        .drop("previous"),
        "level-changes",
    )
    return with_next(
        with_position(changes, user_key, order_by, "version"),
        user_key,
        order_by,
        ["ts"],
    ).select(
        "user_id",
        col("version").cast("int"),
        "level",
        col("ts").alias("valid_from_ts"),
        col("next.ts").alias("valid_to_ts"),
        isnull("next").alias("is_current"),
    )
