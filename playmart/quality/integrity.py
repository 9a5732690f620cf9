"""Integrity checks that find star schema constraint violations and their impact on reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from playmart.functions.calendar import SECOND_MS, epoch_second
from playmart.operators.constraints import (
    find_duplicate_keys,
    count_rows_per_key,
    count_rows_where,
)
from playmart.operators.joins import union_all
from playmart.plans.star import StagedStar, Star, with_version_counts
from playmart.quality.matching import compute_daily_match_rate
from playmart.schema import ARTISTS, REJECTS, SONGPLAYS, SONGS, STAR_TABLES, USERS
from playmart.warehouse import Table, Warehouse

_NAMED_DIMENSIONS = (USERS, SONGS, ARTISTS)


def count_required_column_nulls(star: StagedStar) -> DataFrame:
    """Count the nulls in each required column across each table's candidate rows."""

    def count_nulls(table: Table) -> DataFrame:
        column_stats = (
            struct(
                lit(table.name).alias("table_name"),
                lit(name).alias("column_name"),
                count_rows_where().alias("candidate_rows"),
                count_rows_where(name).alias("null_rows"),
            )
            for name in table.required
        )
        totals = star.null_patterns(table).agg(array(*column_stats).alias("columns"))
        return totals.select(inline("columns"))

    return union_all(map(count_nulls, STAR_TABLES))


def _labelled_key_columns(table: Table) -> list[Column]:
    key_value = col(table.key).cast("string")
    return [lit(table.name).alias("table_name"), key_value.alias("key_value")]


def repeated_keys(
    star: Star, tables: tuple[Table, ...] = _NAMED_DIMENSIONS
) -> DataFrame:
    """Return each table's duplicate keys with their row counts."""
    return union_all(
        find_duplicate_keys(star.table(table), table.key).select(
            *_labelled_key_columns(table), "row_count"
        )
        for table in tables
    )


def orphan_plays(star: Star) -> DataFrame:
    """Return user, song and artist foreign keys missing from their dimension, with play counts.

    Each play is exploded into its three foreign keys, so the plays are computed only once.
    """
    foreign_keys = array(
        *(struct(*_labelled_key_columns(table)) for table in _NAMED_DIMENSIONS)
    )
    plays_per_key = (
        star.weighted_plays()
        .select(inline(foreign_keys), "plays")
        .groupBy("table_name", "key_value")
        .agg(F.sum("plays").alias("plays"))
    )
    dimension_keys = union_all(
        star.table(table).select(*_labelled_key_columns(table))
        for table in _NAMED_DIMENSIONS
    )
    return plays_per_key.join(
        dimension_keys.distinct(), ["table_name", "key_value"], "left_anti"
    )


def join_fanout(star: Star) -> DataFrame:
    """Measure the per-user fan-out from joining plays to users, songs and artists."""
    plays, fanout = col("plays"), col("versions")
    user_totals = (
        star.weighted_plays(lambda rows: with_version_counts(star, rows))
        .groupBy("user_id")
        .agg(
            F.sum(plays).alias("plays"),
            F.sum(plays * fanout).alias("joined"),
            F.sum(when(fanout == 0, plays).otherwise(0)).alias("lost"),
            F.sum(when(fanout > 1, plays).otherwise(0)).alias("multiplied"),
        )
    )
    user_rows = coalesce("user_rows", lit(0))
    user_version_counts = count_rows_per_key(
        star.dimension(USERS), "user_id", "user_rows"
    )
    return user_totals.join(user_version_counts, "user_id", "left").select(
        "user_id",
        "plays",
        (col("joined") * user_rows).alias("joined_rows"),
        when(user_rows == 0, plays).otherwise(col("lost")).alias("lost_plays"),
        when(user_rows == 0, 0)
        .when(user_rows == 1, col("multiplied"))
        .otherwise(plays - col("lost"))
        .alias("multiplied_plays"),
    )


def reconcile_plays(warehouse: Warehouse, source: StagedStar) -> DataFrame:
    """Reconcile daily match counts in staging against stored and rejected plays.

    ``unaccounted`` is positive when a load dropped plays and negative when it wrote duplicates.
    """
    truncated_events = source.events.withColumn("ts", epoch_second("ts") * SECOND_MS)
    expected = compute_daily_match_rate(truncated_events, source.catalog).selectExpr(
        "event_date",
        "events AS song_events",
        "unmatched AS unmatched_events",
        "pairs AS matches",
    )
    stored = warehouse.read(SONGPLAYS).selectExpr(
        "date(start_time) AS event_date", "1 AS stored_plays"
    )
    reject_start_time = from_json("record", "start_time timestamp_ntz")["start_time"]
    rejected = (
        warehouse.read(REJECTS)
        .filter(col("table_name") == SONGPLAYS.name)
        .select(
            reject_start_time.cast("date").alias("event_date"),
            lit(1).alias("rejected_plays"),
        )
    )
    combined_counts = (
        expected.unionByName(stored, True).unionByName(rejected, True).fillna(0)
    )
    return (
        combined_counts.groupBy("event_date")
        .agg(*(F.sum(name).alias(name) for name in combined_counts.columns[1:]))
        .withColumn("unaccounted", expr("matches - stored_plays - rejected_plays"))
    )
