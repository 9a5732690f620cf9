"""Diagnostics for unmatched events and fan-out in the exact catalog join, and alternative matchers.

Each distinct (song, artist) pair is matched once, regardless of its play count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from playmart.functions.calendar import utc_date
from playmart.functions.text import normalize_for_matching
from playmart.operators.constraints import where_not_null
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.joins import spread_join
from playmart.operators.timeline import with_closest
from playmart.plans.star import CATALOG_IDS, MATCH_KEY, select_with_match_key
from playmart.schema import PLAY_PAGE


def _count_events_by_match_key(events: DataFrame) -> DataFrame:
    return (
        where_not_null(events, *MATCH_KEY)
        .groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("events"))
    )


def compute_daily_match_rate(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the match rate per UTC date, counting events with zero, one or multiple matches."""
    event_counts = (
        where_not_null(events, *MATCH_KEY)
        .groupBy(*MATCH_KEY, utc_date("ts").alias("event_date"))
        .count()
    )
    catalog_counts = (
        select_with_match_key(catalog)
        .groupBy(*MATCH_KEY)
        .agg(F.count("*").alias("matches"))
    )
    count = col("count")
    matches = coalesce("matches", lit(0))
    return (
        event_counts.join(catalog_counts, MATCH_KEY, "left")
        .groupBy("event_date")
        .agg(
            F.sum(count).alias("events"),
            F.sum(when(matches == 0, count).otherwise(0)).alias("unmatched"),
            F.sum(when(matches == 1, count).otherwise(0)).alias("matched_once"),
            F.sum(when(matches > 1, count).otherwise(0)).alias("matched_many"),
            F.sum(count * matches).alias("pairs"),
        )
        .withColumn("match_rate", (col("events") - col("unmatched")) / col("events"))
    )


def find_missing_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return logged songs missing from the catalog, with demand metrics and a known-artist flag."""
    song_events = where_not_null(events, *MATCH_KEY)
    catalog_keys = select_with_match_key(catalog).distinct()
    missing_songs = (
        spread_join(song_events, catalog_keys, MATCH_KEY, "left_anti")
        .groupBy(*MATCH_KEY)
        .agg(
            F.count("*").alias("events"),
            count_distinct("user_id").alias("listeners"),
            F.max("ts").alias("last_ts"),
        )
    )
    known_artists = catalog.selectExpr(
        "artist_name AS artist", "true AS artist_known"
    ).distinct()
    return spread_join(missing_songs, known_artists, ["artist"], "left").select(
        *missing_songs.columns, isnotnull("artist_known").alias("artist_known")
    )


def match_nearest_duration(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each deduplicated play to the candidate song with the nearest duration.

    Only the nearest duration below or above can be the best match, so each title's play lengths and
    catalog durations are sort-merged instead of joined pairwise. If no difference is finite, fall
    back to the title's lowest catalog IDs.
    """
    play_events = where_not_null(events, *MATCH_KEY, "ts", "user_id").filter(
        col("page") == PLAY_PAGE
    )
    songs = select_with_match_key(catalog, *CATALOG_IDS, "duration AS length")
    songs = where_not_null(songs, *CATALOG_IDS)
    min_ids = F.min(struct(*CATALOG_IDS)).alias("ids")
    infinity = lit(float("inf"))
    is_finite = F.abs("length") < infinity

    lengths = play_events.filter(is_finite).select(*MATCH_KEY, "length").distinct()
    durations = songs.filter(is_finite).groupBy(*MATCH_KEY, "length").agg(min_ids)
    nearest_durations = with_closest(lengths, durations, MATCH_KEY, "length")
    titles = songs.groupBy(*MATCH_KEY).agg(
        min_ids, count_distinct("song_id").alias("candidates")
    )

    def build_candidate(difference: Column, ids_col: str) -> Column:
        candidate = struct(
            least(difference, infinity).alias("difference"), col(ids_col).alias("ids")
        )
        return when(isnotnull(ids_col), candidate)

    neighbors = (
        build_candidate(expr(f"abs({side}.length - length)"), f"{side}.ids")
        for side in ("below", "above")
    )
    event_columns = ["ts", "user_id", "session_id", "level"]
    listens = play_events.distinct().select(*MATCH_KEY, "length", *event_columns)
    listens = spread_join(listens, titles, MATCH_KEY)
    return (
        spread_join(listens, nearest_durations, [*MATCH_KEY, "length"], "left")
        .withColumn("nearest", least(*neighbors, build_candidate(infinity, "ids")))
        .select(*event_columns, "nearest.ids.*", "candidates")
    )


def match_normalized_text(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each logged (song, artist) pair exactly, falling back to normalized text.

    The fallback ignores differences in case, whitespace and Unicode form.
    """
    normalized_keys = {
        f"{name}_form": normalize_for_matching(col(name)) for name in MATCH_KEY
    }
    songs = where_not_null(select_with_match_key(catalog, "song_id"), "song_id")
    exact_lookup = songs.groupBy(*MATCH_KEY).agg(F.min("song_id").alias("exact"))
    normalized_lookup = (
        exact_lookup.withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(F.min("exact").alias("normalized"))
    )

    logged_songs = (
        _count_events_by_match_key(events)
        .join(exact_lookup, MATCH_KEY, "left")
        .withColumns(normalized_keys)
    )
    match_kind = (
        when(isnotnull("exact"), "exact")
        .when(isnotnull("normalized"), "normalized")
        .otherwise("none")
    )
    return spread_join(
        logged_songs, normalized_lookup, list(normalized_keys), "left"
    ).select(
        *MATCH_KEY,
        "events",
        match_kind.alias("match_kind"),
        coalesce("exact", "normalized").alias("song_id"),
    )


def find_misspelled_titles(
    events: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched title to the same artist's closest title within ``max_edits``."""
    song_lookup = (
        select_with_match_key(catalog, "song_id")
        .groupBy(*MATCH_KEY)
        .agg(F.min("song_id").alias("id"))
    )
    unmatched = spread_join(
        _count_events_by_match_key(events), song_lookup, MATCH_KEY, "left_anti"
    )
    titles = where_not_null(song_lookup, "id").select(
        "artist", col("song").alias("title"), "id"
    )
    nearest = F.min(struct("distance", col("id").alias("song_id"), "title")).alias(
        "nearest"
    )
    return (
        edit_distance_join(unmatched, "song", titles, "title", ["artist"], max_edits)
        .groupBy(*MATCH_KEY, "events")
        .agg(nearest)
        .select(
            *MATCH_KEY, "events", "nearest.song_id", "nearest.title", "nearest.distance"
        )
    )
