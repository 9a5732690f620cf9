"""Standard analytical queries on a star schema, either stored or computed from staging.

A dimension may hold several versions of one id. These reports join all versions, as plain SQL on
the star schema would, so the plays of such an id fan out.
"""

from __future__ import annotations

from calendar import THURSDAY, monthcalendar
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from playmart.functions.calendar import epoch_day
from playmart.operators.days import day_range_filter
from playmart.operators.joins import spread_join, union_all
from playmart.operators.ranking import top_per_group, with_sequential_id
from playmart.plans.star import (
    CATALOG_IDS,
    StagedStar,
    Star,
    filter_complete_rows,
    match_catalog,
    with_version_counts,
)
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.scratch import materialize
from playmart.session import run_concurrently


def preview_songplays(star: Star, n: int = 10) -> DataFrame:
    """Return the first ``n`` plays, sorted by their column values for a deterministic result."""
    preview = star.table(SONGPLAYS).orderBy(*SONGPLAYS.supplied).limit(n)
    if SONGPLAYS.key not in preview.columns:
        preview = preview.withColumn(SONGPLAYS.key, monotonically_increasing_id())
    return preview.select(*SONGPLAYS.columns)


def plays_by_level(star: Star) -> DataFrame:
    """Count plays per subscription level, treating null as a separate level."""
    return star.play_counts("level").groupBy("level").agg(F.sum("plays").alias("plays"))


def top_listeners(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` listeners by play count. Users with the same name are grouped together."""
    by_user = (
        star.weighted_plays(
            lambda df: with_version_counts(star, df).filter(col("versions") > 0)
        )
        .groupBy("user_id")
        .agg(F.sum(col("plays") * col("versions")).alias("songs_listened"))
    )
    return (
        spread_join(star.dimension(USERS), by_user, ["user_id"])
        .groupBy("first_name", "last_name")
        .agg(F.sum("songs_listened").alias("songs_listened"))
        .orderBy(desc("songs_listened"), "first_name", "last_name")
        .limit(k)
    )


def _get_song_titles(star: Star) -> DataFrame:
    return star.dimension(SONGS).select("song_id", col("title").alias("song_title"))


def _get_artist_names(star: Star) -> DataFrame:
    return star.dimension(ARTISTS).select("artist_id", col("name").alias("artist_name"))


def top_songs(star: Star, k: int = 10) -> DataFrame:
    """Return the ``k`` most played (song title, artist name) pairs.

    A play counts toward every combination of its song's titles and its artist's names, and an id
    may have many such labels. To limit fan-out, the first pass uses only the ``k`` most frequent
    labels per id. If any were excluded, its ``k``-th total is a lower bound for the true top ``k``,
    and a second pass joins only the labels that could reach that bound.
    """
    play_counts = (
        star.play_counts().groupBy(*CATALOG_IDS).agg(F.sum("plays").alias("plays"))
    )
    versions = (_get_song_titles(star), _get_artist_names(star))
    play_counts, (titles, max_titles), (names, max_names) = run_concurrently(
        play_counts.sparkSession,
        partial(materialize, play_counts, "song-plays"),
        *(partial(_count_labels_per_id, labels) for labels in versions),
    )

    top_labels = (
        _get_most_frequent_labels(labels, labels.columns[:1], k)
        for labels in (titles, names)
    )
    top_pairs = _get_most_played(play_counts, *top_labels, k)
    if max(max_titles, max_names) <= k:
        return top_pairs
    totals = [row.plays for row in top_pairs.collect()]
    threshold = min(totals, default=0) if len(totals) == k else 0
    sides = ((titles, names), (names, titles))
    candidates = (
        _prune_top_k_candidates(play_counts, labels, other, threshold, k)
        for labels, other in sides
    )
    return _get_most_played(play_counts, *candidates, k)


def _count_labels_per_id(versions: DataFrame) -> tuple[DataFrame, int]:
    """Return the row count per (id, label) and the maximum number of distinct labels for any id."""
    label_counts = materialize(versions.groupBy(versions.columns).count(), "texts")
    max_labels = (
        label_counts.groupBy(label_counts.columns[0])
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    return label_counts, max_labels or 0


def _get_most_frequent_labels(
    labels: DataFrame, group_keys: list[str], k: int
) -> DataFrame:
    key, label_col = labels.columns[:2]
    return top_per_group(labels, group_keys, [desc("count"), label_col], k).select(
        key, label_col, "count"
    )


def _get_most_played(
    play_counts: DataFrame, titles: DataFrame, names: DataFrame, k: int
) -> DataFrame:
    plays = F.sum(col("plays") * col("count")).alias("plays")
    by_title = (
        spread_join(play_counts, titles, ["song_id"])
        .groupBy("song_title", "artist_id")
        .agg(plays)
    )
    by_title_and_name = spread_join(by_title, names, ["artist_id"]).groupBy(
        "song_title", "artist_name"
    )
    return (
        by_title_and_name.agg(plays)
        .orderBy(desc("plays"), "song_title", "artist_name")
        .limit(k)
    )


def _prune_top_k_candidates(
    play_counts: DataFrame,
    labels: DataFrame,
    other_labels: DataFrame,
    threshold: int,
    k: int,
) -> DataFrame:
    """Keep the ``labels`` whose upper bound on plays is at least ``threshold``.

    The bound pairs every play with its most frequent label in ``other_labels``. Labels unique to
    one id rank in the same order whatever they are paired with, so only their top ``k`` are needed.
    """
    (key, label_col, _), other_key = labels.columns, other_labels.columns[0]
    max_counts = other_labels.groupBy(other_key).agg(F.max("count").alias("most"))
    by_id = spread_join(play_counts, max_counts, [other_key]).groupBy(key)
    eligible_labels = (
        spread_join(labels, by_id.agg(expr("sum(plays * most) AS reach")), [key])
        .groupBy(label_col)
        .agg(expr("try_sum(reach * count) AS reach"), count("*").alias("ids"))
        .filter(coalesce(col("reach") >= threshold, lit(True)))
    )
    shared_label = when(col("ids") > 1, col(label_col)).alias("shared_text")
    candidates = spread_join(labels, eligible_labels, [label_col]).select(
        key, label_col, "count", shared_label
    )
    return _get_most_frequent_labels(candidates, [key, "shared_text"], k)


def plays_on_day(star: Star, day: int = 5, n: int = 10) -> DataFrame:
    """Return the first ``n`` plays on a given day of any month, with listener, song and artist names.

    Only the first ``n`` versions of an id and the first ``n`` duplicates of a play can appear in
    the result. Dropping the rest limits join fan-out for ids with many versions.
    """

    def with_label(df: DataFrame, versions: DataFrame) -> DataFrame:
        key, label_col = versions.columns
        return spread_join(
            df, top_per_group(versions, [key], [label_col], n).drop("place"), [key]
        )

    def with_song_and_artist(df: DataFrame) -> DataFrame:
        return with_label(
            with_label(df, _get_song_titles(star)), _get_artist_names(star)
        )

    users = star.dimension(USERS).selectExpr(
        "user_id", "concat(first_name, last_name) AS `user`"
    )
    enriched_plays = (
        with_label(star.timed_plays(col("day") == day, with_song_and_artist), users)
        .withColumn("copy", explode(sequence(lit(1), least("plays", lit(n)))))
        .select("user", "song_title", "artist_name", "day", "month", "year")
        .withColumnsRenamed({"song_title": "song", "artist_name": "artist"})
    )
    return enriched_plays.orderBy(*enriched_plays.columns).limit(n)


def get_plays_on_weekday(
    star: StagedStar, year: int = 2018, month: int = 11, weekday: int = THURSDAY
) -> DataFrame:
    """Return a month's plays on a given weekday (Monday is 0), with names from the source events."""
    weeks = monthcalendar(year, month)
    days = (
        epoch_day(date(year, month, week[weekday])) for week in weeks if week[weekday]
    )
    on_weekday = day_range_filter("ts", days)
    return filter_complete_rows(
        SONGPLAYS, match_catalog(star.events.filter(on_weekday), star.catalog)
    ).select(
        "start_time",
        "user_id",
        concat("first_name", "last_name").alias("user"),
        "song",
        "artist",
    )


def plays_by_weekday_and_hour(star: Star) -> DataFrame:
    """Count plays and distinct listeners for each hour of the week."""
    return (
        star.timed_plays(lit(True))
        .groupBy("weekday", "hour")
        .agg(
            F.sum("plays").alias("plays"), count_distinct("user_id").alias("listeners")
        )
    )


def count_songs_by_year(songs: DataFrame) -> DataFrame:
    """Summarize the song dimension by release year. Year 0 means unknown."""
    return songs.groupBy("year").agg(
        count("*").alias("song_rows"),
        count_distinct("song_id").alias("songs"),
        count_distinct("artist_id").alias("artists"),
        avg("duration").alias("mean_duration"),
    )


@dataclass(frozen=True)
class AcceptanceReport:
    """Metrics and sample rows that analysts use to validate a newly loaded warehouse."""

    figures: DataFrame
    """Table row counts, plays by level, top listeners and top songs, as sections of numbered rows."""
    first_plays: DataFrame
    plays_on_fifth: DataFrame


def build_acceptance_report(star: Star) -> AcceptanceReport:
    """Build the summary metrics and the two samples of plays used to validate a load."""
    null_detail = lit(None).cast("string").alias("detail")
    row_counts = (
        star.table(table).select(
            lit("counts").alias("section"),
            lit(position).alias("place"),
            lit(table.name).alias("label"),
            null_detail,
            count("*").alias("n"),
        )
        for position, table in enumerate(
            (SONGPLAYS, ARTISTS, SONGS, USERS, TIME), start=1
        )
    )
    levels = plays_by_level(star).select("level", null_detail, "plays")
    by_count_desc = [desc("n"), "label", "detail"]
    sections = run_concurrently(
        levels.sparkSession,
        partial(_build_section, "levels", levels, ["label"]),
        partial(_build_section, "listeners", top_listeners(star), by_count_desc),
        partial(_build_section, "songs", top_songs(star), by_count_desc),
    )
    metrics = union_all([*row_counts, *sections])
    return AcceptanceReport(metrics, preview_songplays(star), plays_on_day(star))


def _build_section(
    name: str, summary: DataFrame, order: list[Column | str]
) -> DataFrame:
    ranked = with_sequential_id(
        summary.toDF("label", "detail", "n"), "place", order, seed=1
    )
    return ranked.withColumns({"section": lit(name), "place": col("place").cast("int")})
