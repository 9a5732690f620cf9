"""Build the star schema from the staging tables.

Events join to the catalog on exact title and artist name. The inputs are not cleaned: duplicates
on either side fan out the plays, and a dimension has one row per *version* of a user, song or
artist, so its key may not be unique. :mod:`playmart.quality` measures both effects, and
:mod:`playmart.plans.dimensions` provides dimensions deduplicated by key.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit

from playmart.functions import calendar
from playmart.operators.constraints import count_rows_per_key, where_not_null
from playmart.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    salted_join,
    replicated,
    spread_join,
)
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from playmart.sources.dataset import Dataset
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.store import INPUT_BYTES_PER_BUCKET, parse_bucket_id

MATCH_KEY = ["song", "artist"]
CATALOG_IDS = ["song_id", "artist_id"]

Enrich = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def select_with_match_key(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select catalog ``columns`` and the join key, aliased to match the log; drop null keys."""
    keyed_catalog = catalog.selectExpr(
        "title AS song", "artist_name AS artist", *columns
    )
    return where_not_null(keyed_catalog, *MATCH_KEY)


def match_catalog(
    events: DataFrame,
    catalog: DataFrame,
    *catalog_columns: str,
    deal_hits: bool = False,
) -> DataFrame:
    """Inner join events to the catalog, adding ``start_time`` and the song and artist IDs.

    ``deal_hits`` salts hot keys to spread them across tasks, at the cost of a second event scan.
    """
    songs = select_with_match_key(catalog, *CATALOG_IDS, *catalog_columns)
    matched = (
        salted_join(events, songs, MATCH_KEY)
        if deal_hits
        else events.join(songs, MATCH_KEY)
    )
    return matched.withColumn("start_time", calendar.epoch_ms_to_timestamp("ts"))


def filter_complete_rows(table: Table, candidates: DataFrame) -> DataFrame:
    """Return the candidate rows with no nulls in the required columns of ``table``."""
    return where_not_null(candidates, *table.required_supplied)


def build_songplay_candidates(
    events: DataFrame, catalog: DataFrame, deal_hits: bool = False
) -> DataFrame:
    """Return one row per event-catalog match, before ``songplay_id`` is assigned."""
    return match_catalog(events, catalog, deal_hits=deal_hits).select(
        *SONGPLAYS.supplied
    )


def build_user_candidates(events: DataFrame) -> DataFrame:
    """Return the distinct versions of each user in the log."""
    return where_not_null(events, "user_id").select(*USERS.columns).distinct()


def build_song_candidates(catalog: DataFrame) -> DataFrame:
    """Return the distinct versions of each song in the catalog."""
    return where_not_null(catalog, "song_id").select(*SONGS.columns).distinct()


def select_artist_columns(catalog: DataFrame) -> DataFrame:
    """Select the catalog's artist columns, renamed to match the artist dimension."""
    return catalog.select(
        "artist_id",
        "artist_name",
        "artist_location",
        "artist_latitude",
        "artist_longitude",
    ).toDF(*ARTISTS.columns)


def build_artist_candidates(catalog: DataFrame) -> DataFrame:
    """Return the distinct versions of each artist in the catalog."""
    return where_not_null(select_artist_columns(catalog), "artist_id").distinct()


def build_time_candidates(events: DataFrame) -> DataFrame:
    """Return one row per distinct event second; null ``ts`` values yield one all-null row."""
    return (
        events.select(calendar.epoch_second("ts").alias("second"))
        .distinct()
        .select(calendar.second_to_timestamp("second").alias("start_time"))
        .withColumns(calendar.calendar_fields("start_time"))
    )


class Star(ABC):
    """Reporting interface to the five star schema tables, whether stored or computed on demand.

    Count-based reports use *weighted* plays: the ``plays`` column is the number of identical
    plays a row represents, and ``play_date`` is their UTC date.
    """

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return the rows of a star schema table."""

    def dimension(self, table: Table) -> DataFrame:
        """Return a dimension prepared for joining to the fact table."""
        return self.table(table)

    @abstractmethod
    def weighted_plays(self, enrich: Enrich = _identity) -> DataFrame:
        """Return all plays with their weights.

        ``enrich`` joins report-specific columns to rows with ``song_id`` and ``artist_id``. It
        is applied to the smallest table that has both keys.
        """

    @abstractmethod
    def timed_plays(self, time_filter: Column, enrich: Enrich = _identity) -> DataFrame:
        """Return weighted plays with the time dimension columns, filtered by ``time_filter``."""

    def play_counts(self, *columns: str) -> DataFrame:
        """Return weighted plays projected to the catalog IDs and low-cardinality ``columns``."""
        return self.weighted_plays().select(*CATALOG_IDS, *columns, "plays")


@dataclass(frozen=True)
class StagedStar(Star):
    """Star schema computed on demand from the staging tables. Its plays have no ``songplay_id``.

    ``deal_hits`` enables the salted join in :func:`match_catalog` when building the fact table.
    """

    events: DataFrame
    catalog: DataFrame
    deal_hits: bool = False

    @classmethod
    def of(cls, data: Dataset) -> StagedStar:
        """Create a star schema from a dataset's staging tables."""
        return cls(data.events(), data.catalog())

    def candidates(self, table: Table) -> DataFrame:
        """Return the candidate rows for ``table``, before NOT NULL validation."""
        builders = {
            SONGPLAYS: lambda: build_songplay_candidates(
                self.events, self.catalog, self.deal_hits
            ),
            USERS: lambda: build_user_candidates(self.events),
            SONGS: lambda: build_song_candidates(self.catalog),
            ARTISTS: lambda: build_artist_candidates(self.catalog),
            TIME: lambda: build_time_candidates(self.events),
        }
        return builders[table]()

    def null_patterns(self, table: Table) -> DataFrame:
        """Return null flags for the candidates' required columns, weighted by ``row_count``.

        For plays, both sides of the join are pre-aggregated to avoid producing a row per play.
        """
        if table is not SONGPLAYS:
            null_flags = (isnull(name).alias(name) for name in table.required)
            return self.candidates(table).select(*null_flags, lit(1).alias("row_count"))

        def count_null_patterns(rows: DataFrame, *columns: str) -> DataFrame:
            return rows.groupBy(
                *MATCH_KEY, *(isnull(c).alias(c) for c in columns)
            ).count()

        timestamped_events = self.events.withColumn(
            "start_time", calendar.epoch_ms_to_timestamp("ts")
        )
        event_counts = count_null_patterns(timestamped_events, "start_time", "user_id")
        song_counts = count_null_patterns(
            select_with_match_key(self.catalog, *CATALOG_IDS), *CATALOG_IDS
        )
        return event_counts.join(song_counts, MATCH_KEY).select(
            lit(False).alias(table.key),
            *table.required_supplied,
            (event_counts["count"] * song_counts["count"]).alias("row_count"),
        )

    def table(self, table: Table) -> DataFrame:
        return filter_complete_rows(table, self.candidates(table))

    def weighted_plays(self, enrich: Enrich = _identity) -> DataFrame:
        matched = self._playable_events().join(
            enrich(self._catalog_entries()), MATCH_KEY
        )
        return matched.drop(*MATCH_KEY).withColumns(
            {
                "start_time": calendar.epoch_ms_to_timestamp("ts"),
                "play_date": calendar.utc_date("ts"),
            }
        )

    def timed_plays(self, time_filter: Column, enrich: Enrich = _identity) -> DataFrame:
        plays = self.weighted_plays(enrich)
        return plays.withColumns(calendar.calendar_fields("start_time")).filter(
            time_filter
        )

    def play_counts(self, *columns: str) -> DataFrame:
        """Return play counts, pre-aggregating events so that hot keys do not skew the join."""
        event_counts = (
            self._playable_events()
            .withColumn("play_date", calendar.utc_date("ts"))
            .groupBy(*MATCH_KEY, *columns)
            .count()
        )
        return event_counts.join(self._catalog_entries(), MATCH_KEY).select(
            *CATALOG_IDS, *columns, (col("count") * col("plays")).alias("plays")
        )

    def _playable_events(self) -> DataFrame:
        event_columns = [
            name for name in SONGPLAYS.columns if name in self.events.columns
        ]
        return where_not_null(self.events, *MATCH_KEY, "ts", "user_id").select(
            *MATCH_KEY, "ts", *event_columns
        )

    def _catalog_entries(self) -> DataFrame:
        entries = where_not_null(
            select_with_match_key(self.catalog, *CATALOG_IDS), *CATALOG_IDS
        )
        return entries.groupBy(*entries.columns).agg(count("*").alias("plays"))


@dataclass(frozen=True)
class StoredStar(Star):
    """Star schema backed by warehouse tables.

    A replicated dimension is broadcast if its size is at most ``replica_limit_bytes``. It is read
    and sized only once, so create a new ``StoredStar`` after each load.
    """

    warehouse: Warehouse
    replica_limit_bytes: int = BROADCAST_LIMIT_BYTES
    bucket_limit_bytes: int = 2 * INPUT_BYTES_PER_BUCKET
    _replicas: dict[Table, DataFrame] = field(
        default_factory=dict, init=False, repr=False
    )

    def table(self, table: Table) -> DataFrame:
        return self.warehouse.read(table)

    def dimension(self, table: Table) -> DataFrame:
        if not table.replicated:
            return self.table(table)
        if table not in self._replicas:
            self._replicas[table] = replicated(
                self.table(table), self.replica_limit_bytes
            )
        return self._replicas[table]

    def weighted_plays(self, enrich: Enrich = _identity) -> DataFrame:
        plays = self.table(SONGPLAYS).withColumns(
            {
                "plays": lit(1).cast("bigint"),
                "play_date": col("start_time").cast("date"),
            }
        )
        return enrich(plays)

    def timed_plays(self, time_filter: Column, enrich: Enrich = _identity) -> DataFrame:
        """Join plays to the time dimension before enrichment, while their bucketing still matches.

        A bucketed join runs one task per bucket. If skew or data growth pushes any bucket over
        ``bucket_limit_bytes``, fall back to a shuffle join so that Spark can split the work.
        """
        plays = self.weighted_plays()
        time_dim = self.table(TIME).filter(time_filter)
        bucket_sizes = Counter()
        for path, size in self.warehouse.files(SONGPLAYS).items():
            bucket_sizes[parse_bucket_id(path)] += size
        if max(bucket_sizes.values(), default=0) > self.bucket_limit_bytes:
            return enrich(spread_join(plays, time_dim, ["start_time"]))
        return enrich(plays.join(time_dim, "start_time"))


def with_version_counts(star: Star, rows: DataFrame) -> DataFrame:
    """Add ``versions``, each row's fan-out factor when joined to songs and artists."""
    for table in (SONGS, ARTISTS):
        key_counts = count_rows_per_key(star.dimension(table), table.key, table.name)
        rows = spread_join(rows, key_counts, [table.key], "left")
    fanout = expr(f"coalesce({SONGS.name} * {ARTISTS.name}, 0)")
    return rows.withColumn("versions", fanout).drop(SONGS.name, ARTISTS.name)
