"""Entry points that run each data quality check on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.builds import store_star
from playmart.plans.star import StagedStar
from playmart.quality import integrity, matching, raw_log
from playmart.quality.profile import profile_columns, measure_distribution_skew
from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.sources.dataset import Dataset
from playmart.sources.delivery import parse_log_lines


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the star schema's 22 required columns before anything is written."""
    return integrity.count_required_column_nulls(StagedStar.of(Dataset(spark, folder)))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate keys in the user, song and artist dimensions."""
    return integrity.repeated_keys(StagedStar.of(Dataset(spark, folder)))


def orphan_plays_check(spark: SparkSession, folder: str) -> DataFrame:
    """List foreign keys with no dimension row, whose plays are dropped from reports."""
    return integrity.orphan_plays(StagedStar.of(Dataset(spark, folder)))


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per user how duplicate and missing dimension keys distort the listener ranking."""
    return integrity.join_fanout(StagedStar.of(Dataset(spark, folder)))


def reconcile_stored_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table and reconcile daily match counts with stored and rejected rows."""
    dataset = Dataset(spark, folder)
    star = StagedStar.of(dataset)
    warehouse = dataset.new_warehouse("reconciled")
    store_star(warehouse, star, [SONGPLAYS])
    return integrity.reconcile_plays(warehouse, star)


def distribution_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the skew of the fact table's join keys as candidate distribution keys."""
    plays = StagedStar.of(Dataset(spark, folder)).table(SONGPLAYS)
    return measure_distribution_skew(plays, SONGPLAYS.required_supplied)


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all 28 staging columns."""
    dataset = Dataset(spark, folder)
    events_profile = profile_columns(STAGING_EVENTS.name, dataset.events())
    return events_profile.unionByName(
        profile_columns(STAGING_SONGS.name, dataset.catalog())
    )


def log_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List the JSON keys and value types in the raw log, flagging unmapped keys."""
    dataset = Dataset(spark, folder)
    return raw_log.detect_key_drift(dataset.log_lines(), dataset.log_mapping())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival delays and duplicate counts for log records."""
    dataset = Dataset(spark, folder)
    return raw_log.count_late_arrivals(
        parse_log_lines(dataset.log_lines(), dataset.log_mapping())
    )


def catalog_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily counts of song events that are dropped or fan out in the catalog join."""
    dataset = Dataset(spark, folder)
    return matching.compute_daily_match_rate(dataset.events(), dataset.catalog())


def missing_catalog_songs(spark: SparkSession, folder: str) -> DataFrame:
    """List played songs that are missing from the catalog, with event and listener counts."""
    dataset = Dataset(spark, folder)
    return matching.find_missing_songs(dataset.events(), dataset.catalog())


def match_one_song_per_listen(spark: SparkSession, folder: str) -> DataFrame:
    """Match each deduplicated play to one song, resolving ambiguous titles by duration."""
    dataset = Dataset(spark, folder)
    return matching.match_nearest_duration(dataset.events(), dataset.catalog())


def match_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Match logged songs to the catalog, ignoring case, whitespace and Unicode form."""
    dataset = Dataset(spark, folder)
    return matching.match_normalized_text(dataset.events(), dataset.catalog())


def match_misspelled_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest catalog songs within an edit distance of two for unmatched titles."""
    dataset = Dataset(spark, folder)
    return matching.find_misspelled_titles(dataset.events(), dataset.catalog())
