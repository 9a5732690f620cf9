"""Entry points that run each report against a dataset folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.etl import run_etl
from playmart.plans.exports import overwrite_export
from playmart.plans.star import StagedStar, StoredStar
from playmart.reports import audience, charts, estimates, listeners, plays, sessions
from playmart.schema import SONGPLAYS, SONGS, TIME
from playmart.scratch import new_output_path
from playmart.session import run_concurrently
from playmart.sources.dataset import Dataset

logger = logging.getLogger(__name__)


def _load_staged_star(spark: SparkSession, folder: str) -> StagedStar:
    return StagedStar.of(Dataset(spark, folder))


def preview_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview of ten fact rows with all columns."""
    return plays.preview_songplays(_load_staged_star(spark, folder))


def plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays per subscription level."""
    return plays.plays_by_level(_load_staged_star(spark, folder))


def top_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten listener names by play count."""
    return plays.top_listeners(_load_staged_star(spark, folder))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most played songs, grouped by title and artist name."""
    return plays.top_songs(_load_staged_star(spark, folder))


def plays_on_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten plays from the fifth day of any month, with listener, song and artist names."""
    return plays.plays_on_day(_load_staged_star(spark, folder))


def plays_on_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return all plays on Thursdays in November 2018, with listener, song and artist names."""
    return plays.get_plays_on_weekday(_load_staged_star(spark, folder))


def warehouse_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw delivery and return acceptance metrics for the stored star schema.

    The report's two samples of plays are written to the warehouse's ``acceptance`` folder.
    """
    warehouse = Dataset(spark, folder).new_warehouse("acceptance")
    run_etl(warehouse, Dataset(spark, folder).delivery())
    report = plays.build_acceptance_report(StoredStar(warehouse))
    samples_path = f"{warehouse.location}/acceptance"
    run_concurrently(
        spark,
        lambda: report.first_plays.write.parquet(f"{samples_path}/first_plays"),
        lambda: report.plays_on_fifth.write.parquet(f"{samples_path}/plays_on_fifth"),
    )
    logger.info(
        "the star is in database %s, and the listings in %s",
        warehouse.database,
        samples_path,
    )
    return report.figures


def colocate_plays_with_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write songplays and time with matching bucketing, then report plays by weekday and hour."""
    star = _load_staged_star(spark, folder)
    warehouse = Dataset(spark, folder).new_warehouse("colocated")
    warehouse.append_all((SONGPLAYS, star.table(SONGPLAYS)), (TIME, star.table(TIME)))
    return plays.plays_by_weekday_and_hour(StoredStar(warehouse))


def sorted_songs_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write songs sorted by release year, then summarize each year from the stored table."""
    warehouse = Dataset(spark, folder).new_warehouse("sorted-songs")
    warehouse.replace(SONGS, _load_staged_star(spark, folder).table(SONGS))
    return plays.count_songs_by_year(warehouse.read(SONGS))


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's ten most played songs, with their rank in the previous week."""
    return charts.weekly_song_chart(_load_staged_star(spark, folder))


def top_artists_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most played artists in each listener location."""
    return charts.top_artists_by_location(_load_staged_star(spark, folder))


def plays_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners for every combination of month, weekday and level, with subtotals."""
    return charts.plays_cube(_load_staged_star(spark, folder))


def artist_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's monthly plays, listeners and share of total listening."""
    return charts.artist_monthly_statement(_load_staged_star(spark, folder))


def subscribers_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Count paid and free subscribers per month."""
    return audience.count_subscribers_by_level(Dataset(spark, folder).events())


def active_users_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day active users for each day."""
    return audience.count_rolling_active_users(Dataset(spark, folder).events())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for each sign-up week cohort."""
    return audience.compute_cohort_retention(Dataset(spark, folder).events())


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion funnel from the free level through the upgrade offer to paid."""
    return audience.compute_upgrade_funnel(Dataset(spark, folder).events())


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each listening session's time range, songs and subscription level."""
    return sessions.summarize_sessions(Dataset(spark, folder).events())


def song_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each song is skipped before its midpoint."""
    return sessions.compute_skip_rates(Dataset(spark, folder).events())


def peak_concurrent_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent listens per day."""
    return sessions.compute_peak_concurrent_listens(Dataset(spark, folder).events())


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct listeners per artist."""
    return estimates.artist_listeners(_load_staged_star(spark, folder))


def approx_active_users_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches, then roll them up to estimate active users over longer periods."""
    warehouse = Dataset(spark, folder).new_warehouse("audience")
    daily_sketches = estimates.build_daily_audience_sketches(
        Dataset(spark, folder).events()
    )
    warehouse.replace(estimates.DAILY_AUDIENCE, daily_sketches)
    return estimates.roll_up_audience(warehouse.read(estimates.DAILY_AUDIENCE))


def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of session length per month."""
    return estimates.estimate_session_length_quantiles(Dataset(spark, folder).events())


def approx_heavy_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter songs, whose large share of listens skews the catalog join."""
    return estimates.find_heavy_hitter_songs(Dataset(spark, folder).events())


def client_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report usage and error rate per app version, device and OS, compared with all other clients."""
    return listeners.compute_client_health(Dataset(spark, folder).events())


def shared_account_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long each account is active in multiple locations at once."""
    return listeners.find_account_overlaps(Dataset(spark, folder).events())


def export_listener_recaps(
    spark: SparkSession, folder: str, destination: str | None = None
) -> DataFrame:
    """Export a personal recap for every listener, and return the written rows."""
    destination = destination or new_output_path(spark, "recaps")
    logger.info("exporting the recaps to %s", destination)
    return overwrite_export(
        listeners.build_listener_recaps(Dataset(spark, folder).events()), destination
    )
