"""Entry points that train and apply each model on a data folder.

The default cutoffs hold out the end of January 2019 for evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.calendar import midnight_ms
from playmart.models import forecast, propensity, release_years, segments
from playmart.models.recommender import ArtistRecommender
from playmart.plans.star import StagedStar
from playmart.schema import SESSION_KEY
from playmart.scratch import materialize, new_output_path
from playmart.sources.dataset import Dataset


def recommend_artists(
    spark: SparkSession, folder: str, cutoff: date = date(2019, 1, 18)
) -> DataFrame:
    """Recommend ten unplayed artists to each listener, based on plays before the cutoff."""
    dataset = Dataset(spark, folder)
    star = StagedStar(
        dataset.events().filter(col("ts") < midnight_ms(cutoff)), dataset.catalog()
    )
    plays = materialize(
        star.weighted_plays().select(*SESSION_KEY, "artist_id", "plays"), "plays"
    )
    return ArtistRecommender.train(
        plays, new_output_path(spark, "recommender")
    ).recommend(plays)


def predict_churn(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2019, 1, 18),
    training_weeks: int = 3,
) -> DataFrame:
    """Predict the two-week churn probability of each user active in the last four weeks."""
    events = Dataset(spark, folder).events()
    model_path = new_output_path(spark, "churn")
    return propensity.predict(
        events, propensity.CHURN, cutoff, model_path, training_weeks
    )


def predict_upgrade(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2019, 1, 4),
    training_weeks: int = 3,
) -> DataFrame:
    """Predict the probability that each free user upgrades within four weeks."""
    events = Dataset(spark, folder).events()
    model_path = new_output_path(spark, "upgrade")
    return propensity.predict(
        events, propensity.UPGRADE, cutoff, model_path, training_weeks
    )


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into up to four segments by the time of day they listen."""
    events = Dataset(spark, folder).events()
    return segments.segment_listeners(events, new_output_path(spark, "segments"))


def estimate_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each song's estimated release year, along with its known year if available."""
    return release_years.estimate_years(Dataset(spark, folder).catalog())


def forecast_hourly_listens(
    spark: SparkSession, folder: str, cutoff: date = date(2019, 1, 25)
) -> DataFrame:
    """Return forecast and actual hourly listens for the week starting at the cutoff."""
    return forecast.forecast_week(Dataset(spark, folder).events(), cutoff)
