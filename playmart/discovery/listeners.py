"""Detect accounts that play nearly the same songs, a sign of streaming farms."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, monotonically_increasing_id

from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join
from playmart.operators.set_similarity import find_similar_pairs
from playmart.plans.star import MATCH_KEY
from playmart.schema import PLAY_PAGE
from playmart.scratch import materialize


def find_similar_listeners(
    events: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_songs: int = 8,
    miss_probability: float = 1e-3,
) -> DataFrame:
    """Find pairs of users whose song sets have a Jaccard similarity of at least ``threshold``.

    Each user must have at least ``min_songs`` songs. A pair exactly at the threshold is missed with
    probability ``miss_probability``. The reported counts and similarities are exact.
    """
    plays = where_not_null(events, "user_id", *MATCH_KEY).filter(
        col("page") == PLAY_PAGE
    )
    user_plays = plays.select(col("user_id").alias("set_id"), *MATCH_KEY)
    songs = plays.select(*MATCH_KEY).distinct()
    songs = materialize(
        songs.withColumn("element", monotonically_increasing_id()), "songs"
    )
    user_songs = (
        spread_join(user_plays, songs, MATCH_KEY).select("set_id", "element").distinct()
    )
    user_columns = ("set_id", "other_set_id")
    return find_similar_pairs(
        user_songs, threshold, min_songs, miss_probability
    ).select(
        least(*user_columns).alias("user_a"),
        greatest(*user_columns).alias("user_b"),
        col("shared").alias("shared_songs"),
        "similarity",
    )
