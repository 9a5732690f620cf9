"""Estimate song release years from other songs by the same artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join
from playmart.scratch import materialize

# Prior weight of the parent group's estimate, in songs. Careers are short relative to the catalog's
# time span, so even one song by the same artist is much more informative.
_PRIOR_SONGS = 0.1


def estimate_years(catalog: DataFrame) -> DataFrame:
    """Return each song's ``known_year`` and a leave-one-out ``estimated_year``.

    The estimate starts at the catalog mean and is refined with the mean per artist name, then per
    artist id. Each mean excludes the song itself, so the error on known years is a fair estimate
    of the error on unknown ones.
    """
    songs = materialize(
        where_not_null(catalog, "song_id")
        .groupBy("song_id")
        .agg(
            F.max(when(col("year") > 0, col("year"))).alias("known_year"),
            F.min("artist_name").alias("artist_name"),
            F.min("artist_id").alias("artist_id"),
        ),
        "songs",
    )
    own_year = coalesce("known_year", lit(0))
    own_count = isnotnull("known_year").cast("int")
    aggs = (F.sum(own_year).alias("years"), F.sum(own_count).alias("known"))

    def leave_one_out(total_col: str, own_value: Column) -> Column:
        return coalesce(col(total_col) - own_value, lit(0))

    year_sum, year_count = (
        lit(total or 0).cast("bigint") for total in songs.agg(*aggs).first()
    )
    catalog_mean = try_divide(year_sum - own_year, year_count - own_count)
    estimates = songs.withColumn("estimated_year", catalog_mean)
    for group_key in ("artist_name", "artist_id"):
        weighted_sum = leave_one_out("years", own_year) + _PRIOR_SONGS * col(
            "estimated_year"
        )
        total_weight = leave_one_out("known", own_count) + _PRIOR_SONGS
        estimates = (
            spread_join(
                estimates, songs.groupBy(group_key).agg(*aggs), [group_key], "left"
            )
            .withColumn("estimated_year", weighted_sum / total_weight)
            .drop("years", "known")
        )
    return estimates.select("song_id", "known_year", "estimated_year")
