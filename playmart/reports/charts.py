"""Top-N charts, monthly artist statements and cube aggregations of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    grouping_id,
    lag,
    struct,
    when,
)

from playmart.functions.calendar import month_start, week_start, weekday_digit
from playmart.operators.joins import spread_join
from playmart.operators.ranking import top_per_group
from playmart.plans.star import Star
from playmart.scratch import materialize


def weekly_song_chart(star: Star, size: int = 10) -> DataFrame:
    """Return each week's most played songs with their rank in the previous week.

    The previous rank may be far outside the top ``size``. It is computed by counting the songs
    ranked at or above the entry, which avoids ranking a full week.
    """
    weekly_plays = materialize(
        star.weighted_plays()
        .groupBy(week_start("play_date").alias("week_start"), "song_id")
        .agg(
            F.sum("plays").alias("plays"), count_distinct("user_id").alias("listeners")
        ),
        "weekly-plays",
    )
    chart = top_per_group(
        weekly_plays, ["week_start"], [desc("plays"), "song_id"], size
    )
    previous_week = weekly_plays.select(
        date_add("week_start", 7).alias("week_start"),
        "song_id",
        struct((-col("plays")).alias("lack"), "song_id").alias("standing"),
    )
    entries = materialize(
        chart.join(previous_week, ["week_start", "song_id"], "left"), "chart"
    )

    previous_sort_keys = previous_week.select(
        "week_start", col("standing").alias("rival")
    )
    previous_ranks = (
        spread_join(previous_sort_keys, entries, ["week_start"])
        .filter(col("rival") <= col("standing"))
        .groupBy("week_start", "place")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return entries.join(previous_ranks, ["week_start", "place"], "left").drop(
        "standing"
    )


def top_artists_by_location(star: Star, size: int = 3) -> DataFrame:
    """Return the most played artists per known listener location, with their share of its plays."""
    artist_plays = materialize(
        star.weighted_plays()
        .filter(col("location") != "")
        .groupBy("location", "artist_id")
        .agg(F.sum("plays").alias("plays")),
        "location-plays",
    )
    totals = artist_plays.groupBy("location").agg(F.sum("plays").alias("total"))
    share = (col("plays") / col("total")).alias("share")
    return (
        top_per_group(artist_plays, ["location"], [desc("plays"), "artist_id"], size)
        .join(totals, "location")
        .select("location", "place", "artist_id", "plays", share)
    )


def plays_cube(star: Star) -> DataFrame:
    """Aggregate plays and exact distinct listeners over a cube of month, weekday and level.

    ``rolled_up`` is the grouping ID bitmask: 4 for month, 2 for weekday and 1 for level. Plays are
    pre-aggregated per user and cell, so the cube expands those aggregates instead of raw plays.
    """
    return (
        star.weighted_plays()
        .groupBy(
            month_start("play_date").alias("month_start"),
            weekday_digit("play_date").alias("weekday"),
            "level",
            "user_id",
        )
        .agg(F.sum("plays").alias("plays"))
        .cube("month_start", "weekday", "level")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            count_distinct("user_id").alias("listeners"),
        )
        .select("rolled_up", "month_start", "weekday", "level", "plays", "listeners")
    )


def artist_monthly_statement(star: Star) -> DataFrame:
    """Compute monthly play and listener metrics for each artist.

    Includes total and paid plays, total and new listeners, share of plays and prior-month plays.
    """
    plays = col("plays")
    month = col("month_start")
    first_month = F.min(month).over(Window.partitionBy("artist_id", "user_id"))
    monthly_metrics = materialize(
        star.weighted_plays()
        .groupBy(month_start("play_date").alias("month_start"), "artist_id", "user_id")
        .agg(
            F.sum(plays).alias("plays"),
            F.sum(when(col("level") == "paid", plays).otherwise(0)).alias("paid_plays"),
        )
        .withColumn("is_new", month == first_month)
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum(plays).alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
            count("*").alias("listeners"),
            count_if("is_new").alias("new_listeners"),
        ),
        "artist-months",
    )
    totals = monthly_metrics.groupBy("month_start").agg(F.sum(plays).alias("total"))
    artist_window = Window.partitionBy("artist_id").orderBy(month)
    is_consecutive = lag(month).over(artist_window) == add_months(month, -1)
    return spread_join(monthly_metrics, totals, ["month_start"]).select(
        *monthly_metrics.columns,
        (plays / col("total")).alias("share"),
        when(is_consecutive, lag(plays).over(artist_window))
        .otherwise(0)
        .alias("previous_plays"),
    )
