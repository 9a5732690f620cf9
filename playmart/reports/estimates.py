"""Approximate aggregations using sketches, whose size is bounded regardless of input row count.

Distinct user counts use theta sketches. These retain the smallest user ID hashes, so they are exact
at low cardinality, and estimates are unaffected by duplicates or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    inline,
    instr,
    length,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    substr,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from playmart.functions.calendar import month_start, utc_date, week_start
from playmart.operators.constraints import where_not_null
from playmart.plans.star import Star
from playmart.schema import PLAY_PAGE, SESSION_KEY
from playmart.warehouse import Table

DAILY_AUDIENCE = Table(
    "daily_audience",
    {"activity_date": "date", "events": "bigint", "users": "binary"},
    required=("activity_date", "events", "users"),
    key="activity_date",
)

# A sketch of 2^n hashes has a relative standard error of about 2^(-n/2).
_ARTIST_SKETCH_BITS = 13
_DAILY_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000
_SKETCH_MERGE_GROUPS = 256


def artist_listeners(star: Star) -> DataFrame:
    """Return each artist's exact play count and approximate distinct listener count."""
    listener_sketch = theta_sketch_agg("user_id", _ARTIST_SKETCH_BITS)
    return (
        star.weighted_plays()
        .groupBy("artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            theta_sketch_estimate(listener_sketch).alias("listeners"),
        )
    )


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build one row (at most 128 KiB) per UTC date with an event count and a user ID sketch."""
    return (
        where_not_null(events, "user_id", "ts")
        .groupBy(utc_date("ts").alias("activity_date"))
        .agg(
            count("*").alias("events"),
            theta_sketch_agg("user_id", _DAILY_SKETCH_BITS).alias("users"),
        )
    )


def roll_up_audience(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and user estimates by day, week, month and overall."""
    period_starts = {
        "day": col("activity_date"),
        "week": week_start("activity_date"),
        "month": month_start("activity_date"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    estimated_users = theta_sketch_estimate(
        theta_union_agg("users", _DAILY_SKETCH_BITS)
    )
    return (
        daily_sketches.select(inline(array(*periods)), "events", "users")
        .groupBy("grain", "period_start")
        .agg(F.sum("events").alias("events"), estimated_users.alias("users"))
    )


def estimate_session_length_quantiles(events: DataFrame) -> DataFrame:
    """Return session counts and approximate p50, p90 and p99 durations by start month."""
    percentiles = (50, 90, 99)
    duration_ms = col("end_ts") - col("start_ts")
    quantiles = percentile_approx(
        duration_ms, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        where_not_null(events, *SESSION_KEY, "ts")
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
        .groupBy(month_start(utc_date("start_ts")).alias("month_start"))
        .agg(
            count("*").alias("sessions"),
            *(
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all songs with at least ``min_share`` of total plays in a single pass.

    Songs below half that threshold are never returned. Each task builds a frequent-items sketch
    with error under ``min_share / 5``. The sketches are merged in two stages so that no single task
    receives a sketch from every other task.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    track_key = concat(length("song"), lit(":"), "song", "artist").alias("track")
    merge_group = (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group")
    heavy_hitters = (
        where_not_null(events, "song", "artist")
        .filter(col("page") == PLAY_PAGE)
        .select(merge_group, track_key)
        .groupBy("merge_group")
        .agg(
            count("*").alias("listens"),
            expr(f"approx_top_k_accumulate(track, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("listens").alias("total_listens"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_listens")
        .filter(col("count") >= 0.75 * min_share * col("total_listens"))
    )
    title_length = substring_index("item", ":", 1).cast("int")
    title_start = instr("item", ":") + 1
    return heavy_hitters.select(
        substr("item", title_start, title_length).alias("song"),
        substr("item", title_start + title_length).alias("artist"),
        col("count").alias("listens"),
        "total_listens",
    )
