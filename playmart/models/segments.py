"""Segment listeners by the time of day they listen.

Segments are k-means clusters of each user's 24 hourly listening shares. Clusters are initialized
from each user's peak daypart instead of random centroids, so results are deterministic and never
fit worse than that baseline.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, count, expr

from playmart.functions.calendar import utc_hour
from playmart.operators.constraints import where_not_null
from playmart.schema import PLAY_PAGE
from playmart.scratch import materialize

logger = logging.getLogger(__name__)

_HOURS = range(24)


def hourly_profiles(events: DataFrame) -> DataFrame:
    """Compute each listener's ``listens``, ``peak_hour`` and ``profile`` of 24 hourly shares."""
    counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    return (
        where_not_null(events, "user_id", "ts")
        .filter(col("page") == PLAY_PAGE)
        .select("user_id", utc_hour("ts").alias("hour"))
        .groupBy("user_id")
        .agg(count("*").alias("listens"), expr(f"array({counts_sql})").alias("counts"))
        .select(
            "user_id",
            "listens",
            _argmax(col("counts")).alias("peak_hour"),
            "counts",
            expr("transform(counts, count -> count / listens)").alias("profile"),
        )
    )


def segment_listeners(
    events: DataFrame,
    model_path: str,
    k: int = 4,
    max_iterations: int = 20,
    tol: float = 1e-3,
) -> DataFrame:
    """Assign each listener a ``segment`` from 0 to ``k`` - 1.

    Args:
        events: The activity log.
        model_path: New folder in which to save each segment's centroid and size.
        k: Maximum number of segments, up to 24.
        max_iterations: Maximum number of k-means iterations.
        tol: Convergence tolerance. Stop once no centroid coordinate moves by more than this.
    """
    profiles = materialize(hourly_profiles(events), "profiles")
    daypart_sums = (
        " + ".join(f"counts[{h}]" for h in _HOURS if h * k // 24 == i) for i in range(k)
    )
    segment = _argmax(expr(f"array({', '.join(daypart_sums)})"))

    centroids: dict[int, list[float]] = {}
    for _ in range(max_iterations):
        previous = centroids
        centroids = {
            row.segment: row.profile
            for row in _compute_centroids(profiles, segment).collect()
        }
        if not centroids:
            break
        segment = nearest_segment(centroids)
        if (
            centroids.keys() == previous.keys()
            and _max_centroid_shift(previous, centroids) <= tol
        ):
            break
    else:
        logger.warning(
            "the segments had not settled after %d iterations", max_iterations
        )

    _compute_centroids(profiles, segment).write.parquet(model_path)
    return profiles.select("user_id", "listens", "peak_hour", segment.alias("segment"))


def nearest_segment(centroids: dict[int, list[float]]) -> Column:
    """Return the id of the centroid nearest to the ``profile`` column."""
    centroids_json = json.dumps(
        [{"number": key, "mean": mean} for key, mean in centroids.items()]
    )
    centroids_sql = f"from_json('{centroids_json}', 'array<struct<number int, mean array<double>>>')"
    distance = "aggregate(zip_with(profile, c.mean, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
    candidate_sql = f"struct({distance} AS distance, c.number AS segment)"
    return expr(f"array_min(transform({centroids_sql}, c -> {candidate_sql})).segment")


def _argmax(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")


def _compute_centroids(profiles: DataFrame, segment: Column) -> DataFrame:
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return profiles.groupBy(segment.alias("segment")).agg(
        count("*").alias("listeners"), expr(f"array({means_sql})").alias("profile")
    )


def _max_centroid_shift(
    previous: dict[int, list[float]], current: dict[int, list[float]]
) -> float:
    return max(
        abs(old - new)
        for key in current
        for old, new in zip(previous[key], current[key])
    )
