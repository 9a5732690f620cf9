"""Reports on individual accounts and the clients they use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lit,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from playmart.functions.calendar import DAY_MS, SECOND_MS, slot
from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join
from playmart.operators.ranking import (
    one_row_per_key,
    top_per_group,
    with_exclusive_prefix_sum,
)
from playmart.plans.star import MATCH_KEY
from playmart.schema import PLAY_PAGE, SESSION_KEY
from playmart.scratch import materialize

# User agent format: APP/VERSION (DEVICE; SYSTEM RELEASE), with an optional leading double quote.
_USER_AGENT_PATTERN = r'^"?([A-Za-z]+)/([0-9.]+) \(([A-Za-z]+); ([A-Za-z]+) [0-9.]+\)'
_CLIENT_COLUMNS = ("app", "app_version", "device", "system_name")


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def compute_client_health(events: DataFrame) -> DataFrame:
    """Compute usage and error rate per client, along with the error rate of all other clients.

    Unrecognized user agents are grouped into one client with null attributes. Events are
    pre-aggregated by user agent and user, so the regex runs on far fewer rows.
    """
    client_fields = (
        nullif(regexp_extract("user_agent", _USER_AGENT_PATTERN, group), lit("")).alias(
            name
        )
        for group, name in enumerate(_CLIENT_COLUMNS, start=1)
    )
    clients = materialize(
        events.groupBy("user_agent", "user_id")
        .agg(
            count("*").alias("events"),
            count_if(col("page") == PLAY_PAGE).alias("listens"),
            count_if(col("status") >= 400).alias("errors"),
        )
        .select("*", *client_fields)
        .groupBy(*_CLIENT_COLUMNS)
        .agg(
            *_sum_columns("events", "listens", "errors"),
            count_distinct("user_id").alias("users"),
        ),
        "clients",
    )
    total_events, total_errors = map(
        lit, clients.agg(*_sum_columns("events", "errors")).first()
    )
    others_error_rate = try_divide(
        total_errors - col("errors"), total_events - col("events")
    )
    return clients.select(
        *_CLIENT_COLUMNS, "events", "listens", "users", "errors"
    ).withColumns(
        {
            "error_rate": col("errors") / col("events"),
            "others_error_rate": others_error_rate,
        }
    )


def find_account_overlaps(events: DataFrame) -> DataFrame:
    """Compute how long each multi-location account was active in two or more locations at once.

    Each session has one interval per location, from its first event there to its last. Intervals
    are merged per location first, so concurrent sessions in one location do not count as sharing.
    """
    intervals = materialize(
        where_not_null(events, *SESSION_KEY, "ts")
        .filter("location != ''")
        .groupBy(*SESSION_KEY, "location")
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")),
        "stays",
    )
    boundaries = intervals.selectExpr(
        "*", "stack(2, start_ts, 1, end_ts, -1) (ts, change)"
    )
    location_deltas = _loads(boundaries, "user_id", "location").withColumn(
        "change", _threshold_crossing(1)
    )
    concurrency = _loads(location_deltas.filter("change != 0"), "user_id")

    def duration_at_or_above(threshold: int) -> Column:
        """Sum the time at or above ``threshold`` as interval ends minus starts, avoiding a sort."""
        return F.sum(
            -_threshold_crossing(threshold) * col("ts").cast("decimal(20, 0)")
        ).cast("bigint")

    overlap_stats = concurrency.groupBy("user_id").agg(
        duration_at_or_above(1).alias("active_ms"),
        duration_at_or_above(2).alias("overlap_ms"),
        F.max("after").alias("peak_locations"),
        F.min(when(col("after") >= 2, col("ts"))).alias("first_overlap_ts"),
    )
    location_counts = intervals.groupBy("user_id").agg(
        count_distinct("location").alias("locations")
    )
    multi_location_users = location_counts.filter("locations >= 2").join(
        overlap_stats, "user_id", "left"
    )
    return multi_location_users.fillna(0, ["active_ms", "overlap_ms", "peak_locations"])


def _loads(deltas: DataFrame, *keys: str) -> DataFrame:
    """Compute concurrency ``before`` and ``after`` each timestamp. Deltas must sum to zero per key."""
    net_deltas = deltas.groupBy(*keys, "ts").agg(*_sum_columns("change"))
    prefix_sums = with_exclusive_prefix_sum(
        net_deltas, "before", "change", [*keys, "ts"]
    )
    return prefix_sums.withColumn("after", col("before") + col("change"))


def _threshold_crossing(threshold: int) -> Column:
    """Return 1 where concurrency reaches ``threshold``, -1 where it drops below, and 0 otherwise."""
    return (col("after") >= threshold).cast("int") - (col("before") >= threshold).cast(
        "int"
    )


def build_listener_recaps(events: DataFrame, num_artists: int = 5) -> DataFrame:
    """Build a recap of each listener's totals, favourites, longest daily streak and rankings.

    ``fan_place`` is their rank among listeners of their top artist, and ``ahead_of`` is the
    fraction of listeners with fewer listens. Both use histograms to avoid sorting the listeners.
    """
    has_valid_length = col("length").between(1, DAY_MS // SECOND_MS)
    seconds = when(has_valid_length, floor("length")).otherwise(0)
    daily_listens = materialize(
        where_not_null(events, "user_id", "ts", *MATCH_KEY)
        .filter(col("page") == PLAY_PAGE)
        .distinct()
        .groupBy("user_id", *MATCH_KEY, slot("ts", DAY_MS).alias("day"))
        .agg(count("*").alias("listens"), F.sum(seconds).alias("seconds")),
        "heard",
    )
    by_song = daily_listens.groupBy("user_id", *MATCH_KEY).agg(*_sum_columns("listens"))
    top_songs = one_row_per_key(by_song, ["user_id"], [desc("listens"), *MATCH_KEY])
    top_songs = top_songs.selectExpr(
        "user_id", "song AS top_song", "artist AS top_song_artist"
    )

    recap = _rank_listeners(daily_listens)
    for df in (
        _find_favourite_artists(daily_listens, num_artists),
        top_songs,
        _find_longest_streaks(daily_listens),
    ):
        recap = recap.join(df, "user_id")
    favourite_columns = ("top_artists", "top_song", "top_song_artist")
    return recap.select(
        "user_id",
        "listens",
        "seconds",
        *favourite_columns,
        "longest_streak",
        "fan_place",
        "ahead_of",
    )


def _rank_listeners(daily_listens: DataFrame) -> DataFrame:
    totals = materialize(
        daily_listens.groupBy("user_id").agg(*_sum_columns("listens", "seconds")),
        "listeners",
    )
    histogram = with_exclusive_prefix_sum(
        totals.groupBy("listens").count(), "fewer", "count", ["listens"]
    )
    ahead_of = col("fewer") / max(totals.count(), 1)
    return spread_join(totals, histogram, ["listens"]).withColumn("ahead_of", ahead_of)


def _find_favourite_artists(daily_listens: DataFrame, k: int) -> DataFrame:
    by_artist = daily_listens.groupBy("user_id", "artist").agg(*_sum_columns("listens"))
    sorted_artists = sort_array(collect_list(struct("place", "artist", "listens")))
    favourites = (
        top_per_group(by_artist, ["user_id"], [desc("listens"), "artist"], k)
        .groupBy("user_id")
        .agg(sorted_artists.alias("top"))
        .selectExpr("user_id", "top.artist AS top_artists", "inline(slice(top, 1, 1))")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("artist").orderBy(desc("listens"))
    )
    histogram = by_artist.groupBy("artist", "listens").count()
    fan_ranks = histogram.withColumn("fan_place", running_count - col("count") + 1)
    ranked = spread_join(favourites, fan_ranks, ["artist", "listens"])
    return ranked.select("user_id", "top_artists", "fan_place")


def _find_longest_streaks(daily_listens: DataFrame) -> DataFrame:
    streak_id = col("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    active_days = (
        daily_listens.select("user_id", "day")
        .distinct()
        .withColumn("streak", streak_id)
    )
    streaks = active_days.groupBy("user_id", "streak").count()
    return streaks.groupBy("user_id").agg(
        F.max("count").cast("int").alias("longest_streak")
    )
