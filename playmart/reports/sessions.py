"""Reports on sessions and playback. Duplicate events are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from playmart.functions.calendar import DAY_MS, MINUTE_MS, SECOND_MS, slot, utc_date
from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join
from playmart.operators.timeline import with_next
from playmart.schema import PLAY_PAGE, SESSION_KEY


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, events, listens, distinct songs and last non-null level."""
    is_listen = col("page") == PLAY_PAGE
    has_song = is_listen & isnotnull("song") & isnotnull("artist")
    distinct_events = where_not_null(events, *SESSION_KEY, "ts").distinct()
    session_events = distinct_events.select(
        *SESSION_KEY,
        "ts",
        "level",
        is_listen.alias("is_listen"),
        when(has_song, struct("song", "artist")).alias("heard"),
    )
    latest = F.max(when(isnotnull("level"), struct("ts", "level")))
    return session_events.groupBy(*SESSION_KEY).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("events"),
        count_if("is_listen").alias("listens"),
        count_distinct("heard").alias("songs"),
        latest["level"].alias("last_level"),
    )


def compute_skip_rates(events: DataFrame) -> DataFrame:
    """Compute each song's fraction of listens where the next session event precedes the midpoint."""
    join_keys = [*SESSION_KEY, "ts"]
    valid_events = where_not_null(events, *join_keys)
    next_timestamps = with_next(
        valid_events.select(*join_keys).distinct(), SESSION_KEY, ["ts"], ["ts"]
    )

    has_valid_length = (col("length") > 0) & (col("length") < float("inf"))
    play_events = where_not_null(valid_events, "song", "artist").filter(
        col("page") == PLAY_PAGE
    )
    listens = (
        play_events.filter(has_valid_length)
        .distinct()
        .select(*join_keys, "song", "artist", "length")
    )
    is_skipped = col("next.ts") - col("ts") < col("length") * (SECOND_MS // 2)
    return (
        spread_join(listens, where_not_null(next_timestamps, "next"), join_keys)
        .groupBy("song", "artist")
        .agg(count("*").alias("listens"), count_if(is_skipped).alias("skips"))
        .withColumn("skip_rate", col("skips") / col("listens"))
    )


def compute_peak_concurrent_listens(events: DataFrame) -> DataFrame:
    """Compute listens started, peak concurrency and the peak's first timestamp per UTC date.

    Uses a sweep line: each listen emits +1 at its start and -1 at its end. A listen that spans
    midnight emits another +1 at midnight, so every day starts from zero. Peaks are computed per
    minute (at most 1,440 per day), then offset by the running total of the day's earlier minutes.
    """
    has_valid_length = col("length").between(1, DAY_MS // SECOND_MS)
    play_events = where_not_null(events, "ts").filter(
        (col("page") == PLAY_PAGE) & has_valid_length
    )
    start = col("ts")
    end = col("ts") + floor("length") * SECOND_MS
    midnight = slot(end, DAY_MS) * DAY_MS

    def build_delta(ts: Column, delta: Column, start_count: int) -> Column:
        return struct(
            ts.alias("ts"), delta.alias("delta"), lit(start_count).alias("begun")
        )

    deltas = array(
        build_delta(start, lit(1), 1),
        build_delta(midnight, (midnight > start).cast("int"), 0),
        build_delta(end, lit(-1), 0),
    )
    minute_running_total = F.sum("delta").over(
        Window.partitionBy("minute").orderBy("ts")
    )
    peak_candidate = when(
        col("begun") > 0, struct("load", (-col("ts")).alias("earliness"))
    )
    by_minute = (
        play_events.distinct()
        .select(inline(deltas))
        .filter(col("delta") != 0)
        .groupBy("ts")
        .agg(F.sum("delta").alias("delta"), F.sum("begun").alias("begun"))
        .withColumn("minute", slot("ts", MINUTE_MS))
        .withColumn("load", minute_running_total)
        .groupBy("minute")
        .agg(
            F.sum("delta").alias("delta"),
            F.sum("begun").alias("begun"),
            F.max(peak_candidate).alias("summit"),
        )
        .withColumn("listen_date", utc_date(col("minute") * MINUTE_MS))
    )
    day_running_total = F.sum("delta").over(
        Window.partitionBy("listen_date").orderBy("minute")
    )
    adjusted_peak = col("summit").withField("load", col("summit.load") + col("carried"))
    return (
        by_minute.withColumn("carried", day_running_total - col("delta"))
        .filter(col("begun") > 0)
        .groupBy("listen_date")
        .agg(F.sum("begun").alias("listens"), F.max(adjusted_peak).alias("summit"))
        .selectExpr(
            "listen_date",
            "listens",
            "summit.load AS peak",
            "-summit.earliness AS peak_ts",
        )
    )
