"""Streaming jobs that maintain running aggregates: per user, per hour, and per song for the chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from playmart.functions import calendar
from playmart.functions.calendar import DAY_MS, HOUR_MS, slot, utc_date
from playmart.operators.days import collect_distinct_days, day_partition_filter
from playmart.operators.joins import split_by_bloom_filter
from playmart.operators.ranking import top_per_group
from playmart.plans.dimensions import USER_PRECEDENCE
from playmart.plans.star import MATCH_KEY, filter_complete_rows
from playmart.schema import PLAY_PAGE, USERS
from playmart.streaming.runner import with_pushdown
from playmart.warehouse import Load, Mode, Table, Warehouse

LIVE_USERS = Table(
    "live_users",
    {**USERS.columns, "first_ts": "bigint", "last_ts": "bigint", "events": "bigint"},
    required=USERS.required,
    key="user_id",
)

# Per-user changes from recent batches, buffered until they are compacted into LIVE_USERS.
USER_CHANGES = Table("user_changes", LIVE_USERS.columns, required=USERS.required)
USERS_PER_CHANGE = 4

HOURLY_COUNTS = Table(
    "hourly_counts",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "events": "bigint",
        "listens": "bigint",
        "errors": "bigint",
        "month_start": "date",
    },
    required=("hour_start",),
    partitioned_by=("month_start",),
)

SLOT_LISTENS = Table(
    "slot_listens",
    {
        "slot": "bigint",
        "song": "string",
        "artist": "string",
        "listens": "bigint",
        "day": "date",
    },
    partitioned_by=("day",),
)

TRENDING_SONGS = Table(
    "trending_songs",
    {
        "window_start": "timestamp_ntz",
        "place": "int",
        "song": "string",
        "artist": "string",
        "listens": "bigint",
    },
    required=("window_start", "place"),
)
CHART_SLIDE_MS = 6 * HOUR_MS
CHART_SIZE = 5
_SLOTS_PER_WINDOW = DAY_MS // CHART_SLIDE_MS


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _all_not_null_sql(*columns: str) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


@with_pushdown(*USERS.columns, "ts", where=_all_not_null_sql(*USERS.required))
def upsert_users(warehouse: Warehouse, events: DataFrame) -> list[Load]:
    """Upsert a batch into :func:`get_current_users`. Late events never overwrite a newer profile.

    A small batch only appends its changes. They are compacted once their count reaches a quarter
    of the stored users, so the amortized rewrite cost per change is constant.
    """
    batch_df = events.groupBy(*USERS.columns).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("events"),
    )
    changes_df = warehouse.read(USER_CHANGES).unionByName(batch_df)
    if USERS_PER_CHANGE * changes_df.count() < warehouse.read(LIVE_USERS).count():
        return [warehouse.stage(USER_CHANGES, batch_df)]
    return _stage_user_compaction(warehouse, changes_df)


def get_current_users(warehouse: Warehouse) -> DataFrame:
    """Return one row per user as of the last batch, including uncompacted changes."""
    return _merge_user_changes(warehouse, warehouse.read(USER_CHANGES))


def compact_user_changes(warehouse: Warehouse) -> None:
    """Compact pending changes into the live users table. Its stream must not be running."""
    changes_df = warehouse.read(USER_CHANGES)
    if not changes_df.isEmpty():
        warehouse.commit(*_stage_user_compaction(warehouse, changes_df))


def _merge_user_changes(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    latest = F.max(struct("last_ts", *USER_PRECEDENCE[1:])).alias("latest")
    return (
        changes_df.unionByName(warehouse.read(LIVE_USERS))
        .groupBy("user_id")
        .agg(latest, F.min("first_ts").alias("first_ts"), *_sum_columns("events"))
        .select("user_id", "latest.*", "first_ts", "events")
        .select(*LIVE_USERS.columns)
    )


def _stage_user_compaction(warehouse: Warehouse, changes_df: DataFrame) -> list[Load]:
    return warehouse.stage_all(
        (LIVE_USERS, _merge_user_changes(warehouse, changes_df), Mode.REPLACE),
        (USER_CHANGES, changes_df.limit(0), Mode.REPLACE),
    )


@with_pushdown("ts", "level", "page", "status", where=_all_not_null_sql("ts"))
def count_hours(warehouse: Warehouse, timed: DataFrame) -> list[Load]:
    """Add a batch's event, listen and error counts to the totals per hour and level."""
    month = calendar.month_start(utc_date("ts"))
    batch_df = timed.select(
        calendar.epoch_ms_to_timestamp(slot("ts", HOUR_MS) * HOUR_MS).alias(
            "hour_start"
        ),
        "level",
        lit(1).alias("events"),
        when(col("page") == PLAY_PAGE, 1).otherwise(0).alias("listens"),
        when(col("status") >= 400, 1).otherwise(0).alias("errors"),
        month.alias("month_start"),
    )
    months = collect_distinct_days(timed, month)
    merged_df = (
        filter_complete_rows(HOURLY_COUNTS, batch_df)
        .unionByName(
            warehouse.read(HOURLY_COUNTS).filter(
                day_partition_filter("month_start", months)
            )
        )
        .groupBy("hour_start", "level", "month_start")
        .agg(*_sum_columns("events", "listens", "errors"))
    )
    return [warehouse.stage(HOURLY_COUNTS, merged_df, Mode.REPLACE_PARTITIONS)]


@with_pushdown(
    *MATCH_KEY,
    "ts",
    "page",
    where=f"page = '{PLAY_PAGE}' AND {_all_not_null_sql(*MATCH_KEY, 'ts')}",
)
def update_trending(warehouse: Warehouse, listens: DataFrame) -> list[Load]:
    """Add a batch to the listen counts per six-hour slot and re-rank the nearby 24-hour windows.

    Each listen is stored once rather than in all four of its sliding windows. The chart has only
    twenty rows per day, so it is overwritten in full.
    """
    days = collect_distinct_days(listens, utc_date("ts")) - {None}
    batch_df = listens.select(
        slot("ts", CHART_SLIDE_MS).alias("slot"),
        *MATCH_KEY,
        lit(1).alias("listens"),
        utc_date("ts").alias("day"),
    )
    existing_df = warehouse.read(SLOT_LISTENS)
    merged_df = (
        batch_df.unionByName(existing_df.filter(day_partition_filter("day", days)))
        .groupBy("slot", *MATCH_KEY, "day")
        .agg(*_sum_columns("listens"))
    )
    counts_load = warehouse.stage(SLOT_LISTENS, merged_df, Mode.REPLACE_PARTITIONS)

    window_days = days | {day - 1 for day in days}
    adjacent_days = (window_days | {day + 1 for day in days}) - days
    slots_df = warehouse.read_load(counts_load).unionByName(
        existing_df.filter(day_partition_filter("day", adjacent_days))
    )
    first_slots = sequence(col("slot") - (_SLOTS_PER_WINDOW - 1), "slot")
    # Explode into windows after repartitioning, so only one row per song and slot is shuffled.
    windows_df = (
        _prune_chart_candidates(slots_df)
        .repartition(*MATCH_KEY)
        .select(explode(first_slots).alias("first_slot"), *MATCH_KEY, "listens")
        .groupBy("first_slot", *MATCH_KEY)
        .agg(*_sum_columns("listens"))
    )
    window_start = calendar.epoch_ms_to_timestamp(col("first_slot") * CHART_SLIDE_MS)
    ranked_df = (
        top_per_group(
            windows_df, ["first_slot"], [desc("listens"), *MATCH_KEY], CHART_SIZE
        )
        .withColumn("window_start", window_start)
        .drop("first_slot")
    )
    is_reranked = day_partition_filter("date(window_start)", window_days)
    unchanged_df = warehouse.read(TRENDING_SONGS).filter(~is_reranked)
    chart_df = ranked_df.filter(is_reranked).unionByName(unchanged_df)
    return [counts_load, warehouse.stage(TRENDING_SONGS, chart_df, Mode.REPLACE)]


def _prune_chart_candidates(slots_df: DataFrame) -> DataFrame:
    """Return all rows of ``slots_df`` for the songs that could reach a chart.

    A song in a window's top five has at least as many listens as the fifth-ranked song of each
    slot in that window. So in its best slot, it has at least a quarter of the fifth-place count.
    """
    top_songs_df = top_per_group(slots_df, ["slot"], [desc("listens")], CHART_SIZE)
    thresholds_df = top_songs_df.filter(col("place") == CHART_SIZE).selectExpr(
        "slot", "listens AS bar"
    )
    qualifying_df = slots_df.join(broadcast(thresholds_df), "slot", "left").filter(
        f"listens * {_SLOTS_PER_WINDOW} >= coalesce(bar, 0)"
    )
    candidates_df, _ = split_by_bloom_filter(slots_df, qualifying_df, MATCH_KEY)
    return candidates_df
