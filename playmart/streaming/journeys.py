"""Streaming jobs for user journeys: sessionization and attribution of upgrades to adverts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, sequence

from playmart.functions.calendar import MINUTE_MS, slot, utc_date
from playmart.operators.days import collect_distinct_days, day_partition_filter
from playmart.schema import PLAY_PAGE
from playmart.streaming.runner import with_pushdown
from playmart.warehouse import Load, Mode, Table, Warehouse

VISITS = Table(
    "visits",
    {
        "user_id": "bigint",
        "start_ts": "bigint",
        "end_ts": "bigint",
        "events": "bigint",
        "listens": "bigint",
        "end_date": "date",
    },
    required=("user_id", "start_ts", "end_ts"),
    partitioned_by=("end_date",),
)
VISIT_GAP_MS = 30 * MINUTE_MS

SALES_EVENTS = Table(
    "sales_events",
    {"user_id": "bigint", "ts": "bigint", "page": "string", "day": "date"},
    partitioned_by=("day",),
)

ADVERT_UPGRADES = Table(
    "advert_upgrades",
    {"user_id": "bigint", "upgrade_ts": "bigint", "advert_ts": "bigint", "day": "date"},
    required=("user_id", "upgrade_ts"),
    partitioned_by=("day",),
)
ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS
_ADVERT_PAGE = "Advert"
_UPGRADE_PAGE = "UpgradeDone"
_USER_AND_TS_FILTER = "user_id IS NOT NULL AND ts IS NOT NULL"
_SALES_PAGE_FILTER = f"page IN ('{_ADVERT_PAGE}', '{_UPGRADE_PAGE}')"


@with_pushdown("user_id", "ts", "page", where=_USER_AND_TS_FILTER)
def update_visits(warehouse: Warehouse, timed: DataFrame) -> list[Load]:
    """Merge a batch into the stored visits; a late event may extend a visit or merge two.

    A user's events in the same 30-minute bucket always belong to one visit, so they are
    pre-aggregated. This leaves at most 48 spans per day to sort, even for the most active user.
    """
    new_spans_df = (
        timed.groupBy("user_id", slot("ts", VISIT_GAP_MS).alias("slot"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("events"),
            count_if(col("page") == PLAY_PAGE).alias("listens"),
        )
        .drop("slot")
    )
    boundary_dates = (
        utc_date(col("ts") + offset_ms) for offset_ms in (-VISIT_GAP_MS, VISIT_GAP_MS)
    )
    affected_days = collect_distinct_days(timed, *boundary_dates) - {None}
    if not affected_days:
        return []

    # Visits are partitioned by end date, so one overlapping these days may be in a later partition.
    existing_df = warehouse.read(VISITS)
    overlapping_df = (
        existing_df.filter(f"end_date > date_from_unix_date({min(affected_days)})")
        .filter(~day_partition_filter("end_date", affected_days))
        .withColumn("day", explode(sequence(utc_date("start_ts"), "end_date")))
        .filter(day_partition_filter("day", affected_days))
    )
    is_affected = day_partition_filter(
        "end_date", affected_days | collect_distinct_days(overlapping_df, "end_date")
    )

    visits_df = merge_spans_within_gap(
        new_spans_df.unionByName(existing_df.filter(is_affected).drop("end_date"))
    )
    output_df = visits_df.withColumn("end_date", utc_date("end_ts"))
    return [
        warehouse.stage(
            VISITS, output_df, Mode.REPLACE_PARTITIONS, replace_where=is_affected
        )
    ]


def merge_spans_within_gap(spans_df: DataFrame) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``VISIT_GAP_MS`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "after_silence", col("start_ts") - prev_max_end_ts > VISIT_GAP_MS
        )
        .withColumn("visit", count_if("after_silence").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("events").alias("events"),
            F.sum("listens").alias("listens"),
        )
        .drop("visit")
    )


@with_pushdown(
    "user_id", "ts", "page", where=f"{_USER_AND_TS_FILTER} AND {_SALES_PAGE_FILTER}"
)
def update_advert_upgrades(warehouse: Warehouse, events: DataFrame) -> list[Load]:
    """Store a batch's adverts and upgrades, and recompute attribution for the affected days."""
    is_advert = col("page") == _ADVERT_PAGE
    is_upgrade = col("page") == _UPGRADE_PAGE
    incoming_df = events.withColumn("day", utc_date("ts"))
    affected_days = collect_distinct_days(
        incoming_df, "day", utc_date(col("ts") + ATTRIBUTION_WINDOW_MS)
    ) - {None}
    lookback_days = {day - 1 for day in affected_days}
    combined_df = incoming_df.unionByName(
        warehouse.read(SALES_EVENTS).filter(
            day_partition_filter("day", affected_days | lookback_days)
        )
    )
    attributed_df = attribute_upgrades_to_adverts(
        combined_df.filter(is_upgrade & day_partition_filter("day", affected_days)),
        combined_df.filter(is_advert),
    )
    return warehouse.stage_all(
        (SALES_EVENTS, incoming_df.distinct()),
        (
            ADVERT_UPGRADES,
            attributed_df.withColumn("day", utc_date("upgrade_ts")),
            Mode.REPLACE_PARTITIONS,
        ),
    )


def attribute_upgrades_to_adverts(
    upgrades_df: DataFrame, adverts_df: DataFrame
) -> DataFrame:
    """Left join each distinct upgrade to the user's adverts in the preceding attribution window.

    The range join uses time buckets of the window's length, so an advert is compared only with
    upgrades in its own bucket and the next, rather than with all of the user's upgrades.
    """
    time_bucket = slot("ts", ATTRIBUTION_WINDOW_MS)
    bucketed_upgrades_df = upgrades_df.select(
        "user_id", col("ts").alias("upgrade_ts"), time_bucket.alias("stretch")
    )
    bucketed_adverts_df = adverts_df.select(
        col("user_id").alias("viewer"),
        col("ts").alias("advert_ts"),
        explode(array(time_bucket, time_bucket + 1)).alias("reached"),
    )
    in_window = (col("upgrade_ts") - col("advert_ts")).between(0, ATTRIBUTION_WINDOW_MS)
    keys_match = (col("user_id") == col("viewer")) & (col("stretch") == col("reached"))
    joined_df = bucketed_upgrades_df.distinct().join(
        bucketed_adverts_df.distinct(), keys_match & in_window, "left"
    )
    return joined_df.select("user_id", "upgrade_ts", "advert_ts")
