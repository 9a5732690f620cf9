"""Append-only streaming jobs: stage raw lines, load the star schema and deduplicate events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from playmart.functions.calendar import utc_date
from playmart.operators.days import collect_distinct_days, day_partition_filter
from playmart.operators.repeats import exclude_existing_rows_by_hash
from playmart.plans.builds import build_rejects
from playmart.plans.increments import find_missing_time_rows
from playmart.plans.loads import stage_with_quarantine
from playmart.plans.star import (
    MATCH_KEY,
    filter_complete_rows,
    build_songplay_candidates,
)
from playmart.schema import (
    QUARANTINE,
    REJECTS,
    SONGPLAYS,
    STAGING_EVENTS,
    TIME,
    TRACED_EVENTS,
)
from playmart.session import cached
from playmart.sources.dataset import as_raw_records
from playmart.sources.delivery import parse_log_lines
from playmart.streaming.runner import with_pushdown
from playmart.warehouse import Load, Table, Warehouse

DISTINCT_EVENTS = Table(
    "distinct_events",
    {**STAGING_EVENTS.columns, "event_date": "date"},
    partitioned_by=("event_date",),
)


def load_lines(
    warehouse: Warehouse, lines: DataFrame, mapping: Sequence[str]
) -> list[Load]:
    """Stage a batch of raw log lines. Invalid lines are quarantined and never fail the stream."""
    return stage_with_quarantine(
        warehouse, parse_log_lines(as_raw_records(lines), mapping)
    )


def compute_file_totals(warehouse: Warehouse) -> DataFrame:
    """Summarize :func:`load_lines` output per file: loaded and quarantined counts, ``ts`` range."""
    loaded_df = warehouse.read(TRACED_EVENTS).select(
        "file_path", "ts", lit(True).alias("is_good")
    )
    quarantined_df = warehouse.read(QUARANTINE).select(
        "file_path", lit(False).alias("is_good")
    )
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            count_if("is_good").alias("loaded"),
            count_if(~col("is_good")).alias("quarantined"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )


@with_pushdown(
    *MATCH_KEY, "ts", "user_id", "level", "session_id", "location", "user_agent"
)
def append_plays(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> list[Load]:
    """Append a batch's songplays and new time dimension rows, and reject incomplete matches."""
    with cached(build_songplay_candidates(events, catalog)) as candidates_df:
        return warehouse.stage_all(
            (SONGPLAYS, filter_complete_rows(SONGPLAYS, candidates_df)),
            (REJECTS, build_rejects(SONGPLAYS, candidates_df)),
            (TIME, find_missing_time_rows(warehouse, events)),
        )


def append_distinct_events(warehouse: Warehouse, events: DataFrame) -> list[Load]:
    """Deduplicate a batch and append the events that are not already stored.

    Duplicates have the same ``ts``, so only the partitions for the batch's dates are read.
    """
    batch_days = collect_distinct_days(events, utc_date("ts"))
    existing_df = warehouse.read(DISTINCT_EVENTS).filter(
        day_partition_filter("event_date", batch_days)
    )
    new_events_df = exclude_existing_rows_by_hash(
        events, existing_df, once=True
    ).withColumn("event_date", utc_date("ts"))
    return [warehouse.stage(DISTINCT_EVENTS, new_events_df)]
