"""Load the star schema, quarantining incomplete rows or skipping tables that contain them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from playmart.functions.calendar import is_invalid_timestamp
from playmart.operators.constraints import any_null, count_rows_where
from playmart.operators.joins import union_all
from playmart.operators.ranking import with_sequential_id
from playmart.plans.star import StagedStar, Star, filter_complete_rows
from playmart.schema import REJECTS, SONGPLAYS, STAR_TABLES, TIME
from playmart.session import cached, run_concurrently
from playmart.warehouse import Load, Mode, Table, Warehouse

logger = logging.getLogger(__name__)


def build_rejects(
    table: Table, df: DataFrame, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Build reject records for rows with a null in any column that ``table`` requires."""
    required_cols = required_cols or table.required_supplied
    missing_cols = array_compact(
        array(*(when(isnull(name), name) for name in required_cols))
    )
    return df.filter(any_null(required_cols)).select(
        lit(table.name).alias("table_name"),
        missing_cols.alias("missing_columns"),
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record"),
    )


def store_star(
    warehouse: Warehouse, star: StagedStar, tables: Sequence[Table] = STAR_TABLES
) -> None:
    """Rebuild ``tables`` in one commit, quarantining incomplete rows in the rejects table.

    Each table's candidates are computed once and reused for both its valid and rejected rows.
    """
    is_rebuilt = col("table_name").isin([table.name for table in tables])
    writes = []
    rejects = [warehouse.read(REJECTS).filter(~is_rebuilt)]
    with ExitStack() as stack:
        for table in tables:
            candidates = star.candidates(table)
            if table is TIME:
                rejects.append(build_time_rejects(star.events))
            else:
                rejects.append(
                    build_rejects(table, stack.enter_context(cached(candidates)))
                )
            writes.append(
                (table, filter_complete_rows(table, candidates), Mode.REPLACE)
            )
        loads = warehouse.stage_all(
            *writes, (REJECTS, union_all(rejects), Mode.REPLACE)
        )
    warehouse.commit(*loads)


def build_time_rejects(events: DataFrame) -> DataFrame:
    """Build the time table's reject records from events with an invalid timestamp."""
    invalid_events = events.filter(is_invalid_timestamp("ts"))
    null_timestamp = lit(None).cast(TIME.columns["start_time"])
    return build_rejects(
        TIME, invalid_events.withColumn("start_time", null_timestamp), ["start_time"]
    )


def insert_if_valid(warehouse: Warehouse, star: StagedStar) -> DataFrame:
    """Append to each star table whose candidate rows are all complete, and return a load report."""
    warehouse.create(*STAR_TABLES)
    inserts = (
        partial(_insert_table_if_valid, warehouse, star, table) for table in STAR_TABLES
    )
    results = run_concurrently(warehouse.spark, *inserts)
    warehouse.commit(*(load for load, _, _ in results if load))
    return union_all(
        warehouse.row_counts([table]).select(
            "table_name",
            lit(candidate_count).cast("bigint").alias("candidate_rows"),
            lit(invalid_count).cast("bigint").alias("bad_rows"),
            lit("loaded" if load else "refused").alias("status"),
            col("row_count").alias("stored_rows"),
        )
        for table, (load, candidate_count, invalid_count) in zip(STAR_TABLES, results)
    )


def _insert_table_if_valid(
    warehouse: Warehouse, star: StagedStar, table: Table
) -> tuple[Load | None, int, int]:
    counts = star.null_patterns(table).agg(
        count_rows_where(), count_rows_where(" OR ".join(table.required))
    )
    candidate_count, invalid_count = counts.first()
    if invalid_count:
        logger.warning(
            "%s refused: %d rows lack a required value", table.name, invalid_count
        )
        return None, candidate_count, invalid_count
    load = warehouse.stage(table, star.candidates(table), columns=table.supplied)
    return load, candidate_count, invalid_count


def numbered_songplays(star: Star) -> DataFrame:
    """Assign gapless songplay ids, ordering by all supplied columns for deterministic rebuilds."""
    songplays = star.table(SONGPLAYS).select(*SONGPLAYS.supplied)
    return with_sequential_id(songplays, SONGPLAYS.key, SONGPLAYS.supplied)
