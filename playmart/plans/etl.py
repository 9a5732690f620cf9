"""End-to-end ETL: load raw JSON into two staging tables, then build five star schema tables.

Each of the seven steps loads one table atomically and is recorded in the warehouse's commit log
in the same commit as its rows, so an interrupted run can resume from warehouse state alone.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.operators.constraints import LoadRefused
from playmart.operators.joins import union_all
from playmart.plans.star import StagedStar
from playmart.schema import (
    ALL_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
)
from playmart.session import run_concurrently
from playmart.sources.delivery import Delivery, parse_log_lines, parse_song_files
from playmart.sources.records import require_valid_records
from playmart.warehouse import Load, Table, Warehouse

logger = logging.getLogger(__name__)

_RESET_STEP = "etl/reset"
_ATTEMPT_STEP = "etl/attempt/"
_TABLE_STEP = "etl/table/"


class RunMode(StrEnum):
    """How a run handles existing data in the warehouse."""

    OVERWRITE = "overwrite"
    """Drop and recreate the tables before loading."""
    APPEND = "append"
    """Keep existing rows: append the delivery to staging, and all of staging to the star tables."""
    RESUME = "resume"
    """Run only the steps that the last run did not complete."""


@dataclass(frozen=True)
class StepOutcome:
    """The state of one ETL step after an attempt."""

    table: Table
    completed_in: int | None
    """The 1-based number of the attempt that completed the step in this run."""
    refusal: str | None
    """The error message, if the step failed."""

    @property
    def status(self) -> str:
        """'loaded', 'failed', or 'skipped' after another step's failure."""
        return (
            "loaded" if self.completed_in else "failed" if self.refusal else "skipped"
        )


def reset_schema(warehouse: Warehouse) -> dict[str, int]:
    """Drop the seven tables if they exist, and recreate them empty with their declared schemas.

    Returns:
        The unused directories left by previous runs and their sizes in bytes, which are also logged.
    """
    warehouse.drop(*ALL_TABLES, step=_RESET_STEP, rebucket=True)
    warehouse.create(*ALL_TABLES)
    return warehouse.report_unused()


def run_etl(
    warehouse: Warehouse,
    delivery: Delivery,
    mode: RunMode = RunMode.OVERWRITE,
    before_commit: Callable[[Table], None] | None = None,
) -> list[StepOutcome]:
    """Load a delivery. An invalid record or a NOT NULL violation fails its step and ends the run.

    Independent steps are written concurrently, then committed in order.

    Args:
        warehouse: The target warehouse.
        delivery: The raw logs and song files.
        mode: How to handle existing rows.
        before_commit: Hook called for each table after its rows are written but before they are
            committed. It may raise to abort the run.
    """
    mode = RunMode(mode)
    if mode == RunMode.OVERWRITE:
        reset_schema(warehouse)
    warehouse.create(*ALL_TABLES)
    attempt = len(_get_attempt_commits(warehouse)) + 1 if mode == RunMode.RESUME else 1
    warehouse.commit(step=f"{_ATTEMPT_STEP}{attempt}")

    errors: dict[Table, str] = {}
    for phase in (STAGING_TABLES, STAR_TABLES):
        if not errors:
            pending = [
                table
                for table in phase
                if not _get_completion_attempt(warehouse, table)
            ]
            errors = _run_steps(warehouse, delivery, pending, before_commit)
    warehouse.discard_unfinished()
    if mode == RunMode.RESUME:
        warehouse.report_unused()
    return [
        StepOutcome(table, _get_completion_attempt(warehouse, table), errors.get(table))
        for table in ALL_TABLES
    ]


def load_folders(
    spark: SparkSession,
    log_folder: str,
    mapping_file: str,
    song_folder: str,
    location: str,
    mode: RunMode = RunMode.OVERWRITE,
    buckets: int | None = None,
) -> DataFrame:
    """Load folders of raw JSON into the warehouse at ``location`` and return the run report.

    ``buckets`` sets the bucket count of a new or overwritten warehouse. By default it is derived
    from the size of the logs.
    """
    warehouse = Warehouse(spark, location, buckets=buckets, sized_for=[log_folder])
    delivery = Delivery.from_folders(spark, log_folder, mapping_file, song_folder)
    return build_run_report(warehouse, run_etl(warehouse, delivery, mode))


def build_run_report(
    warehouse: Warehouse, outcomes: Sequence[StepOutcome]
) -> DataFrame:
    """Return one row per step with its outcome and its table's current row count."""
    return union_all(
        warehouse.row_counts([outcome.table]).select(
            "table_name",
            lit(step_no).alias("step_no"),
            lit(outcome.status).alias("status"),
            "row_count",
            lit(outcome.completed_in).cast("int").alias("completed_in"),
            lit(outcome.refusal).cast("string").alias("cause"),
        )
        for step_no, outcome in enumerate(outcomes, start=1)
    )


def describe_schema(warehouse: Warehouse) -> DataFrame:
    """Return the columns, key and row count of the seven tables as registered in the catalog."""
    return union_all(
        warehouse.row_counts([table]).select(
            "table_name",
            lit(",".join(warehouse.read(table).columns)).alias("column_names"),
            lit(warehouse.properties(table).get("playmart.key"))
            .cast("string")
            .alias("key_column"),
            "row_count",
        )
        for table in ALL_TABLES
    )


def _run_steps(
    warehouse: Warehouse,
    delivery: Delivery,
    tables: Sequence[Table],
    before_commit: Callable[[Table], None] | None,
) -> dict[Table, str]:
    write_tasks = (partial(_write_step, warehouse, delivery, table) for table in tables)
    results = run_concurrently(warehouse.spark, *write_tasks)
    for table, result in zip(tables, results):
        if isinstance(result, LoadRefused):
            logger.error("%s was not loaded: %s", table.name, result)
            return {table: str(result)}
        if before_commit:
            before_commit(table)
        warehouse.commit(result, step=_TABLE_STEP + table.name)
    return {}


def _write_step(
    warehouse: Warehouse, delivery: Delivery, table: Table
) -> Load | LoadRefused:
    try:
        if table is STAGING_EVENTS:
            df = require_valid_records(
                parse_log_lines(delivery.log_lines, delivery.log_mapping), table
            )
        elif table is STAGING_SONGS:
            df = require_valid_records(parse_song_files(delivery.song_files), table)
        else:
            df = StagedStar(*map(warehouse.read, STAGING_TABLES)).candidates(table)
        return warehouse.stage(table, df)
    except LoadRefused as error:
        return error


def _get_attempt_commits(warehouse: Warehouse) -> list[int]:
    """Return the starting commit of each attempt in the current run; empty after a reset."""
    start_commits = [warehouse.steps.get(_RESET_STEP, 0)]
    while (
        commit := warehouse.steps.get(f"{_ATTEMPT_STEP}{len(start_commits)}", 0)
    ) > start_commits[-1]:
        start_commits.append(commit)
    return start_commits[1:]


def _get_completion_attempt(warehouse: Warehouse, table: Table) -> int | None:
    completion_commit = warehouse.steps.get(_TABLE_STEP + table.name, 0)
    return (
        sum(
            start_commit < completion_commit
            for start_commit in _get_attempt_commits(warehouse)
        )
        or None
    )
