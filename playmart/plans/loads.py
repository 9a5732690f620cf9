"""Load parsed records, handling invalid ones by rejecting the load, the file or just the record."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from playmart.functions.json_values import is_blank
from playmart.operators.joins import spread_join
from playmart.schema import QUARANTINE, STAGING_EVENTS, TRACED_EVENTS
from playmart.scratch import materialize
from playmart.session import cached
from playmart.sources.delivery import parse_log_lines
from playmart.sources.records import (
    LOADED,
    require_valid_records,
    get_invalid_records,
    get_valid_records,
)
from playmart.warehouse import Load, Table, Warehouse

logger = logging.getLogger(__name__)

REFUSED_FILES = Table(
    "refused_files",
    {"file_path": "string", "bad_records": "bigint", "first_bad_line": "bigint"},
    required=("file_path",),
)


def load_atomically(warehouse: Warehouse, table: Table, records: DataFrame) -> Load:
    """Append the records to a staging table in one pass.

    Raises:
        LoadRefused: A record is invalid. No rows are committed.
    """
    return warehouse.append(table, require_valid_records(records, table))


def load_valid_files(
    warehouse: Warehouse, lines: DataFrame, mapping: Sequence[str]
) -> DataFrame:
    """Stage events from files with no invalid records, and record the other files as rejected.

    Returns:
        Each file's outcome. A file with only blank lines is reported as loaded with zero records.
    """
    is_invalid = col("outcome") != LOADED
    is_rejected = col("bad_records") > 0
    blank_lines = lines.filter(is_blank(col("text"))).select("file_path")
    with cached(parse_log_lines(lines, mapping).drop("text")) as parsed_records:
        file_stats = materialize(
            parsed_records.unionByName(blank_lines, allowMissingColumns=True)
            .groupBy("file_path")
            .agg(
                count("outcome").alias("records"),
                count_if(is_invalid).alias("bad_records"),
                F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
            ),
            "files",
        )
        rejected_files = file_stats.filter(is_rejected).select(*REFUSED_FILES.columns)
        accepted_records = spread_join(
            parsed_records, rejected_files, ["file_path"], "left_anti"
        )
        events = accepted_records.select(*STAGING_EVENTS.columns)
        warehouse.append_all((STAGING_EVENTS, events), (REFUSED_FILES, rejected_files))
    return file_stats.withColumns(
        {
            "status": when(is_rejected, "refused").otherwise("loaded"),
            "stored_rows": when(is_rejected, 0).otherwise(col("records")),
        }
    )


def stage_with_quarantine(warehouse: Warehouse, records: DataFrame) -> list[Load]:
    """Stage valid events and their source lineage, and route invalid records to quarantine."""
    with cached(clear_valid_raw_text(records)) as parsed_records:
        return warehouse.stage_all(
            (STAGING_EVENTS, get_valid_records(parsed_records, STAGING_EVENTS)),
            (TRACED_EVENTS, get_valid_records(parsed_records, TRACED_EVENTS)),
            (QUARANTINE, get_invalid_records(parsed_records)),
        )


def get_line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome, timestamp and user of each line :func:`stage_with_quarantine` wrote."""
    loaded = warehouse.read(TRACED_EVENTS).withColumn("outcome", lit(LOADED))
    return loaded.unionByName(
        warehouse.read(QUARANTINE), allowMissingColumns=True
    ).select("file_path", "line_no", "outcome", "bad_column", "ts", "user_id")


def validate_and_quarantine(
    warehouse: Warehouse, table: Table, records: DataFrame
) -> DataFrame:
    """Return the valid records, quarantining invalid ones and logging their count.

    Records are materialized so they are parsed only once. Reprocessing the same batch does not
    duplicate quarantined rows.
    """
    parsed_records = materialize(clear_valid_raw_text(records), "delivery")
    invalid_records = get_invalid_records(parsed_records)
    if invalid_count := invalid_records.count():
        logger.warning(
            "%d bad records for %s are in the quarantine", invalid_count, table.name
        )
        warehouse.append(
            QUARANTINE, invalid_records.exceptAll(warehouse.read(QUARANTINE))
        )
    return get_valid_records(parsed_records, table)


def clear_valid_raw_text(records: DataFrame) -> DataFrame:
    """Set the raw ``text`` of valid records to null, since only quarantined records need it."""
    return records.withColumn("text", when(col("outcome") != LOADED, col("text")))
