"""Raw log checks for issues the load does not report: schema drift, late data and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    exists,
    lit,
    regexp_extract,
    row_number,
    schema_of_variant,
    translate,
)

from playmart.functions.calendar import utc_date
from playmart.functions.json_values import json_type
from playmart.schema import STAGING_EVENTS
from playmart.sources.records import LOADED, explode_json_members

_DATE_FOLDER_PATTERN = r"(?:^|/)((?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*\z"


def detect_key_drift(lines: DataFrame, mapping: Sequence[str]) -> DataFrame:
    """Return the record count, first file and mapped flag per top-level JSON key and value type."""
    key_path = concat(lit("$['"), "json_key", lit("']"))
    mapped_paths = lit(list(mapping)).cast("array<string>")
    return (
        explode_json_members(lines)
        .groupBy("key", schema_of_variant("value").alias("schema"), "file_path")
        .count()
        .groupBy(
            col("key").alias("json_key"), json_type(col("schema")).alias("json_type")
        )
        .agg(F.sum("count").alias("records"), F.min("file_path").alias("first_file"))
        .withColumn(
            "mapped", exists(mapped_paths, lambda path: path.startswith(key_path))
        )
    )


def count_late_arrivals(records: DataFrame) -> DataFrame:
    """Count valid log records and duplicates by arrival date and days late.

    Identical records are pre-aggregated per arrival date. One record on the date of the event's
    first file is treated as the original, and all others count as duplicates.
    """
    date_path = regexp_extract("file_path", _DATE_FOLDER_PATTERN, 1)
    arrival_date = translate(date_path, "/", "-").try_cast("date")
    arrival_counts = (
        records.filter(col("outcome") == LOADED)
        .groupBy(
            *STAGING_EVENTS.columns,
            arrival_date.alias("arrival_date"),
            datediff(arrival_date, utc_date("ts")).alias("days_late"),
        )
        .agg(count("*").alias("copies"), F.min("file_path").alias("first_file"))
    )
    event_window = Window.partitionBy(*STAGING_EVENTS.columns)
    is_first_arrival = row_number().over(event_window.orderBy("first_file")) == 1
    return (
        arrival_counts.withColumn(
            "repeats", col("copies") - is_first_arrival.cast("int")
        )
        .groupBy("arrival_date", "days_late")
        .agg(F.sum("copies").alias("records"), F.sum("repeats").alias("repeats"))
    )
