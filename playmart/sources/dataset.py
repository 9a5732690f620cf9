"""Reader for a folder of staging tables and the next raw delivery, each as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.delivery import Delivery
from playmart.sources.records import ensure_parallelism
from playmart.warehouse import Warehouse

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
_FILES_SCHEMA = "file_path string, file_text string"
_MAPPING_SCHEMA = "column_no bigint, json_path string"
_REQUESTS_SCHEMA = "request_id bigint, user_id bigint, requested_ts bigint"


def as_raw_records(lines: DataFrame) -> DataFrame:
    """Convert a table of log lines to the raw record schema."""
    return ensure_parallelism(lines.withColumnRenamed("line_text", "text"))


@dataclass(frozen=True)
class Dataset:
    """Reads the folder's tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def events(self) -> DataFrame:
        """Read the staged activity log."""
        return self._read(STAGING_EVENTS.name, STAGING_EVENTS.ddl)

    def catalog(self) -> DataFrame:
        """Read the staged song catalog."""
        return self._read(STAGING_SONGS.name, STAGING_SONGS.ddl)

    def log_lines(self) -> DataFrame:
        """Read the server log lines as raw records."""
        return as_raw_records(self._read("log_lines", LINES_SCHEMA))

    def retry_lines(self) -> DataFrame:
        """Read the log lines that clients uploaded after a lost connection, as raw records."""
        return as_raw_records(self._read("retry_lines", LINES_SCHEMA))

    def song_files(self) -> DataFrame:
        """Read the delivered song files as raw records."""
        files = self._read("song_files", _FILES_SCHEMA)
        raw_records = files.selectExpr(
            "file_path", "bigint(NULL) AS line_no", "file_text AS text"
        )
        return ensure_parallelism(raw_records)

    def log_mapping(self) -> list[str]:
        """Return the JSON path of each log column, in column order."""
        return [
            path
            for _, path in sorted(self._read("log_paths", _MAPPING_SCHEMA).collect())
        ]

    def delivery(self) -> Delivery:
        """Build a delivery from the log lines, their field mapping and the song files."""
        return Delivery(self.log_lines(), self.log_mapping(), self.song_files())

    def erasure_requests(self) -> DataFrame:
        """Read the users' data erasure (right to be forgotten) requests."""
        return self._read("erasure_requests", _REQUESTS_SCHEMA)

    def new_warehouse(self, label: str) -> Warehouse:
        """Create an empty warehouse with a bucket count sized for this dataset's events."""
        return Warehouse.new(
            self.spark, label, map(self.path, (STAGING_EVENTS.name, "log_lines"))
        )

    def path(self, name: str) -> str:
        """Return the Parquet path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
