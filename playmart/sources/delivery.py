"""A delivery is one batch of raw input: activity logs, their field mapping and song files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import STAGING_EVENTS, STAGING_SONGS
from playmart.sources import json_files
from playmart.sources.records import build_default_mapping, parse_records


def parse_log_lines(lines: DataFrame, mapping: Sequence[str]) -> DataFrame:
    """Parse raw log lines into typed events using the field mapping."""
    return parse_records(lines, STAGING_EVENTS, mapping)


def parse_song_files(files: DataFrame) -> DataFrame:
    """Parse raw song files into typed catalog rows, matching JSON keys to column names."""
    return parse_records(files, STAGING_SONGS, build_default_mapping(STAGING_SONGS))


@dataclass(frozen=True)
class Delivery:
    """A batch of raw log and song records, read lazily."""

    log_lines: DataFrame
    log_mapping: Sequence[str]
    song_files: DataFrame

    @classmethod
    def from_folders(
        cls,
        spark: SparkSession,
        log_folder: str,
        mapping_file: str,
        song_folder: str,
        numbered: bool = False,
    ) -> Delivery:
        """Recursively read JSON Lines logs and single-object JSON song files from their folders.

        If ``numbered`` is true, invalid log records are reported with a line number as well as a path.
        """
        read_lines = (
            json_files.read_numbered_lines if numbered else json_files.read_lines
        )
        return cls(
            read_lines(spark, log_folder),
            json_files.read_mapping(spark, mapping_file),
            json_files.read_whole_files(spark, song_folder),
        )
