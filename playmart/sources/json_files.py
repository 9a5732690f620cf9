"""Read JSON files from nested directories as raw records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from playmart.operators.constraints import LoadRefused
from playmart.operators.joins import spread_join
from playmart.scratch import materialize
from playmart.sources.records import ensure_parallelism


def _read_text_files(spark: SparkSession, folder: str, whole_files: bool) -> DataFrame:
    return spark.read.text(
        folder, wholetext=whole_files, recursiveFileLookup=True
    ).select(
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("text"),
    )


def _to_unnumbered_records(text_df: DataFrame) -> DataFrame:
    return ensure_parallelism(
        text_df.selectExpr("file_path", "bigint(NULL) AS line_no", "text")
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as one raw record."""
    return _to_unnumbered_records(_read_text_files(spark, folder, whole_files=True))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line of every file under ``folder`` as a raw record, without line numbers."""
    return _to_unnumbered_records(_read_text_files(spark, folder, whole_files=False))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_lines`, but add 1-based line numbers, which requires materializing the input.

    Large files are still read in parallel blocks: a line's number is its position within its block
    plus the line count of the file's preceding blocks.
    """
    lines_df = materialize(
        _read_text_files(spark, folder, whole_files=False).withColumn(
            "serial", monotonically_increasing_id()
        ),
        "lines",
    )
    block_keys = ["file_path", "block"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = materialize(
        lines_df.groupBy(*block_keys)
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(*block_keys, (cumulative_lines - col("last_serial")).alias("shift")),
        "line-shifts",
    )
    return spread_join(lines_df, offsets_df, block_keys).select(
        "file_path", (col("serial") + col("shift")).alias("line_no"), "text"
    )


def read_mapping(spark: SparkSession, mapping_file: str) -> list[str]:
    """Read the JSON paths from a field mapping file of the form ``{"jsonpaths": ["$['a']"]}``."""
    row = spark.read.text(mapping_file, wholetext=True).first()
    try:
        paths = json.loads(row.value if row else "")["jsonpaths"]
    except (ValueError, KeyError, TypeError) as error:
        raise LoadRefused(
            f"{mapping_file} is not a JSON object with the key jsonpaths"
        ) from error
    if not isinstance(paths, list) or not all(isinstance(path, str) for path in paths):
        raise LoadRefused(f"jsonpaths in {mapping_file} is not a list of strings")
    return paths
