"""Scratch folders on shared storage, so that jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playmart import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_FOLDER_SETTING = "spark.playmart.output.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_run_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_cleanup_writes: Counter[SparkSession] = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors see: the one that ``spark.checkpoint.dir`` names.

    Where that is unset, a one-machine session uses its temporary folder, and a cluster its SQL
    warehouse folder if that is on a shared file system.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not warehouse_dir.startswith("file:"):
        return warehouse_dir.rstrip("/")
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _get_run_folder(spark: SparkSession) -> str:
    prefix = f"{get_shared_folder(spark)}/playmart-"
    run_key = (spark.sparkContext.applicationId, prefix)
    with _lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = storage.create_unique_folder(spark, prefix)
            storage.remove_owned_folder(spark, _run_folders[run_key], at_exit=True)
        return _run_folders[run_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique default output path for a job's tables or model.

    If ``spark.playmart.output.dir`` is set, the path is under that folder and is retained after
    the run. Otherwise it is a temporary scratch path.
    """
    base_dir = spark.conf.get(OUTPUT_FOLDER_SETTING, None)
    return (
        f"{base_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        if base_dir
        else new_scratch_path(spark, label)
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup for a write, unless the session already configures it."""
    with _lock:
        owns_setting = _active_cleanup_writes[spark] > 0 or not spark.conf.get(
            _SHUFFLE_CLEANUP_SETTING, None
        )
        if owns_setting:
            _active_cleanup_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _active_cleanup_writes[spark] -= 1
                if not _active_cleanup_writes[spark]:
                    del _active_cleanup_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a Parquet table on shared storage and return a DataFrame that reads it.

    This truncates the lineage, frees upstream shuffle files, and lets Spark plan later joins using
    the table's actual size. The table is deleted by :func:`discard` or when the application exits.
    """
    spark = rows.sparkSession
    folder = storage.create_unique_folder(spark, f"{_get_run_folder(spark)}/{label}-")
    with _shuffle_cleanup(spark):
        rows.write.mode("append").parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        storage.remove_owned_folder(table.sparkSession, _table_folders.pop(table))


def replace_materialized(table: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows``, which may depend on the materialized ``table``, then delete ``table``."""
    new_table = materialize(rows, label)
    discard(table)
    return new_table


def register_projection(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Make the projection ``rows`` the :func:`discard` handle for ``table``, and return it."""
    _table_folders[rows] = _table_folders.pop(table)
    return rows
