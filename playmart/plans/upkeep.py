"""Table maintenance jobs that rewrite individual files: compaction and user data erasure."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, get_json_object, isnotnull, lit

from playmart.functions.calendar import epoch_ms_to_timestamp
from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join, union_all
from playmart.schema import ALL_TABLES, REJECTS, SONGPLAYS, STAGING_EVENTS, TIME, USERS
from playmart.scratch import discard, materialize
from playmart.session import run_concurrently
from playmart.warehouse import Load, Table, Warehouse
from playmart.warehouse.store import FILE_COLUMN, parse_bucket_id, file_name

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
_USER_DATA_TABLES = (STAGING_EVENTS, SONGPLAYS, USERS)


def compact_songplays(
    spark: SparkSession, location: str, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Run :func:`compact_small_files` on the fact table of the warehouse at ``location``."""
    return compact_small_files(Warehouse(spark, location), SONGPLAYS, target_bytes)


def compact_small_files(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact files smaller than half of ``target_bytes`` and return the number compacted.

    Repeats until each bucket has at most one small file, with one commit per pass. Other files
    are untouched, and all rows and keys are preserved.
    """
    compacted_count = 0
    while groups := _plan_compaction_groups(warehouse.files(table), target_bytes):
        assignments = [
            (file_name(path), group_id)
            for group_id, group in enumerate(groups)
            for path in group
        ]
        target_partitions = warehouse.spark.createDataFrame(
            assignments, f"{FILE_COLUMN} string, target int"
        )
        paths = [path for group in groups for path in group]
        rows = warehouse.read_files(table, paths).join(target_partitions, FILE_COLUMN)
        rows = rows.repartitionById(len(groups), "target").select(*table.columns)
        load = warehouse.stage(table, rows, arranged=True)
        warehouse.commit(warehouse.in_place_of(load, paths))
        compacted_count += len(paths)
    return compacted_count


def _plan_compaction_groups(
    file_sizes: dict[str, int], target_bytes: int
) -> list[list[str]]:
    """Bin-pack each bucket's small files into groups of at most ``target_bytes``."""
    groups = defaultdict(lambda: [[]])
    current_group_bytes = defaultdict(int)
    for path, size in sorted(file_sizes.items()):
        if 2 * size < target_bytes:
            bucket = parse_bucket_id(path)
            if current_group_bytes[bucket] + size > target_bytes:
                groups[bucket].append([])
                current_group_bytes[bucket] = 0
            groups[bucket][-1].append(path)
            current_group_bytes[bucket] += size
    return [group for bucket in groups.values() for group in bucket if len(group) > 1]


def erase_users(spark: SparkSession, location: str, users: DataFrame) -> list[str]:
    """Delete the rows for each ``user_id`` in ``users`` from the warehouse at ``location``.

    Covers staged events, plays, users, rejects and time dimension rows that no other event
    references. Only affected files are rewritten, all in one commit. Quarantined raw lines and
    tables derived by other jobs are not scanned.

    Returns:
        Paths of superseded files that still contain erased rows, because another run wrote them
        and the library deletes only its own files. They are also logged for manual removal.
    """
    warehouse = Warehouse(spark, location)
    user_ids = materialize(_get_distinct_user_ids(users), "erased-users")
    exclusive_seconds = materialize(
        _find_exclusive_seconds(warehouse.read(STAGING_EVENTS), user_ids),
        "erased-seconds",
    )
    reject_user_id = get_json_object("record", "$.user_id").cast("bigint")
    row_selectors = {
        **dict.fromkeys(
            _USER_DATA_TABLES, partial(_join_erased_keys, col("user_id"), user_ids)
        ),
        REJECTS: partial(_join_erased_keys, reject_user_id, user_ids),
        TIME: partial(_join_erased_keys, col("start_time"), exclusive_seconds),
    }
    rewrite_tasks = (
        partial(_rewrite_without_erased_rows, warehouse, *pair)
        for pair in row_selectors.items()
    )
    if loads := [load for load in run_concurrently(spark, *rewrite_tasks) if load]:
        warehouse.commit(*loads)

    purge_tasks = (
        partial(_purge_files, warehouse, *pair) for pair in row_selectors.items()
    )
    unpurged_paths = [
        path for paths in run_concurrently(spark, *purge_tasks) for path in paths
    ]
    for path in unpurged_paths:
        logger.warning("%s holds erased rows, and must be removed by an operator", path)
    discard(user_ids, exclusive_seconds)
    return unpurged_paths


def count_rows_per_user(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Count rows per table for each of ``users``, grouping all others under a null ``user_id``."""
    user_ids = _get_distinct_user_ids(users)
    null_user_id = lit(None).cast("bigint").alias("user_id")

    def count_table_rows(table: Table) -> DataFrame:
        rows = warehouse.read(table)
        if table not in _USER_DATA_TABLES:
            return rows.select(null_user_id, count("*").alias("count"))
        user_counts = rows.groupBy("user_id").count()
        other_counts = user_counts.join(user_ids, "user_id", "left_anti")
        other_counts = other_counts.select(null_user_id, F.sum("count").alias("count"))
        return user_ids.join(user_counts, "user_id", "left").union(other_counts)

    return union_all(
        count_table_rows(table).selectExpr(
            f"'{table.name}' AS table_name",
            "user_id",
            "coalesce(count, 0) AS row_count",
        )
        for table in ALL_TABLES
    )


def _get_distinct_user_ids(users: DataFrame) -> DataFrame:
    return (
        where_not_null(users, "user_id")
        .selectExpr("bigint(user_id) AS user_id")
        .distinct()
    )


def _find_exclusive_seconds(events: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Return the seconds in which every event belongs to a user in ``user_ids``."""
    flagged_events = spread_join(
        events, user_ids.withColumn("listed", lit(True)), ["user_id"], "left"
    )
    by_second = flagged_events.groupBy(epoch_ms_to_timestamp("ts").alias("start_time"))
    return (
        by_second.agg(every(isnotnull("listed")).alias("all"))
        .filter("`all`")
        .drop("all")
    )


def _join_erased_keys(
    key: Column, erased: DataFrame, rows: DataFrame, how: str
) -> DataFrame:
    return spread_join(rows.withColumn("_key", key), erased.toDF("_key"), ["_key"], how)


def _find_affected_files(
    rows: DataFrame, select: Callable, paths: list[str]
) -> list[str]:
    matched_files = select(rows, "left_semi").select(FILE_COLUMN).distinct().collect()
    file_names = {name for (name,) in matched_files}
    return [path for path in paths if file_name(path) in file_names]


def _rewrite_without_erased_rows(
    warehouse: Warehouse, table: Table, select: Callable
) -> Load | None:
    paths = _find_affected_files(
        warehouse.read_files(table), select, list(warehouse.files(table))
    )
    if not paths:
        return None
    retained_rows = select(warehouse.read_files(table, paths), "left_anti").select(
        *table.columns
    )
    return warehouse.in_place_of(warehouse.stage(table, retained_rows), paths)


def _purge_files(warehouse: Warehouse, table: Table, select: Callable) -> list[str]:
    paths = list(warehouse.unused_files(table))
    affected_paths = (
        _find_affected_files(warehouse.read_files(table, paths), select, paths)
        if paths
        else []
    )
    return warehouse.discard_files(table, affected_paths)
