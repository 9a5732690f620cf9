"""Warehouse storage with staged writes and atomic commits.

A Parquet write cannot be rolled back, and cannot span two tables. So each load goes to its own
``load_id`` partition of the catalog table ``<name>_loads``, and readers use the view ``<name>``,
which exposes only the loads committed to the ledger. A job that fails or is killed before its
commit makes no changes visible to readers.
"""

from __future__ import annotations

import dataclasses
import hashlib
import logging
import re
import threading
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from playmart import storage
from playmart.operators.constraints import (
    conform_to_schema,
    raising_refusals,
    require_not_null,
)
from playmart.operators.joins import union_all
from playmart.scratch import new_output_path
from playmart.session import run_concurrently
from playmart.warehouse.ledger import Ledger, Load, Mode
from playmart.warehouse.table import Table

logger = logging.getLogger(__name__)

# Retain a replaced load for this many commits, so that in-flight queries can finish.
GRACE_COMMITS = 20

MIN_BUCKETS, MAX_BUCKETS = 8, 100_000
INPUT_BYTES_PER_BUCKET = 512 * 2**20
FILE_COLUMN = "file_name"

Write = tuple[Table, DataFrame] | tuple[Table, DataFrame, Mode]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_literals(values: Iterable[str]) -> str:
    return ", ".join(map(_quote_literal, values))


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _parse_load_id(folder: str) -> str:
    return folder.rpartition("=")[2]


def file_name(path: str) -> str:
    """Return the basename of ``path``. Spark's file names are unique in an unpartitioned table."""
    return path.rpartition("/")[2]


def parse_bucket_id(path: str) -> int | None:
    """Parse the bucket ID from a Spark file name, or return None if the table is not bucketed."""
    match = re.search(r"_(\d+)\.[^/]*$", path)
    return int(match[1]) if match else None


class Warehouse:
    """The tables in one folder, queryable as ``<database>.<table>``. One job may write at a time.

    Args:
        spark: The Spark session.
        location: A folder on any Hadoop-compatible file system. All state is stored there, so a
            session with an empty catalog can open an existing warehouse.
        database: The database name in the catalog; derived from the location by default.
        buckets: Number of buckets per bucketed table. An existing warehouse keeps its bucket
            count until it is reset.
        sized_for: Input paths whose total size sets the bucket count if ``buckets`` is omitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
        sized_for: Iterable[str] = (),
    ):
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"playmart_{digest[:16]}"
        input_bytes = sum(
            storage.size(spark, path)
            for path in sized_for
            if storage.exists(spark, path)
        )
        estimated_buckets = min(
            max(input_bytes // INPUT_BYTES_PER_BUCKET + 1, MIN_BUCKETS), MAX_BUCKETS
        )
        self._ledger = Ledger(
            spark, f"{self.location}/ledger", buckets or estimated_buckets
        )
        self._lists_folder = f"{self.location}/ledger/superseded"
        self._wanted_buckets = buckets or max(estimated_buckets, self.buckets)
        self._declared: dict[str, Table] = {}
        self._changing = threading.Lock()
        self._inserting: dict[str, threading.Lock] = {}
        self._open_database()

    @classmethod
    def new(
        cls, spark: SparkSession, label: str, sized_for: Iterable[str] = ()
    ) -> Warehouse:
        """Create an empty warehouse in a new folder, for a job with no configured location."""
        return cls(spark, new_output_path(spark, label), sized_for=sized_for)

    @property
    def buckets(self) -> int:
        """The number of buckets in each bucketed table."""
        return self._ledger.buckets

    @property
    def steps(self) -> Mapping[str, int]:
        """The completed job steps, each mapped to its latest commit number."""
        return self._ledger.steps

    @property
    def tables(self) -> list[Table]:
        """The tables that have been created, read or written through this object."""
        return list(self._declared.values())

    def create(self, *tables: Table) -> None:
        """Create any tables missing from the catalog, preserving existing data."""
        with self._changing:
            for table in tables:
                if table.name not in self._declared:
                    storage.ensure_folder(self.spark, f"{self.location}/{table.name}")
                    self.spark.sql(self._create_statement(table))
                    if self._ledger.contents[table.name].loads:
                        self.spark.sql(
                            f"ALTER TABLE {self._loads(table.name)} RECOVER PARTITIONS"
                        )
                    self._publish(table)
                    self._declared[table.name] = table

    def drop(
        self, *tables: Table, step: str | None = None, rebucket: bool = False
    ) -> None:
        """Drop the tables and their rows if they exist, and mark ``step`` complete.

        Files written by this run are deleted. Those from earlier runs are never read again, and
        :meth:`unused_folders` lists them. ``rebucket`` applies the bucket count the warehouse was
        opened with, and requires ``tables`` to include every bucketed table.
        """
        if rebucket:
            self._ledger.buckets = self._wanted_buckets
        self._ledger.record([Load(table.name, Mode.DROP) for table in tables], step)
        names = {table.name for table in tables}
        for retired_loads in self._ledger.retired.values():
            self.discard(*(load for load in retired_loads if load.table in names))
        for name in names:
            self.spark.sql(f"DROP VIEW IF EXISTS {self._view(name)}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self._loads(name)}")
            self._declared.pop(name, None)

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table. Later commits do not change the result."""
        self.create(table)
        return self.spark.sql(self._select_statement(table))

    def read_load(self, load: Load) -> DataFrame:
        """Return the rows of one load, whether or not it is committed."""
        df = self.spark.table(self._loads(load.table)).filter(
            col("load_id") == load.load_id
        )
        return df.select(*self._declared[load.table].columns)

    def files(self, table: Table) -> dict[str, int]:
        """Return the path and size in bytes of each active file in an unpartitioned table."""
        sizes = self._all_files(table)
        active_paths = self._shown(table, sizes)
        return {path: size for path, size in sizes.items() if path in active_paths}

    def unused_files(self, table: Table) -> dict[str, int]:
        """Return the path and size in bytes of each dropped, superseded or uncommitted file."""
        sizes = self._all_files(table)
        active_paths = self._shown(table, sizes)
        return {path: size for path, size in sizes.items() if path not in active_paths}

    def read_files(self, table: Table, paths: Iterable[str] | None = None) -> DataFrame:
        """Read ``paths``, by default the table's :meth:`files`, and add ``FILE_COLUMN``."""
        paths = self.files(table) if paths is None else paths
        df = self.spark.read.schema(table.ddl).parquet(*paths)
        return df.select(*table.columns, col("_metadata.file_name").alias(FILE_COLUMN))

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that can reference the tables created so far by unqualified name."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each of ``tables``."""
        return union_all(
            self.read(table).selectExpr(
                f"{_quote_literal(table.name)} AS table_name", "count(*) AS row_count"
            )
            for table in tables
        )

    def properties(self, table: Table) -> dict[str, str]:
        """Return the table properties stored in the catalog."""
        self.create(table)
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._loads(table.name)}").collect()
        )

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        mode: Mode = Mode.APPEND,
        *,
        columns: Sequence[str] | None = None,
        replace_where: Column | None = None,
        arranged: bool = False,
    ) -> Load:
        """Validate ``rows``, cast them to the table's schema and write an uncommitted load.

        Args:
            table: The target table.
            rows: Matched to the table's columns by name, or by position to ``columns`` if given.
            mode: The write mode, which determines how the commit affects existing rows.
            columns: The insert's column list.
            replace_where: With ``Mode.REPLACE_PARTITIONS``, a predicate on the partition columns.
                Matching partitions are overwritten even if ``rows`` has no data for them.
            arranged: Whether ``rows`` are already partitioned for writing.

        Raises:
            LoadRefused: A required column contains a null, or a check within ``rows`` fails.
        """
        self.create(table)
        latest_load = self._ledger.contents[table.name].latest
        next_key = latest_load.next_key if latest_load else 0
        rows = self._prepare(
            table, rows.toDF(*columns) if columns else rows, next_key, arranged
        )

        folder = storage.create_unique_folder(
            self.spark, f"{self.location}/{table.name}/load_id="
        )
        load_id = _parse_load_id(folder)
        # Spark's inserts into one table share a staging directory, so they must be serialized.
        with self._inserting.setdefault(
            table.name, threading.Lock()
        ), raising_refusals():
            rows.sparkSession.sql(self._insert_statement(table, load_id), rows=rows)

        written_partitions = (
            self._partition_values(table, load_id) if table.partitioned_by else []
        )
        cleared_partitions = (
            []
            if replace_where is None
            else self._partitions_where(table, replace_where)
        )
        if table.generated_key:
            staged_df = self.read_load(Load(table.name, mode, load_id))
            next_key = max(
                next_key, staged_df.agg(F.max(table.key) + 1).first()[0] or 0
            )
        return Load(
            table.name, mode, load_id, written_partitions, cleared_partitions, next_key
        )

    def stage_all(self, *writes: Write) -> list[Load]:
        """Run :meth:`stage` for several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.stage, *write) for write in writes)
        )

    def in_place_of(self, load: Load, paths: Iterable[str]) -> Load:
        """Return a copy of an append ``load`` that supersedes the files in ``paths`` on commit."""
        paths = set(paths)
        superseded_files = [_parse_load_id(path).split("/") for path in sorted(paths)]
        retained_paths = self.files(self._declared[load.table]).keys() - paths
        retained_load_ids = {
            _parse_load_id(path).split("/")[0] for path in retained_paths
        }
        affected_load_ids = {load_id for load_id, _ in superseded_files}
        if names := [
            (name,)
            for load_id, name in superseded_files
            if load_id in retained_load_ids
        ]:
            manifest_df = self.spark.createDataFrame(
                names, f"{FILE_COLUMN} string"
            ).repartition(1)
            manifest_df.write.parquet(f"{self._lists_folder}/{load.load_id}")
        return dataclasses.replace(
            load,
            merged=sorted(affected_load_ids - retained_load_ids),
            superseded=[
                f"{load_id}/{load.load_id}"
                for load_id in sorted(affected_load_ids & retained_load_ids)
            ],
        )

    def commit(self, *loads: Load, step: str | None = None) -> None:
        """Atomically publish ``loads`` and mark ``step`` complete."""
        if len({load.table for load in loads}) < len(loads):
            raise ValueError("a commit takes one load per table")
        with self._changing:
            self._ledger.record(loads, step)
            for load in loads:
                self._publish(self._declared[load.table])
            self.discard(
                *self._ledger.retired.pop(self._ledger.commits - GRACE_COMMITS, ())
            )

    def append(
        self, table: Table, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> Load:
        """Atomically append ``rows`` to the table."""
        load = self.stage(table, rows, columns=columns)
        self.commit(load)
        return load

    def append_all(self, *writes: tuple[Table, DataFrame]) -> None:
        """Append rows to several tables in one commit."""
        self.commit(*self.stage_all(*writes))

    def replace(self, table: Table, rows: DataFrame) -> Load:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        load = self.stage(table, rows, Mode.REPLACE)
        self.commit(load)
        return load

    def compact(self, table: Table, file_bytes: int = 64 * 2**20) -> None:
        """Compact loads smaller than ``file_bytes`` per bucket, preserving rows and keys."""
        self.create(table)
        small_load_ids = [
            load.load_id
            for load in self._ledger.contents[table.name].loads.values()
            if storage.size(self.spark, self.folder(load)) < file_bytes * self.buckets
        ]
        if len(small_load_ids) > 1:
            df = self.spark.sql(self._select_statement(table, small_load_ids))
            self.commit(
                dataclasses.replace(self.stage(table, df), merged=small_load_ids)
            )

    def discard(self, *loads: Load) -> None:
        """Delete the files of loads that this run wrote and that no table references."""
        for load in loads:
            is_active = load.load_id in self._ledger.contents[load.table].loads
            if storage.is_owned_folder(self.folder(load)) and not is_active:
                self.spark.sql(
                    f"ALTER TABLE {self._loads(load.table)} "
                    f"DROP IF EXISTS PARTITION (load_id = '{load.load_id}')"
                )
                storage.remove_owned_folder(self.spark, self.folder(load))

    def discard_files(self, table: Table, paths: Iterable[str]) -> list[str]:
        """Delete the unreferenced files in ``paths`` that this run wrote, and return the rest."""
        paths = list(paths)
        active_paths = self._shown(table, paths)
        retained_paths = [
            path
            for path in paths
            if path in active_paths or not storage.remove_owned_file(self.spark, path)
        ]
        self.spark.catalog.refreshTable(self._loads(table.name))
        return retained_paths

    def discard_unfinished(self) -> None:
        """Run :meth:`discard` on loads that were never committed. No write may be in progress."""
        retired_load_ids = {
            load.load_id for loads in self._ledger.retired.values() for load in loads
        }
        for folder in self.unused_folders():
            table_name = folder.split("/")[-2]
            if (
                table_name in self._declared
                and _parse_load_id(folder) not in retired_load_ids
            ):
                self.discard(Load(table_name, Mode.APPEND, _parse_load_id(folder)))

    def folder(self, load: Load) -> str:
        """Return the folder containing a load's files."""
        return f"{self.location}/{load.table}/load_id={load.load_id}"

    def unused_folders(self) -> list[str]:
        """List folders of dropped, replaced and uncommitted loads, which an operator may delete."""
        active_load_ids = {
            load_id
            for contents in self._ledger.contents.values()
            for load_id in contents.loads
        }
        folders = storage.glob_paths(self.spark, f"{self.location}/*/load_id=*")
        return [
            folder
            for folder in folders
            if _parse_load_id(folder) not in active_load_ids
        ]

    def report_unused(self) -> dict[str, int]:
        """Log a warning for each of :meth:`unused_folders` and return their sizes in bytes."""
        sizes = {
            folder: storage.size(self.spark, folder) for folder in self.unused_folders()
        }
        for folder, size in sizes.items():
            logger.warning(
                "%s is in no table, and its %d bytes may be cleared", folder, size
            )
        return sizes

    def _all_files(self, table: Table) -> dict[str, int]:
        if table.partitioned_by:
            raise ValueError(f"{table.name} is replaced by partitions, not by files")
        self.create(table)
        return storage.get_file_sizes(self.spark, f"{self.location}/{table.name}")

    def _shown(self, table: Table, paths: Iterable[str]) -> set[str]:
        loads = self._ledger.contents[table.name].loads
        committed_paths = {
            path for path in paths if _parse_load_id(path).rpartition("/")[0] in loads
        }
        if committed_paths and (superseded_sql := self._superseded_statement(table)):
            superseded_names = {
                name for (name,) in self.spark.sql(superseded_sql).collect()
            }
            return {
                path
                for path in committed_paths
                if file_name(path) not in superseded_names
            }
        return committed_paths

    def _superseded_statement(self, table: Table) -> str:
        """Return a query for the table's superseded file names, or an empty string if none."""
        names = set().union(*self._ledger.contents[table.name].superseded.values())
        files = {name for name in names if name.endswith(".parquet")}
        sources = (
            [f"VALUES {_quote_literals(sorted(files))} AS named ({FILE_COLUMN})"]
            if files
            else []
        )
        if manifests := ",".join(sorted(names - files)):
            sources.append(
                f"parquet.`{self._lists_folder.replace('`', '``')}/{{{manifests}}}`"
            )
        return " UNION ALL ".join(
            f"SELECT {FILE_COLUMN} FROM {source}" for source in sources
        )

    def _view(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _loads(self, name: str) -> str:
        return f"`{self.database}`.`{name}_loads`"

    def _open_database(self) -> None:
        # DROP DATABASE deletes the database's folder, so use one that holds no data.
        database_location = f"{self.location}/catalog"
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                f"CREATE DATABASE `{self.database}` LOCATION {_quote_literal(database_location)}"
            )
            return
        existing_location = dict(
            self.spark.sql(f"DESCRIBE DATABASE `{self.database}`").collect()
        )["Location"]
        if database_location not in (existing_location, unquote(existing_location)):
            raise ValueError(
                f"database {self.database} is in use for {existing_location}"
            )

    def _create_statement(self, table: Table) -> str:
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self._loads(table.name)} ({table.ddl}, load_id string)",
            "USING parquet",
            f"PARTITIONED BY ({_quote_identifiers(['load_id', *table.partitioned_by])})",
            f"LOCATION {_quote_literal(f'{self.location}/{table.name}')}",
        ]
        if table.distributed_by:
            sort_clause = f"SORTED BY (`{table.sorted_by}`) " if table.sorted_by else ""
            clauses += [
                f"CLUSTERED BY (`{table.distributed_by}`) {sort_clause}INTO {self.buckets} BUCKETS"
            ]
        if table.properties:
            pairs = (
                f"'{name}' = '{value}'" for name, value in table.properties.items()
            )
            clauses += [f"TBLPROPERTIES ({', '.join(pairs)})"]
        return " ".join(clauses)

    def _prepare(
        self, table: Table, rows: DataFrame, next_key: int, arranged: bool
    ) -> DataFrame:
        should_generate_key = table.generated_key and table.key not in rows.columns
        input_columns = table.supplied if should_generate_key else list(table.columns)
        rows = conform_to_schema(
            rows, {name: table.columns[name] for name in input_columns}
        )
        rows = require_not_null(
            rows, [name for name in input_columns if name in table.required]
        )
        rows = rows if arranged else table.arrange(rows, self.buckets)
        if should_generate_key:
            # Generate keys in the write task, after the last shuffle, so retries can't repeat one.
            rows = rows.withColumn(table.key, monotonically_increasing_id() + next_key)
        return rows

    def _insert_statement(self, table: Table, load_id: str) -> str:
        partition_spec = ", ".join(
            [f"load_id = '{load_id}'", *(f"`{name}`" for name in table.partitioned_by)]
        )
        data_columns = [
            name for name in table.columns if name not in table.partitioned_by
        ]
        return (
            f"INSERT INTO {self._loads(table.name)} PARTITION ({partition_spec}) "
            f"SELECT {_quote_identifiers([*data_columns, *table.partitioned_by])} FROM {{rows}}"
        )

    def _partition_values(self, table: Table, load_id: str) -> list[str]:
        query = f"SHOW PARTITIONS {self._loads(table.name)} PARTITION (load_id = '{load_id}')"
        paths = [path for (path,) in self.spark.sql(query).collect()]
        return [
            "/".join(part.split("=")[1] for part in path.split("/")[1:])
            for path in paths
        ]

    def _partitions_where(self, table: Table, condition: Column) -> list[str]:
        loads = self._ledger.contents[table.name].loads.values()
        partition_literals = _quote_literals(
            {partition for load in loads for partition in load.written}
        )
        if not partition_literals:
            return []
        column_exprs = (
            f"try_cast(split_part(part, '/', {position}) AS {table.columns[name]}) AS `{name}`"
            for position, name in enumerate(table.partitioned_by, start=1)
        )
        query = f"SELECT part, {', '.join(column_exprs)} FROM VALUES {partition_literals} AS stored (part)"
        matching_df = self.spark.sql(query).filter(condition).select("part")
        return [partition for (partition,) in matching_df.collect()]

    def _select_statement(
        self, table: Table, load_ids: Sequence[str] | None = None
    ) -> str:
        contents = self._ledger.contents[table.name]
        predicate = (
            f"load_id IN ({_quote_literals(load_ids or contents.loads)})"
            if contents.loads
            else "false"
        )
        replaced_partitions = [
            f"{load_id}/{part}"
            for load_id, parts in contents.replaced.items()
            for part in parts
        ]
        if replaced_partitions:
            partition_exprs = ", ".join(
                f"string(`{name}`)" for name in table.partitioned_by
            )
            predicate += f" AND concat_ws('/', load_id, {partition_exprs}) NOT IN ({_quote_literals(sorted(replaced_partitions))})"
        source_sql = f"{self._loads(table.name)} WHERE {predicate}"
        if superseded_sql := self._superseded_statement(table):
            # Broadcast the file names to preserve the table's bucketing and sort order.
            source_sql = (
                f"(SELECT *, _metadata.file_name AS _file FROM {source_sql}) AS stored LEFT ANTI JOIN "
                f"(SELECT /*+ BROADCAST */ * FROM ({superseded_sql})) AS gone "
                f"ON stored._file = gone.{FILE_COLUMN}"
            )
        return f"SELECT {_quote_identifiers(table.columns)} FROM {source_sql}"

    def _publish(self, table: Table) -> None:
        view = self._view(table.name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {self._select_statement(table)}"
        )
