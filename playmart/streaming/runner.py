"""Run streaming jobs against a warehouse, from live sources or by replaying stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from playmart import storage
from playmart.operators.joins import union_all
from playmart.operators.ranking import with_exclusive_prefix_sum
from playmart.scratch import discard, new_scratch_path
from playmart.session import cached, run_concurrently
from playmart.warehouse import Load, Warehouse
from playmart.warehouse.ledger import STREAM_STEP

# Stages the changes for one micro-batch and returns the loads to commit.
BatchJob = Callable[[Warehouse, DataFrame], Sequence[Load]]

DEFAULT_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class PushdownJob:
    """A batch job that declares its required ``columns`` and a SQL filter ``condition``.

    Spark does not push projections or filters from ``foreachBatch`` down to the source, so
    :func:`build_stream_writer` applies them to the stream itself.
    """

    apply: Callable[..., Sequence[Load]]
    columns: Sequence[str]
    condition: str

    def __call__(self, warehouse: Warehouse, rows: DataFrame) -> Sequence[Load]:
        return self.apply(warehouse, self.narrow(rows))

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Apply the job's projection and filter to ``rows``."""
        return rows.select(*self.columns).filter(self.condition)

    def given(self, **kwargs) -> PushdownJob:
        """Return a copy of the job with additional keyword arguments bound."""
        return replace(self, apply=partial(self.apply, **kwargs))


def with_pushdown(
    *columns: str, where: str = "true"
) -> Callable[[Callable], PushdownJob]:
    """Return a decorator that wraps a function in a :class:`PushdownJob`."""
    return lambda func: PushdownJob(func, columns, where)


def _apply_pushdown(rows: DataFrame, job: BatchJob) -> DataFrame:
    return job.narrow(rows) if isinstance(job, PushdownJob) else rows


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from ``folder`` in micro-batches of bounded size."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def read_log_stream(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the lines of JSON log files from ``folder``, without line numbers."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.text(folder, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path", "bigint(NULL) AS line_no", "value AS line_text"
    )


def read_song_stream(
    spark: SparkSession, folder: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream song files from ``folder``, each containing a single JSON object."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    files_df = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path", "value AS file_text")


def build_stream_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: BatchJob,
    compact_every: int = 100,
) -> DataStreamWriter:
    """Return a writer that runs ``job`` per micro-batch; the caller sets a trigger and starts it.

    Each batch is read once, and its loads are committed together with its batch ID. Spark retries
    the last batch on restart, and the retry is skipped if it was already committed. The checkpoint
    is stored in the warehouse under ``name``, so restarting with the same name resumes the stream.
    The small per-batch loads are compacted every ``compact_every`` batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = f"{STREAM_STEP}{name}/{batch_id}"
        if step not in warehouse.steps:
            with cached(batch_df):
                loads = job(warehouse, batch_df)
            warehouse.commit(*loads, step=step)
        if (batch_id + 1) % compact_every == 0:
            for table in warehouse.tables:
                warehouse.compact(table)

    writer = _apply_pushdown(stream_df, job).writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{warehouse.location}/streams/{name}")


def catch_up(
    stream_df: DataFrame, warehouse: Warehouse, name: str, job: BatchJob
) -> None:
    """Process all data that has arrived since the stream ``name`` last ran, then stop."""
    query = (
        build_stream_writer(stream_df, warehouse, name, job)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    table_paths: Sequence[str],
    schema: str,
    warehouse: Warehouse,
    job: BatchJob,
    num_parts: int = 3,
) -> None:
    """Stream the Parquet tables at ``table_paths`` through ``job`` in several micro-batches.

    Each table is split into ``num_parts`` equal parts regardless of file layout. The parts are
    pruned to the rows and columns the job needs and moved to a landing directory in storage order.
    The stream stops after each part and resumes from its checkpoint for the next. To stream files
    in place, use :func:`read_parquet_stream`.
    """
    spark = warehouse.spark
    landing_dirs = [new_scratch_path(spark, "inbox") for _ in table_paths]
    source_dfs = (spark.read.schema(schema).parquet(path) for path in table_paths)
    staging_dirs = run_concurrently(
        spark, *(partial(_write_in_parts, df, job, num_parts) for df in source_dfs)
    )
    for part in range(num_parts):
        for staging_dir, landing_dir in zip(staging_dirs, landing_dirs):
            storage.ensure_folder(spark, landing_dir)
            if storage.exists(spark, f"{staging_dir}/part={part}"):
                storage.rename(
                    spark, f"{staging_dir}/part={part}", f"{landing_dir}/{part}"
                )
        stream_df = union_all(
            read_parquet_stream(spark, landing_dir, schema)
            for landing_dir in landing_dirs
        )
        catch_up(stream_df, warehouse, "replay", job)


def _write_in_parts(rows: DataFrame, job: BatchJob, parts: int) -> str:
    """Write a scanned table to folders ``part=0``, ``part=1``, etc. and return their parent path.

    Each part is written separately from its own row range, because a single partitioned write would
    sort the rows.
    """
    path = new_scratch_path(rows.sparkSession, "parts")
    start_predicates = [*_part_start_predicates(rows, parts), lit(False)]

    def write_part(part: int) -> None:
        part_df = _apply_pushdown(
            rows.filter(start_predicates[part] & ~start_predicates[part + 1]), job
        )
        if not part_df.isEmpty():
            part_df.write.parquet(f"{path}/part={part}")

    run_concurrently(
        rows.sparkSession,
        *(partial(write_part, part) for part in range(len(start_predicates) - 1)),
    )
    return path


def _part_start_predicates(rows: DataFrame, parts: int) -> list[Column]:
    """Return one predicate per non-empty, equal-sized part, matching rows at or after its start."""
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    counts_df = rows.select(file_path.alias("file")).groupBy("file").count()
    offsets_df = with_exclusive_prefix_sum(counts_df, "before", "count", ["file"])
    rows_per_part = (offsets_df.agg(F.sum("count")).first()[0] or 0) // parts + 1
    part_starts = (
        offsets_df.withColumn("part", expr(f"explode(sequence(0L, {parts - 1}))"))
        .selectExpr(
            "part", "file", f"part * {rows_per_part} - before AS first", "count"
        )
        .filter("first >= 0 AND first < count")
        .collect()
    )
    discard(offsets_df)
    return [
        (file_path >= start_file)
        & ((file_path > start_file) | (row_index >= start_index))
        for _, start_file, start_index, _ in sorted(part_starts)
    ]
