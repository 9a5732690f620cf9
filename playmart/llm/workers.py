"""Utilities for running this package's Python code on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playmart import storage
from playmart.scratch import new_scratch_path

_ROWS_PER_SLICE = 256
_MAX_CACHE_KEY_LENGTH = 64

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors so it need not be installed there."""
    package_dir = Path(storage.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = storage.qualify_path(
        spark, new_scratch_path(spark, package_dir.name) + ".zip"
    )
    storage.create_file_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _iter_slices(columns: Iterable[pa.Array]) -> Iterator[list[list]]:
    columns = list(columns)
    for offset in range(0, len(columns[0]), _ROWS_PER_SLICE):
        yield [column.slice(offset, _ROWS_PER_SLICE).to_pylist() for column in columns]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting one small slice at a time."""
    for batch in batches:
        for values in _iter_slices(batch.columns):
            yield from zip(*values)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable,
    return_type: str,
    prepare: Callable | None = None,
) -> Callable[..., Column]:
    """Wrap the row-level ``func`` in an Arrow UDF with SQL type ``return_type``.

    ``prepare`` runs once per task, and its result is passed to ``func`` as the first argument.
    """
    ship_library(spark)
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        row_func = partial(func, prepare()) if prepare else func
        for columns in batches:
            for values in _iter_slices(
                columns if isinstance(columns, tuple) else [columns]
            ):
                yield pa.array(list(map(row_func, *values)), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in pushed-down filters.
    return arrow_udf(apply, sql_type).asNondeterministic()


class BoundedCache(dict):
    """Memoize ``compute`` for at most ``capacity`` short keys, with plain dict lookup speed.

    A full cache evicts its newest entries, because frequent words tend to be seen early.
    """

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[key] = value
        return value
