"""Partition documents into byte-balanced shards with similar metadata, one per k-d tree leaf.

A *cell* is a range of shards and the documents assigned to it. Each level bisects every cell along
its widest dimension, at the exact weighted median. All cells share one distributed sort of narrow
rows per level, so no cell, source or group has to fit in a single task. Only Spark SQL is used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    crc32,
    element_at,
    length,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from playmart.llm.columns import restore_columns, row_key, set_aside, text_bytes
from playmart.operators.joins import spread_join
from playmart.operators.ranking import with_sequential_id, with_exclusive_prefix_sum
from playmart.scratch import (
    discard,
    materialize,
    replace_materialized,
    register_projection,
)

ID_BYTES = 8
MAX_SHARDS = 2**20
"""Maximum shard count. Bounds the size of the broadcast tables, which hold a few numbers per shard."""


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = 2**30,
    max_group_fraction: float = 0.02,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``key``.

    A document's size is its UTF-8 length plus ``ID_BYTES``. The shard count is ``shards`` if given,
    otherwise derived from ``target_bytes``. Slots are numbered from 0 in id order. Numeric
    ``dimensions`` are scaled by their range; others are hashed, which co-locates equal values.

    Duplicate texts go to the same shard, unless their total size exceeds both the largest document
    and ``max_group_fraction`` of a shard. No shard deviates from the mean size by more than the
    greater of those two.

    A null text is treated as empty, and a null or non-finite number as 0. Ties are broken by the
    other dimensions, the text and the id, so even identical rows are distributed evenly. Duplicate
    rows each get their own slot, and null ids sort last. Other columns are ignored. Empty input
    produces an empty result.
    """
    content = text_bytes(text)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    size = length(content).cast("bigint") + ID_BYTES
    df = docs.select(row_key(id_column, text), size, crc32(content), *dimensions)
    df = df.toDF("key", "size", "text_crc32", *axes)
    df = df.withColumns({axis: _coordinate(df.schema[axis]) for axis in axes})
    df = materialize(df.withColumn("serial", monotonically_increasing_id()), "metadata")

    total_bytes, max_doc_bytes, *axis_ranges = df.agg(
        F.sum("size"), F.max("size"), *map(_width, axes)
    ).first()
    total_bytes = total_bytes or 0
    shards = max(math.ceil(total_bytes / target_bytes), 1) if shards is None else shards
    if not axes or not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"sharding needs a dimension and from 1 to {MAX_SHARDS} shards"
        )
    max_group_bytes = max(max_doc_bytes or 0, max_group_fraction * total_bytes / shards)
    df = replace_materialized(df, _with_placement_unit(df, max_group_bytes), "rows")

    cells = materialize(
        df.groupBy("unit")
        .agg(F.sum("size").alias("size"), F.min(struct(*axes)).alias("point"))
        .selectExpr("unit", "size", "point.*", "0 AS shard", f"{shards} AS shards"),
        "cells",
    )
    for _ in range((shards - 1).bit_length()):
        cells = _bisect_cells(cells, dict(zip(axes, axis_ranges)), total_bytes / shards)

    assignments = spread_join(df, cells.select("unit", "shard"), ["unit"])
    assignments = assignments.select("key", "size", "text_crc32", "shard")
    numbered = with_sequential_id(assignments, "number", ["shard", "key"])
    discard(df, cells)
    shard_offsets = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    return numbered.join(broadcast(shard_offsets), "shard").selectExpr(
        "key.id AS doc_id",
        "size",
        "text_crc32",
        "shard",
        "number - first AS slot",
        "key",
    )


def write_shards(
    docs: DataFrame,
    manifest: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text: str = "text",
) -> None:
    """Write ``docs`` to the new folder ``path``, with one Parquet file per shard, in slot order.

    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    key_window = Window.partitionBy("key")
    slots = manifest.select("key", "shard", "slot")
    slots = slots.withColumn(
        "copy", row_number().over(key_window.orderBy("shard", "slot"))
    )
    df = set_aside(docs, key=row_key(id_column, text))
    df = df.withColumn("copy", row_number().over(key_window.orderBy("key")))
    sharded = restore_columns(df.join(slots, ["key", "copy"]), docs, "shard", "slot")
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _coordinate(field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType):
        return F.hash(field.name).cast("double")
    value = col(field.name).cast("double")
    return when(F.abs(value) < math.inf, value).otherwise(0.0)


def _width(axis: str) -> Column:
    return F.max(axis) - F.min(axis)


def _with_placement_unit(df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add an indivisible ``unit``: a group of duplicate texts, or one row of an oversized group."""
    df = df.withColumn("text_hash", col("key.text_hash"))
    groups = df.groupBy("text_hash").agg(
        (F.sum("size") > max_group_bytes).alias("heavy")
    )
    unit = struct(
        "text_hash", when(col("heavy"), struct("key.id", "serial")).alias("row")
    )
    return spread_join(df, groups.filter("heavy"), ["text_hash"], "left").withColumn(
        "unit", unit
    )


def _bisect_cells(
    cells: DataFrame, axis_ranges: dict[str, float | None], shard_bytes: float
) -> DataFrame:
    """Split every cell in two, replacing the table of units with that of the next tree level.

    ``shard`` is a cell's first shard and ``shards`` is its shard count. Each split targets a
    multiple of ``shard_bytes`` in the global sort order, so errors do not accumulate.
    """
    widths = array(
        *(
            _width(axis) / (global_range or 1)
            for axis, global_range in axis_ranges.items()
        )
    )
    widest_axis = array_position(widths, array_max(widths)).cast("int")
    split_axes = cells.groupBy("shard").agg(widest_axis.alias("widest"))
    projected = cells.join(broadcast(split_axes), "shard").select(
        *cells.columns, element_at(array(*axis_ranges), col("widest")).alias("along")
    )
    prefix_sums = with_exclusive_prefix_sum(
        projected, "before", "size", ["shard", "along", *axis_ranges, "unit"]
    )
    discard(cells)

    left_shards = shiftright("shards", 1)
    split_shard = col("shard") + left_shards
    is_left = (left_shards > 0) & (
        col("before") + col("size") / 2 < split_shard * shard_bytes
    )
    child_columns = {
        "shard": when(is_left, col("shard")).otherwise(split_shard),
        "shards": when(is_left, left_shards).otherwise(col("shards") - left_shards),
    }
    return register_projection(
        prefix_sums, prefix_sums.withColumns(child_columns).drop("along", "before")
    )
