"""Top-k per group, sequential ids and prefix sums without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from playmart.scratch import materialize, register_projection


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, with a 1-based rank in ``place``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per partition before the shuffle,
    so a skewed group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def one_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def with_sequential_id(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[Column | str],
    seed: int = 0,
    step: int = 1,
) -> DataFrame:
    """Prepend ``id_col`` with the values ``seed``, ``seed + step``, ... in ``order_by`` order.

    Rows are sorted into range partitions and materialized with an id that is consecutive within
    each partition. One offset per partition then makes the ids globally consecutive. Ties are
    broken by source partition id, so even duplicate rows can span several partitions.
    """
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        ),
        "numbered",
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )

    offsets = {}
    preceding_rows = 0
    for partition_id, row_count, min_serial in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - min_serial
        preceding_rows += row_count

    row_index = col("_serial") + _lookup_by_range(offsets)
    return register_projection(
        partitioned,
        partitioned.select((seed + row_index * step).alias(id_col), *df.columns),
    )


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, weight_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Append ``output_col`` with the sum of the integer ``weight_col`` over all preceding rows.

    Like :func:`with_sequential_id`, this works within range partitions and adds one offset per
    partition. Rows should be unique on ``order_by``. The result is backed by a scratch table that
    the caller may discard.
    """
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn(output_col, F.sum(weight_col).over(window) - col(weight_col)),
        "totals",
    )
    offsets = {}
    running_total = 0
    for partition_id, subtotal in sorted(
        partitioned.groupBy("_range").agg(F.sum(weight_col)).collect()
    ):
        offsets[partition_id] = running_total
        running_total += subtotal
    return register_projection(
        partitioned,
        partitioned.withColumn(
            output_col, col(output_col) + _lookup_by_range(offsets)
        ).drop("_range"),
    )


def _lookup_by_range(offsets: Mapping[int, int]) -> Column:
    dense_offsets = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    return from_json(lit(str(dense_offsets)), "array<bigint>")[col("_range")]
