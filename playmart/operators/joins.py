"""Join helpers for skewed keys and small dimension tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 64 * 2**20
_FIELD_BYTES = 16
_BLOOM_WORD_BITS = 20
_ROWS_PER_SALT = 20_000


def spread_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can split hot keys across tasks.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup table just aggregated by the join keys
    violates the first condition, and grouping the result by them violates the second. Adding a
    hash of the keys to the join condition satisfies both. Spark still broadcasts a side that is
    small at runtime. Key types must match on both sides.
    """
    projection = ("*", f"xxhash64({', '.join(f'`{key}`' for key in keys)}) AS _route")
    joined = rows.selectExpr(*projection).join(
        lookup.selectExpr(*projection), ["_route", *keys], how
    )
    return joined.drop("_route")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys in ``rows``.

    AQE splits a partition only once its compressed size is large, by which point wide rows need
    many times that much memory to sort. This join counts the keys first, at the cost of an extra
    scan, and replicates a hot key's ``lookup`` rows for each salt value. Key types must match on
    both sides.
    """
    hot_keys = (
        rows.groupBy(xxhash64(*keys).alias("_hot"))
        .agg(ceil(count("*") / _ROWS_PER_SALT).alias("_shares"))
        .filter("_shares > 1")
    )
    salt_count = coalesce("_shares", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), xxhash64(*keys) == col("_hot"), "left")
        return joined.select(*df.columns, salt.alias("_share"))

    salted_rows = with_salt(rows, pmod(xxhash64(*rows.columns), salt_count))
    salted_lookup = with_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_rows.join(salted_lookup, [*keys, "_share"], how).drop("_share")


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``lookup``.

    ``rows`` is not shuffled. Each lookup key sets one bit in a broadcast Bloom filter of up to
    about a million words. The false positive rate grows with the number of keys, but rows with the
    same key always land in the same output. Key types must match on both sides.
    """
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)}) AS _mark"
    word_index = shiftrightunsigned("_mark", 64 - _BLOOM_WORD_BITS)
    bitmask = expr("shiftleft(1L, int(_mark & 63))")
    bloom_filter = (
        lookup.selectExpr(hash_expr)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    joined = rows.selectExpr("*", hash_expr).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) != 0
    temp_cols = ("_mark", *bloom_filter.columns)
    return joined.filter(might_match).drop(*temp_cols), joined.filter(
        ~might_match
    ).drop(*temp_cols)


def replicated(
    dimension: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a flat table if its measured size is within ``limit_bytes``.

    Size is measured on uncompressed values, which can be many times larger than the files on disk.
    A larger table is returned without the hint and uses a shuffle join.
    """
    varlen_cols = [
        name for name, sql_type in dimension.dtypes if sql_type in ("string", "binary")
    ]
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in varlen_cols),
        lit(_FIELD_BYTES * len(dimension.columns)).cast("bigint"),
    )
    total_bytes = dimension.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(dimension) if total_bytes <= limit_bytes else dimension


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
