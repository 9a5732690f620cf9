"""Column profiling and distribution skew metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    pmod,
    struct,
    when,
)

_PROFILE_TYPES = ("string", "double", "bigint")


def _get_profile_type(sql_type: str) -> str:
    return "bigint" if sql_type == "int" else sql_type


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute row, null, exact distinct and empty-string counts and max string length per column.

    Supports string and numeric columns. All metrics derive from value counts computed in a single
    scan. Partial aggregation reduces low-cardinality columns and hot values before the shuffle.
    """

    def build_unpivot_expr(value_expr_fn) -> str:
        structs = (
            f"struct({index} AS place, "
            + ", ".join(
                f"{profile_type}({value_expr_fn(name) if profile_type == _get_profile_type(sql_type) else 'NULL'}) AS as_{profile_type}"
                for profile_type in _PROFILE_TYPES
            )
            + ")"
            for index, (name, sql_type) in enumerate(df.dtypes)
        )
        return f"inline(array({', '.join(structs)}))"

    if unsupported := [
        name
        for name, sql_type in df.dtypes
        if _get_profile_type(sql_type) not in _PROFILE_TYPES
    ]:
        raise ValueError(f"neither text nor number: {', '.join(unsupported)}")

    unpivoted = df.selectExpr(build_unpivot_expr(lambda name: f"`{name}`"))
    # Add a zero-count null row per column so that an empty table still reports every column.
    placeholders = df.sparkSession.sql(
        f"SELECT {build_unpivot_expr(lambda name: 'NULL')}, 0L AS count"
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns).count().unionByName(placeholders)
    )

    is_null = isnull("as_string") & isnull("as_double") & isnull("as_bigint")
    is_string = lit([sql_type == "string" for _, sql_type in df.dtypes])[col("place")]
    empty_count = F.sum(when(col("as_string") == "", col("count")).otherwise(0))
    return (
        value_counts.groupBy("place")
        .agg(
            lit(table_name).alias("table_name"),
            lit(df.columns)[col("place")].alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(is_string, empty_count).alias("empty_count"),
            F.max(length("as_string")).alias("max_chars"),
        )
        .drop("place")
    )


def measure_distribution_skew(
    df: DataFrame, columns: Sequence[str], num_buckets: int = 64
) -> DataFrame:
    """Measure hash bucket skew for each of ``columns`` as a candidate distribution key.

    ``skew`` is the ratio of the largest bucket size to the mean. It approximates the slowdown of a
    join on that column relative to an evenly distributed table.
    """
    bucket_assignments = (
        struct(
            lit(name).alias("column_name"),
            pmod(F.hash(name), lit(num_buckets)).alias("bucket"),
        )
        for name in columns
    )
    return (
        df.select(inline(array(*bucket_assignments)))
        .groupBy("column_name", "bucket")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("used_buckets"),
            F.max("count").alias("largest_bucket"),
        )
        .withColumn("skew", col("largest_bucket") * num_buckets / col("row_count"))
    )
