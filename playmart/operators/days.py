"""Find the days affected by new rows and build filters that prune all other days from scans.

Days are integers counted from the Unix epoch, because Python's date range is narrower than Spark's
and a single out-of-range timestamp must not fail a job. ``None`` represents a null date.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, unix_date

from playmart.functions.calendar import DAY_MS

_MAX_PUSHED_RANGES = 32


def collect_distinct_days(df: DataFrame, *date_cols: Column | str) -> set[int | None]:
    """Collect the distinct epoch days in ``date_cols``. The date range bounds the result size."""
    days = df.select(explode(array(*map(unix_date, date_cols))))
    return {day for (day,) in days.distinct().collect()}


def day_partition_filter(date_sql: str, days: Iterable[int | None]) -> Column:
    """Build a partition-pruning filter that matches a date column or SQL expression to ``days``."""
    days = set(days)
    in_list = ", ".join(f"date_from_unix_date({day})" for day in sorted(days - {None}))
    predicate = f"{date_sql} IN ({in_list})" if in_list else "false"
    return expr(f"{predicate} OR {date_sql} IS NULL" if None in days else predicate)


def day_range_filter(
    time_col: str,
    days: Iterable[int | None],
    from_epoch_ms: Callable[[Column], Column] = lit,
) -> Column:
    """Build a Parquet pushdown filter that keeps all rows whose ``time_col`` falls on ``days``.

    If the days form more than 32 contiguous ranges, the closest ranges are merged to keep the
    filter small, so it also matches the days between them.

    Args:
        time_col: Name of the column to filter on.
        days: UTC epoch days.
        from_epoch_ms: Converts epoch milliseconds to the type of ``time_col``, if it differs.
    """
    days = set(days)
    starts = sorted(day * DAY_MS for day in days - {None})
    predicates = [col(time_col).isNull() if None in days else lit(False)]
    if starts:
        gaps = [
            (prev + DAY_MS, curr)
            for prev, curr in pairwise(starts)
            if curr > prev + DAY_MS
        ]
        widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : _MAX_PUSHED_RANGES - 1
        ]
        bounds = sorted(
            [starts[0], *(ts for gap in widest_gaps for ts in gap), starts[-1] + DAY_MS]
        )
        predicates += [
            col(time_col).between(from_epoch_ms(lit(low)), from_epoch_ms(lit(high - 1)))
            for low, high in zip(bounds[::2], bounds[1::2])
        ]
    return reduce(operator.or_, predicates)
