"""Remove byte ranges from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from playmart.llm.columns import (
    bind_once,
    restore_columns,
    row_key,
    set_aside,
    text_bytes,
)

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_MAX_UTF8_CHAR_BYTES = 4


def remove_byte_ranges(
    docs: DataFrame, ranges: DataFrame, id_column: str, text: str
) -> DataFrame:
    """Remove ``ranges`` (``key``, ``start``, ``end``) from the texts in ``docs``.

    ``key`` is the :func:`row_key`. Offsets are zero-based UTF-8 byte offsets, with ``end``
    exclusive. Adds ``removed_spans`` (the merged ranges), ``kept_bytes`` (the remaining bytes) and
    ``kept_text`` (the characters left fully intact, or null for a null text).
    """
    df = (
        set_aside(docs, key=row_key(id_column, text), text=text)
        .join(maximal_spans(ranges), "key", "left")
        .withColumn("removed_spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))
    )
    content = text_bytes("text")
    removed_spans = col("removed_spans")
    remaining_text = bind_once(
        content,
        lambda data: _remove_spans(
            data, _align_to_char_boundaries(data, removed_spans)
        ),
    )
    df = df.withColumns(
        {
            "kept_bytes": bind_once(
                content, lambda data: _remove_spans(data, removed_spans)
            ).cast("binary"),
            "kept_text": when(isnotnull("text"), remaining_text),
        }
    )
    return restore_columns(df, docs, "removed_spans", "kept_bytes", "kept_text")


def maximal_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``ranges`` into a sorted ``spans`` array for each ``key``."""
    grouped = ranges.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    return grouped.select("key", _merge_ranges(col("ranges")).alias("spans"))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge ranges by sorting their starts and ends independently.

    A new span begins wherever a start is greater than the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(
                get(bounds, i)["start"] > get(bounds, i - 1)["end"], lit(True)
            )

        starts = F.filter(bounds, lambda _, i: has_gap_before(i))["start"]
        ends = F.filter(bounds, lambda _, i: has_gap_before(i + 1))["end"]
        return zip_with(starts, ends, _span)

    bounds = zip_with(sort_array(ranges["start"]), sort_array(ranges["end"]), _span)
    return bind_once(bounds, merge_sorted).cast(_SPANS_SCHEMA)


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        candidates = [offset + step * i for i in range(_MAX_UTF8_CHAR_BYTES)]
        continuation_flags = [
            substring(data, pos + 1, 1).between(b"\x80", b"\xbf") for pos in candidates
        ]
        boundaries = (
            when((pos == 0) | ~is_continuation, pos)
            for pos, is_continuation in zip(candidates, continuation_flags)
        )
        return coalesce(*boundaries, offset)

    return transform(
        spans,
        lambda s: _span(find_boundary(s["start"], -1), find_boundary(s["end"], 1)),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    parts = zip_with(
        starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return concat_ws("", parts)
