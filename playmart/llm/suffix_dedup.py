"""Exact substring deduplication using a depth-limited radix sort of suffixes.

A window is repeated exactly when two suffixes share their first ``window`` bytes. To distribute the
sort, a suffix's first radix digit is its window's *anchor* (minimizer): the minimum hash among the
window's fixed-length substrings. Identical windows have the same anchor, and adjacent windows
usually do, so suffixes are bucketed as *runs* of text instead of individually. As in any MSD radix
sort, a singleton bucket needs no further work, so its text is never extracted. Tasks sort the
remaining buckets by the windows' actual bytes, eight at a time.

A bucket too large for one task is repartitioned recursively using longer anchors, up to the full
window. Identical runs are aggregated into one row with a count, so very frequent passages do not
cause skew. Hashes are used only for partitioning; matches are always confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
)

from playmart.llm.arrays import run_start_mask, sliding_min
from playmart.llm.columns import bind_once, digest, row_key, text_bytes
from playmart.llm.spans import remove_byte_ranges, maximal_spans
from playmart.llm.workers import make_arrow_udf, iter_rows
from playmart.operators.joins import spread_join
from playmart.scratch import discard, materialize, replace_materialized

_DIGIT_BYTES = 8
_SUFFIXES_PER_SORT = 2**17
_WINDOWS_PER_SCAN = 2**15
_WINDOWS_PER_RUN = 2**10
_REACH_DIVISOR = 18
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)
_RUNS_SCHEMA = "array<struct<anchor: bigint, first: int, size: int, places: int>>"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 400,
    id_column: str = "doc_id",
    text: str = "text",
    bucket_runs: int = 512,
) -> DataFrame:
    """Remove every ``window``-byte substring that occurs more than once in ``docs``.

    All occurrences are removed, including the first. Matches are computed on the original input and
    may overlap or occur within one document, but never cross document boundaries. Adds the output
    columns of :func:`remove_byte_ranges`, overwriting existing columns with the same names.
    ``bucket_runs`` bounds per-task memory and does not affect the result.

    A null text is treated as empty, and a text shorter than ``window`` is unchanged. Texts are
    searched in full, regardless of length. Every row counts as an occurrence and is preserved, so
    duplicate rows are emptied rather than dropped. Ids may be null or duplicated. Empty input
    produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(
        row_key(id_column, text).alias("key"),
        text_bytes(text).alias("text"),
        lit(1).alias("copies"),
    )
    ranges = _find_repeated_ranges(texts, window, window - window // 4, bucket_runs)
    return remove_byte_ranges(docs, ranges, id_column, text)


def _find_repeated_ranges(
    texts: DataFrame, window: int, reach: int, bucket_runs: int
) -> DataFrame:
    """Return the byte ranges (``key``, ``start``, ``end``) of repeated windows in ``texts``.

    Each window's anchor is selected from ``reach`` candidate substrings.
    """
    occurrences = _shared_runs(texts.filter(length("text") >= window), window, reach)
    runs = occurrences.groupBy("anchor", "run").agg(F.sum("copies").alias("copies"))
    runs = runs.select(
        "anchor", digest("run").alias("key"), col("run").alias("text"), "copies"
    )
    skewed_anchors = materialize(
        occurrences.groupBy("anchor")
        .agg(count_distinct("run_key").alias("runs"))
        .filter((col("runs") > bucket_runs) & lit(reach > 1)),
        "crowded-anchors",
    )

    recursive_results = []
    if not skewed_anchors.isEmpty():
        skewed_runs = materialize(
            spread_join(runs, skewed_anchors, ["anchor"], "left_semi"), "crowded-runs"
        )
        recursive_results.append(
            _find_repeated_ranges(
                skewed_runs, window, max(reach // _REACH_DIVISOR, 1), bucket_runs
            )
        )
        discard(skewed_runs)
        runs = spread_join(runs, skewed_anchors, ["anchor"], "left_anti")

    run_ranges = (
        runs.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_sort_buckets, window=window), "key binary, start int, end int"
        )
    )
    for result in recursive_results:
        run_ranges = run_ranges.unionByName(
            maximal_spans(result).select("key", inline("spans"))
        )
    ranges = spread_join(
        occurrences, run_ranges.withColumnRenamed("key", "run_key"), ["run_key"]
    )
    ranges = ranges.selectExpr("key", "first + start AS start", "first + end AS end")
    ranges = materialize(ranges, "repeated-ranges")
    discard(occurrences, skewed_anchors, *recursive_results)
    return ranges


def _shared_runs(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once, along with their bytes."""
    cut_runs_udf = make_arrow_udf(
        texts.sparkSession, partial(cut_runs, window=window, reach=reach), _RUNS_SCHEMA
    )
    runs = materialize(
        texts.select("key", "copies", inline(cut_runs_udf("text"))), "runs"
    )
    shared_anchors = (
        runs.groupBy("anchor").agg(expr("sum(copies * places) AS n")).filter("n > 1")
    )
    candidate_runs = (
        spread_join(runs, shared_anchors, ["anchor"], "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("anchor", "first", "size")).alias("runs"))
    )

    def with_run_bytes(data: Column) -> Column:
        return transform(
            "runs",
            lambda r: r.withField("run", substring(data, r["first"] + 1, r["size"])),
        )

    occurrences = texts.join(candidate_runs, "key").select(
        "key", "copies", inline(bind_once("text", with_run_bytes))
    )
    return replace_materialized(
        runs, occurrences.withColumn("run_key", digest("run")), "shared-runs"
    )


@lru_cache(maxsize=4)
def _rolling_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    powers, inverse_powers = (
        np.full(count, base, np.uint64).cumprod() for base in bases
    )
    return powers, inverse_powers * np.uint64(_HASH_BASE)


def cut_runs(text: bytes, window: int, reach: int) -> list[tuple[int, int, int, int]]:
    """Split ``text`` into runs of consecutive windows that share an anchor.

    Each run is (anchor, start offset, size in bytes, anchor occurrence count). Identical windows
    have their anchor at the same relative offset, so a repeat requires two anchor occurrences.
    """
    anchor_width = window - reach + 1
    powers, inverse_powers = _rolling_hash_powers(_WINDOWS_PER_SCAN + window)
    data, runs = np.frombuffer(text, np.uint8), []
    for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_SCAN):
        block = data[block_start : block_start + _WINDOWS_PER_SCAN + window - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[anchor_width:] - prefix_sums[:-anchor_width]
        ) * inverse_powers[: len(prefix_sums) - anchor_width]

        packed_keys = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_min(packed_keys, reach)
        change_points = run_start_mask(minimizers).nonzero()[0]
        anchors = hashes[minimizers[change_points] & _POSITION_MASK].view(np.int64)
        run_starts = (
            run_start_mask(anchors) | run_start_mask(change_points // _WINDOWS_PER_RUN)
        ).nonzero()[0]

        window_bounds = [*change_points[run_starts].tolist(), len(minimizers)]
        anchor_bounds = [*run_starts.tolist(), len(change_points)]
        for i, anchor in enumerate(anchors[run_starts].tolist()):
            size = window_bounds[i + 1] - window_bounds[i] + window - 1
            runs.append(
                (
                    anchor,
                    block_start + window_bounds[i],
                    size,
                    anchor_bounds[i + 1] - anchor_bounds[i],
                )
            )
    return runs


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated ranges, batching small buckets into one sort without splitting any bucket."""
    runs, num_suffixes = [], 0
    for _, bucket in groupby(iter_rows(batches), itemgetter(0)):
        for run in bucket:
            runs.append(run)
            num_suffixes += len(run[2]) - window + 1
        if num_suffixes >= _SUFFIXES_PER_SORT:
            yield _find_repeats_in_runs(runs, window)
            runs, num_suffixes = [], 0
    if runs:
        yield _find_repeats_in_runs(runs, window)


def _find_repeats_in_runs(runs: list[tuple], window: int) -> pa.RecordBatch:
    anchors, keys, texts, copies = zip(*runs)
    sizes = np.array([len(text) for text in texts])
    run_indices = np.repeat(np.arange(len(runs)), sizes - window + 1)
    starts = np.arange(len(run_indices)) + run_indices * (window - 1)
    bucket_ids = run_start_mask(np.array(anchors)).cumsum()

    is_repeated = (np.array(copies) > 1)[run_indices]
    is_repeated[
        find_tied_suffixes(b"".join(texts), starts, bucket_ids[run_indices], window)
    ] = True

    starts = starts[is_repeated]
    run_indices = run_indices[is_repeated]
    is_range_start = run_start_mask(starts - np.arange(len(starts))) | run_start_mask(
        run_indices
    )
    offsets = (starts - (sizes.cumsum() - sizes)[run_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "key": pa.array(keys, pa.binary()).take(run_indices[is_range_start]),
            "start": offsets[is_range_start],
            "end": offsets[np.roll(is_range_start, -1)] + np.int32(window),
        }
    )


def find_tied_suffixes(
    data: bytes, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices of suffixes that share a ``depth``-byte prefix, in suffix sort order.

    ``groups`` holds ascending group ids for the first radix digit. Each pass sorts and splits the
    groups whose members differ in the next digit, then drops singleton groups.
    """
    digit_view = np.ndarray(len(data), "<u8", data + bytes(_DIGIT_BYTES), strides=(1,))
    order = np.arange(len(starts))
    starts = starts.copy()
    is_group_start = run_start_mask(groups)
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_view[offset:][starts].byteswap()
        digits >>= np.uint64(8 * max(offset + _DIGIT_BYTES - depth, 0))
        groups_to_split = groups[run_start_mask(digits) & ~is_group_start]
        if offset and not len(groups_to_split):
            continue
        indices = np.isin(groups, groups_to_split, kind="table").nonzero()[0]
        sorted_indices = indices[np.lexsort((digits[indices], groups[indices]))]
        for values in (order, starts, digits):
            values[indices] = values[sorted_indices]

        is_group_start |= run_start_mask(digits)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        order = order[is_tied]
        starts = starts[is_tied]
        is_group_start = is_group_start[is_tied]
        groups = is_group_start.cumsum()
    return order
