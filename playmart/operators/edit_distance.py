"""An exact edit distance join that avoids comparing all pairs of strings.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one segment unchanged and
near its original position. Only strings that share such a segment are compared (Li, Deng, Wang and
Feng, "Pass-Join", 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr, levenshtein


def edit_distance_join(
    left: DataFrame,
    left_col: str,
    right: DataFrame,
    right_col: str,
    join_keys: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join rows with equal ``join_keys`` and strings within ``max_edits``, adding ``distance``.

    A pair appears once per shared segment, so callers must deduplicate or aggregate the result.
    """
    num_segments = max_edits + 1
    offsets = range(-max_edits, max_edits + 1)
    # At least one unchanged segment has no more edits than segments on each side of it.
    probes = [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(num_segments)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
    right_probes = [(0, segment, 0) for segment in range(num_segments)]
    distance = levenshtein(left_col, right_col, max_edits)
    return (
        left.withColumn("_piece", explode(_signatures(left_col, probes, num_segments)))
        .join(
            right.withColumn(
                "_piece", explode(_signatures(right_col, right_probes, num_segments))
            ),
            [*join_keys, "_piece"],
        )
        .withColumn("distance", distance)
        .filter(col("distance") >= 0)
        .drop("_piece")
    )


def _signatures(
    text_col: str, probes: Sequence[tuple[int, int, int]], num_segments: int
) -> Column:
    """Return the distinct substring hashes for the ``(length_diff, segment, shift)`` probes.

    Segment bounds are computed for a string shorter by ``length_diff``, then offset by ``shift``.
    """
    structs = ", ".join(
        f"struct({d} AS growth, {i} AS piece, {s} AS shift)" for d, i, s in probes
    )
    length = f"(length(`{text_col}`) - probe.growth)"
    start = f"int({length} * probe.piece div {num_segments})"
    end = f"int({length} * (probe.piece + 1) div {num_segments})"
    substring = f"substring(`{text_col}`, {start} + probe.shift + 1, {end} - {start})"
    signature = f"xxhash64({length}, probe.piece, {substring})"
    return array_distinct(expr(f"transform(array({structs}), probe -> {signature})"))
