"""Deduplication of incoming rows against existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, xxhash64

from playmart.operators.joins import split_by_bloom_filter, spread_join


def exclude_existing_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that are not in ``existing``, keeping duplicates among them.

    ``existing`` must contain every column of ``incoming``. Values are compared as in ``distinct``:
    null equals null and NaN equals NaN.
    """
    row_struct = struct(*incoming.columns).alias("row")
    new_rows = spread_join(
        incoming.select(row_struct),
        existing.select(row_struct).distinct(),
        ["row"],
        "left_anti",
    )
    return new_rows.select("row.*")


def exclude_existing_rows_by_hash(
    incoming: DataFrame, existing: DataFrame, *, once: bool = False
) -> DataFrame:
    """Like :func:`exclude_existing_rows`, but optimized for wide rows that are cheap to rescan.

    Rows whose hash is known to be unique have only that hash shuffled. The rest are compared by
    value, so hash collisions never drop a row. If ``once`` is true, duplicates within ``incoming``
    are also removed.
    """
    columns = incoming.columns
    incoming, existing = (
        df.select(*columns, xxhash64(*columns).alias("_hash"))
        for df in (incoming, existing)
    )
    hashes = incoming.select("_hash").union(existing.select("_hash"))
    duplicate_hashes = hashes.groupBy("_hash").count().filter("count > 1")
    candidates, unique_rows = (
        df.drop("_hash")
        for df in split_by_bloom_filter(incoming, duplicate_hashes, ["_hash"])
    )
    existing_candidates, _ = split_by_bloom_filter(
        existing, duplicate_hashes, ["_hash"]
    )
    return unique_rows.union(
        exclude_existing_rows(
            candidates.distinct() if once else candidates, existing_candidates
        )
    )
