import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from playmart.llm import queries
from playmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_no_python_or_nested_loop,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_rows


def assert_balanced(rows, num_shards):
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    mean_size = shard_sizes.total() / num_shards
    tolerance = max(max(row.size for row in rows), 0.02 * mean_size)
    assert shard_sizes.keys() <= set(range(num_shards))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return tolerance


def test_query_balances_bytes_and_colocates_small_groups(spark, large_folder):
    texts = read_document_texts(large_folder)
    result = queries.shard_manifest(spark, large_folder)
    assert_no_python_or_nested_loop(result)
    assert (
        " ".join(t for _, t in result.dtypes)
        == "bigint bigint bigint string int bigint int"
    )
    rows = result.collect()
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in contents.items()
    )
    tolerance = assert_balanced(rows, 24)
    groups = defaultdict(list)
    for row in rows:
        groups[texts[row.doc_id]].append(row)
    for group in groups.values():
        assert (
            len({row.shard for row in group}) == 1
            or sum(row.size for row in group) > tolerance
        )


def test_partitions_grid_into_squares_of_target_size(spark):
    docs = spark.range(256).selectExpr(
        "id AS doc_id",
        "lpad(string(id), 12) AS text",
        "id % 16 AS x",
        "id div 16 * 1000 AS y",
    )
    manifest = assign_shards(docs, ["x", "y"], target_bytes=16 * 20)
    shard_extents = manifest.join(docs, "doc_id").groupBy("shard")
    shard_extents = shard_extents.agg(
        count("*"), F.max("x") - F.min("x"), F.max("y") - F.min("y")
    )
    assert to_sorted_rows(shard_extents) == [
        (shard, 16, 3, 3000) for shard in range(16)
    ]


def test_medians_are_weighted_by_bytes(spark):
    rows = [(n, str(n) * size) for n, size in enumerate([52, 12, 12, 12])]
    manifest = assign_shards(
        create_df(spark, "doc_id bigint, text string", rows), ["doc_id"], shards=2
    )
    assignments = manifest.select("doc_id", "shard", "slot")
    assert to_sorted_rows(assignments) == [(0, 0, 0), (1, 1, 0), (2, 1, 1), (3, 1, 2)]


def test_skewed_and_edge_case_rows_are_balanced_and_written_once(spark, tmp_path):
    rows = [(n, f"text {n}", "hot" if n % 2 else f"s{n}", float(n)) for n in range(300)]
    rows += [(7, "the same row", "hot", 1.0)] * 400
    rows += [
        (None, None, None, None),
        (301, "", "", math.nan),
        (302, "x" * 900, "s", math.inf),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, source string, score double", rows
    )
    docs = with_conflicting_columns(docs)
    manifest = assign_shards(docs, ["source", "score"], shards=5)
    assert_balanced(manifest.collect(), 5)
    repartitioned_manifest = assign_shards(
        docs.repartition(3), ["source", "score"], shards=5
    )
    assert to_sorted_rows(repartitioned_manifest.drop("key")) == to_sorted_rows(
        manifest.drop("key")
    )

    write_shards(docs, manifest, str(tmp_path / "shards"))
    files = [
        pq.ParquetFile(path).read()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(files) == 5 and sum(map(len, files)) == len(rows)
    assert all(file["slot"].to_pylist() == list(range(len(file))) for file in files)


def test_handles_empty_input_and_document_larger_than_shard(spark):
    docs = create_df(
        spark, "doc_id bigint, text string", [(1, "x" * 3_000_000), (2, "y")]
    )
    assert_balanced(assign_shards(docs, ["doc_id"], shards=3).collect(), 3)
    assert assign_shards(docs.limit(0), ["doc_id"], shards=2).isEmpty()
