"""File compaction, user erasure, and warehouse maintenance across commits and runs."""

import dataclasses
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart import storage
from playmart.plans import duckdb_sql, etl, upkeep
from playmart.plans import queries as plans
from playmart.plans.builds import store_star
from playmart.plans.star import StagedStar
from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME
from playmart.warehouse import Table, Warehouse, store
from tests import micro
from tests.support import assert_matches_sql, create_df, to_sorted_rows

NUMBERS_TABLE = Table("numbers", {"id": "bigint"}, distributed_by="id", sorted_by="id")


@pytest.fixture
def filled(spark, warehouse):
    """A populated warehouse with one file per event and a rejected record for user 2."""
    for event in [*micro.EVENTS, {**micro.EVENTS[1], "ts": None}]:
        warehouse.append(
            STAGING_EVENTS, create_df(spark, STAGING_EVENTS.columns, [event])
        )
    warehouse.append(
        STAGING_SONGS, create_df(spark, STAGING_SONGS.columns, micro.SONGS)
    )
    store_star(
        warehouse,
        StagedStar(warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)),
    )
    return warehouse


def find_files_with_user_two(root):
    def has_user(row):
        return row.get("user_id") == 2 or '"user_id":2' in row.get("record", "")

    paths = root.rglob("*.parquet")
    return {
        path
        for path in paths
        if any(map(has_user, pq.ParquetFile(path).read().to_pylist()))
    }


def test_compaction_preserves_rows_and_ids(spark, awkward_folder):
    result = plans.compact_small_loads(spark, awkward_folder)
    count_columns = ("files_before", "files_after")
    assert_matches_sql(
        result.drop(*count_columns), awkward_folder, duckdb_sql.NUMBERED_PLAYS
    )
    ((files_before, files_after),) = result.select(*count_columns).distinct().collect()
    assert files_after == store.MIN_BUCKETS < files_before


def test_compaction_merges_only_small_files_and_is_idempotent(spark, warehouse):
    skewed_df = spark.range(80_000).filter("pmod(hash(id), 4) = 0 OR id < 100")
    for df in (skewed_df, spark.range(-100, 0), spark.range(-100, 0)):
        warehouse.append(NUMBERS_TABLE, df)
    expected = to_sorted_rows(warehouse.read(NUMBERS_TABLE))
    sizes = warehouse.files(NUMBERS_TABLE)

    assert (
        upkeep.compact_small_files(warehouse, NUMBERS_TABLE, target_bytes=40_000) == 11
    )
    assert (
        upkeep.compact_small_files(warehouse, NUMBERS_TABLE, target_bytes=40_000) == 0
    )
    reopened = Warehouse(spark, warehouse.location)
    files = reopened.files(NUMBERS_TABLE)
    assert len(files) == 5 and files.keys() & sizes.keys() == {
        max(sizes, key=sizes.get)
    }
    assert to_sorted_rows(reopened.read(NUMBERS_TABLE)) == expected
    for path in files:
        ids = pq.ParquetFile(path.removeprefix("file:")).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_superseded_files_are_excluded_by_join_not_inlined(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    warehouse.append(NUMBERS_TABLE, spark.range(100))
    paths = sorted(warehouse.files(NUMBERS_TABLE))[:2]
    for path in paths:
        load = warehouse.stage(
            NUMBERS_TABLE, warehouse.read_files(NUMBERS_TABLE, [path]).select("id")
        )
        warehouse.commit(warehouse.in_place_of(load, [path]))

    reopened = Warehouse(spark, warehouse.location)
    counts = reopened.read(NUMBERS_TABLE).groupBy("id").count()
    assert (
        "Exchange hashpartitioning"
        not in counts._jdf.queryExecution().executedPlan().toString()
    )
    assert to_sorted_rows(counts) == [(n, 1) for n in range(100)]
    assert reopened.sql("SELECT * FROM numbers").count() == 100
    metadata = [entry.read_text() for entry in tmp_path.rglob("*.json")]
    metadata.append(reopened.sql("SHOW CREATE TABLE numbers").first()[0])
    assert not any(store.file_name(path) in text for path in paths for text in metadata)


def test_superseded_files_listed_in_legacy_ledger_are_excluded(spark, warehouse):
    first_load = warehouse.append(NUMBERS_TABLE, spark.range(100))
    path = min(warehouse.files(NUMBERS_TABLE))
    load = warehouse.stage(
        NUMBERS_TABLE, warehouse.read_files(NUMBERS_TABLE, [path]).select("id")
    )
    superseded_files = [f"{first_load.load_id}/{store.file_name(path)}"]
    warehouse.commit(dataclasses.replace(load, superseded=superseded_files))
    reopened = Warehouse(spark, warehouse.location)
    assert reopened.read(NUMBERS_TABLE).count() == 100 and path not in reopened.files(
        NUMBERS_TABLE
    )


def test_erasure_removes_all_user_data_and_preserves_unrelated_files(
    spark, filled, tmp_path
):
    users = create_df(spark, "user_id bigint", [(2,), (2,), (None,), (77,)])
    other_files = set(tmp_path.rglob("*.parquet")) - find_files_with_user_two(tmp_path)
    other_plays = to_sorted_rows(filled.read(SONGPLAYS).filter("user_id != 2"))
    assert upkeep.erase_users(spark, filled.location, users) == []

    reopened = Warehouse(spark, filled.location)
    files = set(tmp_path.rglob("*.parquet"))
    assert not find_files_with_user_two(tmp_path)
    assert [path.parts[-3] for path in other_files - files] == [TIME.name]
    assert to_sorted_rows(reopened.read(SONGPLAYS)) == other_plays
    assert reopened.read(TIME).count() == micro.ROW_COUNTS["time"] - 1
    assert upkeep.erase_users(spark, filled.location, users) == []
    assert set(tmp_path.rglob("*.parquet")) == files


def test_files_from_previous_run_are_reported_not_deleted(
    spark, filled, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_own_folders", set())
    user_files = find_files_with_user_two(tmp_path)
    undeleted = upkeep.erase_users(
        spark, filled.location, create_df(spark, "user_id bigint", [(2,)])
    )
    undeleted = {Path(path.removeprefix("file:")) for path in undeleted}
    assert undeleted > user_files and [
        path.parts[-3] for path in undeleted - user_files
    ] == [TIME.name]
    reopened = Warehouse(spark, filled.location)
    assert reopened.read(SONGPLAYS).filter("user_id = 2").isEmpty()

    orphaned = etl.reset_schema(reopened)
    assert (
        sorted(orphaned) == sorted(reopened.unused_folders())
        and min(orphaned.values()) > 0
    )
    assert find_files_with_user_two(tmp_path) == user_files


def test_bucket_count_scales_with_input_size_and_changes_on_reset(
    spark, tmp_path, monkeypatch
):
    raw_paths = micro.write_json_folders(tmp_path)
    location = str(tmp_path / "warehouse")
    monkeypatch.setattr(store, "INPUT_BYTES_PER_BUCKET", 50)
    etl.load_folders(spark, *raw_paths, location)
    assert (
        Warehouse(spark, location).buckets
        == storage.size(spark, raw_paths[0]) // 50 + 1
        > 8
    )

    etl.load_folders(spark, *raw_paths, location, buckets=1)
    warehouse = Warehouse(spark, location, buckets=5)
    assert warehouse.buckets == len(warehouse.files(TIME)) == 1
