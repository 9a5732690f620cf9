"""Loads are atomic, persist independently of the session catalog, and use the declared layout."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from playmart import storage
from playmart.operators.constraints import LoadRefused
from playmart.warehouse import Table, Warehouse
from playmart.warehouse.store import GRACE_COMMITS
from tests.support import create_df, to_sorted_rows

NOTES_TABLE = Table(
    "notes", {"id": "bigint", "text": "string", "shelf": "int"}, ("id",), key="id"
)
OTHER_NOTES_TABLE = replace(NOTES_TABLE, name="other_notes")
PARTITIONED_TABLE = replace(NOTES_TABLE, partitioned_by=("shelf",))
GENERATED_KEY_TABLE = replace(
    NOTES_TABLE, generated_key=True, distributed_by="shelf", sorted_by="shelf"
)


def create_notes_df(warehouse, *rows):
    return create_df(warehouse.spark, NOTES_TABLE.columns, rows)


def reopen_warehouse(warehouse):
    """Reopen the warehouse with an empty catalog to simulate a new session."""
    warehouse.spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    return Warehouse(warehouse.spark, warehouse.location)


def list_data_files(location):
    return sorted(Path(urlparse(location).path).rglob("*.parquet"))


def test_insert_maps_by_position_casts_and_fills_missing_columns_with_null(warehouse):
    df = create_df(warehouse.spark, "a int, b string", [(5, "7")])
    warehouse.append(NOTES_TABLE, df, columns=["text", "id"])
    assert to_sorted_rows(warehouse.sql("SELECT * FROM notes")) == [(7, "5", None)]


def test_unknown_column_raises(warehouse):
    with pytest.raises(ValueError, match="colour"):
        warehouse.append(
            NOTES_TABLE, create_df(warehouse.spark, "id int, colour string", [])
        )


def test_null_in_required_column_rejects_entire_load(warehouse):
    warehouse.append(NOTES_TABLE, create_notes_df(warehouse, (1, "kept", 1)))
    with pytest.raises(LoadRefused, match="required column id"):
        warehouse.append(
            NOTES_TABLE, create_notes_df(warehouse, (2, "fine", 1), (None, "bad", 1))
        )
    assert to_sorted_rows(warehouse.read(NOTES_TABLE)) == [(1, "kept", 1)]


def test_other_errors_are_not_reported_as_constraint_violations(warehouse):
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        warehouse.append(
            NOTES_TABLE, create_df(warehouse.spark, "id string", [("refused <<x>>",)])
        )


def test_staged_loads_are_visible_only_after_atomic_commit(warehouse):
    df = create_notes_df(warehouse, (1, "a", 1))
    loads = warehouse.stage_all((NOTES_TABLE, df), (OTHER_NOTES_TABLE, df))
    union_sql = "SELECT id FROM notes UNION ALL SELECT id FROM other_notes"
    assert warehouse.sql(union_sql).count() == 0
    warehouse.commit(*loads, step="both")
    assert warehouse.sql(union_sql).count() == 2
    assert "both" in reopen_warehouse(warehouse).steps


def test_replacing_table_from_itself_preserves_reader_snapshot(warehouse):
    warehouse.append(NOTES_TABLE, create_notes_df(warehouse, (1, "a", 1), (2, "b", 1)))
    snapshot_df = warehouse.read(NOTES_TABLE)
    warehouse.replace(NOTES_TABLE, snapshot_df.filter("id = 2"))
    assert to_sorted_rows(warehouse.read(NOTES_TABLE)) == [(2, "b", 1)]
    assert snapshot_df.count() == 2


def test_generated_keys_increase_across_loads_sessions_and_compaction(warehouse):
    def append_rows(target, num_rows):
        df = target.spark.range(num_rows).selectExpr("int(id % 5) AS shelf")
        return [
            row.id
            for row in target.read_load(
                target.append(GENERATED_KEY_TABLE, df)
            ).collect()
        ]

    first = append_rows(warehouse, 50)
    append_rows(warehouse, 0)
    reopened = reopen_warehouse(warehouse)
    assert reopened.buckets == warehouse.buckets
    second = append_rows(reopened, 50)
    reopened.compact(GENERATED_KEY_TABLE)
    third = append_rows(reopened, 50)
    assert 0 <= min(first) and max(first) < min(second) and max(second) < min(third)
    assert {row.id for row in reopened.read(GENERATED_KEY_TABLE).collect()} == {
        *first,
        *second,
        *third,
    }
    assert len({*first, *second, *third}) == 150


def test_sorted_table_is_ordered_across_files_and_splits_hot_key(warehouse, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = warehouse.spark.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, id * 7 % 50) AS shelf"
    )
    warehouse.append(replace(NOTES_TABLE, sorted_by="shelf"), df)
    file_values = [
        pq.ParquetFile(f).read()["shelf"].to_pylist()
        for f in list_data_files(warehouse.location)
    ]
    assert all(values == sorted(values) for values in file_values)
    assert all(
        previous[-1] <= current[0] for previous, current in pairwise(file_values)
    )
    assert max(map(len, file_values)) < 750


def test_drop_removes_only_files_written_by_current_run(warehouse, monkeypatch):
    previous_load = warehouse.append(
        NOTES_TABLE, create_notes_df(warehouse, (1, "earlier run", 1))
    )
    files_before = list_data_files(warehouse.location)
    monkeypatch.setattr(storage, "_own_folders", set())
    reopened = reopen_warehouse(warehouse)
    reopened.append(NOTES_TABLE, create_notes_df(reopened, (2, "this run", 1)))
    reopened.drop(NOTES_TABLE, OTHER_NOTES_TABLE)
    reopened.drop(NOTES_TABLE)

    assert reopened.spark.catalog.listTables(reopened.database) == []
    assert list_data_files(reopened.location) == files_before
    assert reopened.unused_folders() == [reopened.folder(previous_load)]
    assert reopen_warehouse(reopened).read(NOTES_TABLE).count() == 0
    with pytest.raises(PermissionError):
        storage.remove_owned_folder(reopened.spark, reopened.folder(previous_load))


def test_replaced_loads_are_removed_after_a_grace_period(warehouse):
    for text in ("old", "new"):
        warehouse.replace(NOTES_TABLE, create_notes_df(warehouse, (1, text, 1)))
    assert len(warehouse.unused_folders()) == 1
    for _ in range(GRACE_COMMITS):
        warehouse.commit()
    assert warehouse.unused_folders() == []
    assert to_sorted_rows(warehouse.read(NOTES_TABLE)) == [(1, "new", 1)]


def test_stale_writer_fails_on_commit_conflict(warehouse):
    stale_writer = Warehouse(warehouse.spark, warehouse.location)
    warehouse.append(NOTES_TABLE, create_notes_df(warehouse, (1, "first", 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace(
            NOTES_TABLE, create_notes_df(stale_writer, (2, "second", 1))
        )
    assert to_sorted_rows(reopen_warehouse(warehouse).read(NOTES_TABLE)) == [
        (1, "first", 1)
    ]


def test_database_name_cannot_be_reused_for_another_location(warehouse, tmp_path):
    with pytest.raises(ValueError, match="in use"):
        Warehouse(warehouse.spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ana's data"))
    warehouse.append(PARTITIONED_TABLE, create_notes_df(warehouse, (1, "a", 1)))
    assert Warehouse(spark, warehouse.location).read(PARTITIONED_TABLE).count() == 1
    assert reopen_warehouse(warehouse).read(PARTITIONED_TABLE).count() == 1


@pytest.mark.parametrize("change", [{"key": "colour"}, {"partitioned_by": ("text",)}])
def test_invalid_table_definition_raises(change):
    with pytest.raises(ValueError):
        replace(NOTES_TABLE, **change)
