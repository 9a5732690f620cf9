"""End-to-end tests of the JSON ETL pipeline and standard reports against hand-computed results."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from playmart.cli import main
from playmart.plans import builds, etl
from playmart.plans.etl import RunMode
from playmart.plans.star import StagedStar, StoredStar
from playmart.quality import integrity
from playmart.reports import charts, plays
from playmart.schema import (
    ALL_TABLES,
    REJECTS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.sources.dataset import Dataset
from playmart.sources.delivery import Delivery
from playmart.warehouse import Warehouse
from tests import micro
from tests.support import assert_same_rows, assert_unique_ids, create_df, to_sorted_rows


def get_row_counts(warehouse):
    return dict(warehouse.row_counts(ALL_TABLES).collect())


def build_micro_star(spark, events=micro.EVENTS):
    return StagedStar(
        create_df(spark, STAGING_EVENTS.columns, events),
        create_df(spark, STAGING_SONGS.columns, micro.SONGS),
    )


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    return Delivery.from_folders(
        spark, *micro.write_json_folders(tmp_path_factory.mktemp("raw"))
    )


@pytest.fixture(scope="module", params=["stored", "staged"])
def star(request, spark, delivery):
    if request.param == "staged":
        return build_micro_star(spark)
    warehouse = Warehouse.new(spark, "micro")
    etl.run_etl(warehouse, delivery)
    return StoredStar(warehouse)


def test_time_dimension(star):
    assert to_sorted_rows(star.table(TIME)) == [
        (datetime(2018, 11, 1), 0, 1, 44, 11, 2018, "4"),
        (datetime(2018, 11, 1, 0, 1), 0, 1, 44, 11, 2018, "4"),
        (datetime(2018, 11, 4), 0, 4, 44, 11, 2018, "0"),
        (datetime(2018, 11, 5), 0, 5, 45, 11, 2018, "1"),
        (datetime(2018, 12, 31), 0, 31, 1, 12, 2018, "1"),
    ]


def test_standard_reports(star):
    assert to_sorted_rows(plays.plays_by_level(star)) == [("free", 2), ("paid", 3)]
    assert plays.top_listeners(star).collect() == [("Ana", "Lee", 10), ("Bo", "Kim", 2)]
    assert plays.top_songs(star).collect() == [
        ("Dawn", "Alder", 4),
        ("Dawn", "Birch", 2),
        ("Dusk", "Alder", 2),
    ]
    assert plays.plays_on_day(star).collect() == (
        [("AnaLee", "Dawn", "Alder", 5, 11, 2018)] * 4
        + [("BoKim", "Dawn", "Birch", 5, 11, 2018)] * 2
    )
    assert [row.user_id for row in plays.preview_songplays(star, 3).collect()] == [
        1,
        3,
        1,
    ]
    assert to_sorted_rows(integrity.repeated_keys(star)) == [
        ("artists", "AR1", 2),
        ("users", "1", 2),
    ]


def test_stored_and_staged_star_schemas_produce_same_reports(
    spark, warehouse, awkward_folder
):
    staged = StagedStar.of(Dataset(spark, awkward_folder))
    builds.store_star(warehouse, staged)
    stored = StoredStar(warehouse)
    for report in (
        plays.top_listeners,
        plays.top_songs,
        plays.plays_on_day,
        plays.plays_by_weekday_and_hour,
        charts.top_artists_by_location,
        integrity.orphan_plays,
        integrity.join_fanout,
    ):
        assert_same_rows(report(stored), report(staged))


def test_second_run_appends_or_overwrites(warehouse, delivery):
    for _ in range(2):
        etl.run_etl(warehouse, delivery, RunMode.APPEND)
    doubled_counts = {name: 2 * count for name, count in micro.ROW_COUNTS.items()}
    assert get_row_counts(warehouse) == {**doubled_counts, "songplays": 25}
    assert_unique_ids(warehouse.read(SONGPLAYS))

    etl.run_etl(warehouse, delivery, RunMode.OVERWRITE)
    assert get_row_counts(warehouse) == micro.ROW_COUNTS


def test_reset_recreates_empty_tables_with_declared_schemas(warehouse, delivery):
    etl.run_etl(warehouse, delivery)
    for _ in range(2):
        etl.reset_schema(warehouse)
    assert get_row_counts(warehouse) == dict.fromkeys(micro.ROW_COUNTS, 0)
    assert warehouse.unused_folders() == []
    for table in ALL_TABLES:
        assert warehouse.sql(f"SELECT * FROM {table.name}").dtypes == list(
            table.columns.items()
        )
    assert sum(len(table.required) for table in ALL_TABLES) == 22
    assert warehouse.properties(USERS) == {
        "playmart.key": "user_id",
        "playmart.required": "user_id,first_name,last_name,gender",
        "playmart.sorted_by": "user_id",
        "playmart.replicated": "true",
    }

    etl.run_etl(warehouse, delivery, RunMode.RESUME)
    assert get_row_counts(warehouse) == micro.ROW_COUNTS


def test_interrupted_run_resumes_without_dirty_reads_or_duplicates(
    spark, warehouse, delivery
):
    def run_attempt(mode, interrupt_at=None):
        def maybe_interrupt(table):
            if table is interrupt_at:
                raise InterruptedError

        return etl.run_etl(
            Warehouse(spark, warehouse.location), delivery, mode, maybe_interrupt
        )

    with pytest.raises(InterruptedError):
        run_attempt(RunMode.OVERWRITE, interrupt_at=SONGPLAYS)
    assert warehouse.sql("SELECT * FROM songplays").count() == 0
    with pytest.raises(InterruptedError):
        run_attempt(RunMode.RESUME, interrupt_at=TIME)
    for _ in range(2):
        assert [step.completed_in for step in run_attempt(RunMode.RESUME)] == [
            1,
            1,
            2,
            2,
            2,
            2,
            3,
        ]
        assert get_row_counts(Warehouse(spark, warehouse.location)) == micro.ROW_COUNTS
    assert Warehouse(spark, warehouse.location).unused_folders() == []


@pytest.mark.parametrize(
    "extra_event, failed_step, cause",
    [
        ({"user_id": "abc"}, 0, "bad_value for user_id in"),
        (
            {"ts": 1, "song": "Dawn", "artist": "Alder"},
            2,
            "null in required column user_id",
        ),
        (
            {"ts": 1, "user_id": 9, "first_name": "Cy", "last_name": ""},
            3,
            "column gender",
        ),
        ({"page": "Home"}, 6, "null in required column"),
    ],
)
def test_failed_step_writes_no_rows_and_aborts_run(
    spark, tmp_path, extra_event, failed_step, cause
):
    folders = micro.write_json_folders(tmp_path, [*micro.EVENTS, extra_event])
    report_df = etl.load_folders(spark, *folders, str(tmp_path / "warehouse"))
    steps = report_df.orderBy("step_no").collect()
    statuses = ["loaded"] * failed_step + ["failed"] + ["skipped"] * (6 - failed_step)
    assert [step.status for step in steps] == statuses
    assert cause in steps[failed_step].cause
    assert [step.row_count > 0 for step in steps] == [
        status == "loaded" for status in statuses
    ]


def test_incomplete_rows_are_rejected_once_per_rebuild(spark, warehouse):
    anonymous = {"ts": 5_000, "song": "Dawn", "artist": "Birch"}
    missing_ids = {**micro.EVENTS[0], "song": "Hum", "artist": "Cedar"}
    events = [
        *micro.EVENTS,
        anonymous,
        missing_ids,
        {**missing_ids, "ts": None, "gender": None},
    ]
    builds.store_star(warehouse, build_micro_star(spark, events))
    builds.store_star(warehouse, build_micro_star(spark, events), [USERS])

    rejects_df = warehouse.read(REJECTS)
    assert to_sorted_rows(rejects_df.drop("record")) == [
        ("songplays", ["song_id", "artist_id"]),
        ("songplays", ["start_time", "song_id", "artist_id"]),
        ("songplays", ["user_id"]),
        ("songplays", ["user_id"]),
        ("time", ["start_time"]),
        ("users", ["gender"]),
    ]
    assert (
        json.loads(rejects_df.filter("table_name = 'time'").first().record)["song"]
        == "Hum"
    )
    assert get_row_counts(warehouse)["songplays"] == 5


def test_reconciliation_detects_missing_and_duplicate_plays(spark, warehouse):
    star = build_micro_star(spark)
    single_day_df = star.table(SONGPLAYS).filter("day(start_time) = 5")
    warehouse.append(SONGPLAYS, single_day_df.union(single_day_df))
    reconciliation_df = integrity.reconcile_plays(warehouse, star)
    assert [row[-1] for row in to_sorted_rows(reconciliation_df)] == [2, -3, 0]


def test_rejected_insert_leaves_existing_rows_unchanged(spark, warehouse):
    builds.insert_if_valid(warehouse, build_micro_star(spark))
    report_df = builds.insert_if_valid(
        warehouse, build_micro_star(spark, [*micro.EVENTS, {}])
    )
    assert to_sorted_rows(report_df.filter("status = 'refused'")) == [
        ("time", 6, 1, "refused", 5)
    ]
    assert [get_row_counts(warehouse)[table.name] for table in STAR_TABLES] == [
        10,
        8,
        6,
        6,
        5,
    ]


def test_cli_commands(spark, tmp_path, capsys, tiny_folder):
    logs, mapping, songs = micro.write_json_folders(tmp_path)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    load_args = [
        "load",
        *warehouse_args,
        "--logs",
        logs,
        "--mapping",
        mapping,
        "--songs",
        songs,
    ]

    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert run_cli("reset", *warehouse_args) == ""
    assert "|songplays|3|loaded|5|" in run_cli(*load_args)
    assert "|Ana|Lee|10|" in run_cli("report", "top_listeners", *warehouse_args)
    assert "|5|" in run_cli(
        "sql", "SELECT count(*) FROM songplays NATURAL JOIN time", *warehouse_args
    )
    assert (
        run_cli("unused", *warehouse_args) == run_cli("compact", *warehouse_args) == ""
    )
    compacted = [
        folder.split("/")[-2] for folder in run_cli("unused", *warehouse_args).split()
    ]
    assert compacted == ["staging_events", "staging_songs"]
    assert "|staging_events|6|" in run_cli("counts", *warehouse_args)
    assert "|paid|" in run_cli("query", "plays_by_level", "--data", tiny_folder)
    assert "stream_songplays" in run_cli("list")

    # Add a synthetic truncated JSON line.
    Path(logs, "cut.json").write_text('{"ts": 15')
    assert main(load_args) == 1
    assert "cut.json" in capsys.readouterr().out
    assert "|songplays|5|5|" in run_cli("update", *load_args[1:])
    assert "cut.json|1|" in run_cli("sql", "SELECT * FROM quarantine", *warehouse_args)
