"""Streaming results match batch results regardless of arrival order, batching and crashes."""

import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.plans import duckdb_sql as plans_sql
from playmart.schema import REJECTS, SONGPLAYS, STAGING_EVENTS, TIME
from playmart.sources.dataset import LINES_SCHEMA, Dataset
from playmart.streaming import duckdb_sql as expected
from playmart.streaming import journeys, loading, raw_to_star, runner, totals
from playmart.streaming.runner import (
    catch_up,
    build_stream_writer,
    read_parquet_stream,
    read_log_stream,
    replay,
)
from playmart.warehouse import Warehouse
from tests import micro
from tests.support import (
    LOG_MAPPING,
    assert_matches_sql,
    assert_unique_ids,
    epoch_ms,
    get_final_plan,
    create_df,
    to_sorted_rows,
    query_duckdb,
)

HALF_HOUR_MS = 1_800_000

parametrize_event_jobs = pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            loading.append_distinct_events,
            loading.DISTINCT_EVENTS,
            expected.DISTINCT_EVENTS,
        ),
        (totals.upsert_users, totals.LIVE_USERS, expected.LIVE_USERS),
        (totals.count_hours, totals.HOURLY_COUNTS, expected.HOURLY_COUNTS),
        (totals.update_trending, totals.TRENDING_SONGS, expected.TRENDING_SONGS),
        (journeys.update_visits, journeys.VISITS, expected.VISITS),
        (
            journeys.update_advert_upgrades,
            journeys.ADVERT_UPGRADES,
            expected.ADVERT_UPGRADES,
        ),
    ],
    ids=["distinct", "users", "hours", "trending", "visits", "adverts"],
)


class CrashBeforeCommit(Warehouse):
    def commit(self, *loads, step=None):
        raise InterruptedError


class CrashAfterCommit(Warehouse):
    def commit(self, *loads, step=None):
        super().commit(*loads, step=step)
        raise InterruptedError


def shuffle_and_split(files, num_parts):
    table = pq.read_table(files)
    indices = random.Random(1).sample(range(len(table)), len(table))
    return [table.take(indices[part::num_parts]) for part in range(num_parts)]


def stream_with_crashes(spark, tmp_path, files, schema, job):
    """Stream three shuffled batches, crashing the second before its commit and again after it."""
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "warehouse")
    input_dir.mkdir()

    def run_stream(warehouse_cls):
        catch_up(
            read_parquet_stream(spark, str(input_dir), schema),
            warehouse_cls(spark, location),
            "test",
            job,
        )

    for index, part in enumerate(shuffle_and_split(files, 3)):
        pq.write_table(part, input_dir / f"{index}.parquet")
        if index == 1:
            for crashing_cls in (CrashBeforeCommit, CrashAfterCommit):
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    run_stream(crashing_cls)
        else:
            run_stream(Warehouse)
    warehouse = Warehouse(spark, location)
    assert len(warehouse.steps) == 3
    return warehouse


@parametrize_event_jobs
def test_event_jobs_recover_from_crashes(
    spark, tmp_path, awkward_folder, job, table, sql
):
    events_path = f"{awkward_folder}/staging_events.parquet"
    warehouse = stream_with_crashes(
        spark, tmp_path, events_path, STAGING_EVENTS.ddl, job
    )
    stored_df = warehouse.read(table).drop(*table.partitioned_by)
    assert_matches_sql(stored_df, awkward_folder, sql)


def test_plays_time_and_rejects_recover_from_crashes(spark, tmp_path, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    job = loading.append_plays.given(catalog=dataset.catalog())
    events_path = dataset.path(STAGING_EVENTS.name)
    warehouse = stream_with_crashes(
        spark, tmp_path, events_path, STAGING_EVENTS.ddl, job
    )

    plays = warehouse.read(SONGPLAYS)
    assert_unique_ids(plays)
    assert_matches_sql(plays.drop("songplay_id"), awkward_folder, plans_sql.PLAYS)
    assert_matches_sql(warehouse.read(TIME), awkward_folder, plans_sql.TIME_DIMENSION)
    reject_counts = {
        row[0]: row[2]
        for row in query_duckdb(awkward_folder, plans_sql.GUARDED_INSERTS)
    }
    assert warehouse.read(REJECTS).count() == reject_counts["songplays"] > 0


def test_log_load_recovers_from_crashes(spark, tmp_path, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    job = partial(loading.load_lines, mapping=dataset.log_mapping())
    log_paths = [dataset.path("log_lines"), dataset.path("retry_lines")]
    warehouse = stream_with_crashes(spark, tmp_path, log_paths, LINES_SCHEMA, job)
    assert_matches_sql(
        loading.compute_file_totals(warehouse), awkward_folder, expected.FILE_TOTALS
    )


def test_raw_json_files_are_streamed_into_staging(spark, warehouse, tmp_path):
    logs, _, _ = micro.write_json_folders(tmp_path, [*micro.EVENTS, {"ts": "soon"}])
    job = partial(loading.load_lines, mapping=LOG_MAPPING)
    for _ in range(2):
        catch_up(read_log_stream(spark, logs, batch_bytes=1), warehouse, "log", job)
    assert [
        row[1:3] for row in to_sorted_rows(loading.compute_file_totals(warehouse))
    ] == [(2, 0), (4, 1)]
    assert warehouse.read(STAGING_EVENTS).count() == len(micro.EVENTS)


@pytest.mark.parametrize("files", [1, 5])
def test_replay_stops_and_resumes_for_any_file_count(
    warehouse, tmp_path, awkward_folder, monkeypatch, files
):
    runs = []
    monkeypatch.setattr(runner, "catch_up", lambda *args: runs.append(catch_up(*args)))
    input_dir = tmp_path / "events"
    input_dir.mkdir()
    parts = shuffle_and_split(f"{awkward_folder}/staging_events.parquet", files)
    for index, part in enumerate(parts):
        pq.write_table(part, input_dir / f"{index}.parquet")
    replay([str(input_dir)], STAGING_EVENTS.ddl, warehouse, totals.count_hours)
    assert len(warehouse.steps) == len(runs) == 3
    hourly_counts = warehouse.read(totals.HOURLY_COUNTS).drop("month_start")
    assert_matches_sql(hourly_counts, awkward_folder, expected.HOURLY_COUNTS)


def test_micro_batches_use_adaptive_query_execution(warehouse, tiny_folder):
    plans = []

    def capture_plan(_, batch_df):
        plans.append(get_final_plan(batch_df.groupBy("level").count()))
        return []

    replay(
        [f"{tiny_folder}/staging_events.parquet"],
        STAGING_EVENTS.ddl,
        warehouse,
        capture_plan,
    )
    assert len(plans) == 3 and all("AdaptiveSparkPlan" in plan for plan in plans)


def test_long_running_stream_compacts_small_loads(
    spark, warehouse, tmp_path, awkward_folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    parts = shuffle_and_split(f"{awkward_folder}/staging_events.parquet", 4)
    for index, part in enumerate(parts):
        pq.write_table(part, input_dir / f"{index}.parquet")

    def append_batch(target, batch_df):
        return [target.stage(STAGING_EVENTS, batch_df)]

    stream = read_parquet_stream(
        spark, str(input_dir), STAGING_EVENTS.ddl, batch_bytes=1
    )
    writer = build_stream_writer(
        stream, warehouse, "test", append_batch, compact_every=2
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    stored_df = warehouse.read(STAGING_EVENTS)
    assert stored_df.count() == sum(map(len, parts))
    assert (
        stored_df.selectExpr("split_part(input_file_name(), '/', -2)")
        .distinct()
        .count()
        == 1
    )


@parametrize_event_jobs
def test_extreme_timestamps_do_not_fail_stream(spark, warehouse, job, table, sql):
    timestamps = [
        epoch_ms("0001-01-01"),
        epoch_ms("9999-12-31T23:59"),
        15 * 10**14,
        9 * 10**18,
    ]
    pages = ["Play", "UpgradeDone"]
    events = [
        {**micro.EVENTS[0], "ts": ts, "page": page}
        for ts in timestamps
        for page in pages
    ]
    counts = []
    for _ in range(2):
        warehouse.commit(
            *job(warehouse, create_df(spark, STAGING_EVENTS.columns, events))
        )
        non_null_df = warehouse.read(table).dropna(subset=table.partitioned_by or None)
        counts.append(non_null_df.count())
    assert counts[0] == counts[1] > 0


def after_batch(warehouse, job, table, *events):
    rows = [{"user_id": 1, "ts": ts, "page": page} for ts, page in events]
    warehouse.commit(
        *job(warehouse, create_df(warehouse.spark, STAGING_EVENTS.columns, rows))
    )
    return to_sorted_rows(warehouse.read(table).drop(*table.partitioned_by))


def test_late_event_merges_visit_with_multi_day_visit(warehouse):
    run_batch = partial(after_batch, warehouse, journeys.update_visits, journeys.VISITS)
    start = epoch_ms("2019-01-01T10:00")
    long_visit = [(start + step * HALF_HOUR_MS, "Play") for step in range(2, 200)]
    end = long_visit[-1][0]
    assert len(run_batch((start, "Home"), *long_visit)) == 2
    assert run_batch((start + HALF_HOUR_MS, "Home")) == [(1, start, end, 200, 198)]
    assert run_batch((None, "Home")) == [(1, start, end, 200, 198)]
    assert len(run_batch((end + HALF_HOUR_MS + 1, "Home"))) == 2


def test_late_advert_from_previous_day_replaces_null_attribution(warehouse):
    job = journeys.update_advert_upgrades
    run_batch = partial(after_batch, warehouse, job, journeys.ADVERT_UPGRADES)
    upgrade_ts = epoch_ms("2019-01-02T00:10")
    expired_advert = (upgrade_ts - HALF_HOUR_MS - 1, "Advert")
    assert run_batch((upgrade_ts, "UpgradeDone"), expired_advert) == [
        (1, upgrade_ts, None)
    ]
    assert run_batch((upgrade_ts - HALF_HOUR_MS, "Advert")) == [
        (1, upgrade_ts, upgrade_ts - HALF_HOUR_MS)
    ]
    assert run_batch((upgrade_ts + 1, "Advert")) == [
        (1, upgrade_ts, upgrade_ts - HALF_HOUR_MS)
    ]


def test_batch_is_read_once_with_pushdown_and_column_pruning(
    spark, warehouse, tmp_path, settings
):
    settings({"spark.sql.maxMetadataStringLength": 2_000})
    events = [
        {**micro.EVENTS[0], "page": page} for page in ("Advert", "UpgradeDone")
    ] * 50
    create_df(spark, STAGING_EVENTS.columns, events).write.parquet(
        str(tmp_path / "inbox")
    )
    job, plans = journeys.update_advert_upgrades, []

    def capture_plan_and_apply(target, batch_df):
        plans.append(spark.streams.active[0]._jsq.explainInternal(False))
        return job.apply(target, batch_df)

    stream = read_parquet_stream(spark, str(tmp_path / "inbox"), STAGING_EVENTS.ddl)
    writer = build_stream_writer(
        stream, warehouse, "test", replace(job, apply=capture_plan_and_apply)
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert "In(page, [Advert,UpgradeDone])" in plans[0]
    assert "ReadSchema: struct<page:string,ts:bigint,user_id:bigint>" in plans[0]
    assert query.lastProgress.numInputRows == len(events)


def test_small_batch_does_not_rewrite_user_files(spark, warehouse):
    def upsert(user_ids, **overrides):
        events = [
            {**micro.EVENTS[0], "user_id": user_id, **overrides} for user_id in user_ids
        ]
        loads = totals.upsert_users(
            warehouse, create_df(spark, STAGING_EVENTS.columns, events)
        )
        warehouse.commit(*loads)
        return warehouse.files(totals.LIVE_USERS)

    assert (
        upsert(range(100), ts=5) == upsert([7], ts=9, level="free") == upsert([7], ts=1)
    )
    current = to_sorted_rows(totals.get_current_users(warehouse))
    assert len(current) == 100 and current[7] == (7, "Ana", "Lee", "F", "free", 1, 9, 3)
    totals.compact_user_changes(warehouse)
    assert to_sorted_rows(warehouse.read(totals.LIVE_USERS)) == current


def test_raw_folders_load_into_star_schema_in_any_arrival_order(spark, tmp_path):
    logs, mapping, songs = micro.write_json_folders(tmp_path, songs=micro.SONGS[:2])
    location = str(tmp_path / "warehouse")

    def run_stream():
        writer = raw_to_star.stream_folders(spark, [logs], mapping, songs, location)
        writer.trigger(availableNow=True).start().awaitTermination()
        return to_sorted_rows(Warehouse(spark, location).read(SONGPLAYS))

    initial_plays = run_stream()
    micro.write_json_folders(tmp_path, songs=[*micro.SONGS, {"year": "made-up fault"}])
    assert set(run_stream()) > set(initial_plays) and len(initial_plays) == 3
    table_totals = raw_to_star.compute_table_totals(
        Warehouse(spark, location)
    ).collect()
    assert {row.table_name: row.row_count for row in table_totals} == micro.ROW_COUNTS
    assert [row.table_name for row in table_totals if row.set_aside] == [
        "staging_songs"
    ]
