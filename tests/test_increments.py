"""Test the warehouse output and idempotency of incremental jobs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from playmart.plans import dimensions, exports, increments, loads
from playmart.plans import queries as plans
from playmart.plans.builds import store_star
from playmart.plans.star import StagedStar
from playmart.plans.update import apply_delivery
from playmart.quality.integrity import reconcile_plays
from playmart.schema import (
    QUARANTINE,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    TRACED_EVENTS,
)
from playmart.sources.dataset import Dataset
from playmart.sources.delivery import parse_log_lines, parse_song_files
from playmart.warehouse import Warehouse
from tests.support import (
    LOG_MAPPING,
    assert_same_rows,
    assert_unique_ids,
    create_df,
    to_sorted_rows,
    query_duckdb,
    write_data_folder,
)


@pytest.fixture(scope="module")
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


@pytest.fixture(scope="module")
def new_events(spark, data):
    parsed_df = parse_log_lines(data.log_lines(), LOG_MAPPING)
    return loads.validate_and_quarantine(
        Warehouse.new(spark, "screened"), STAGING_EVENTS, parsed_df
    )


@pytest.fixture(scope="module")
def new_songs(spark, data):
    parsed_df = parse_song_files(data.song_files())
    return loads.validate_and_quarantine(
        Warehouse.new(spark, "screened"), STAGING_SONGS, parsed_df
    )


def assert_appended(before_df, added_df, after_df):
    assert added_df.count() > 0
    assert_same_rows(after_df, before_df.union(added_df))
    assert_unique_ids(after_df)
    assert min(added_df.select("songplay_id").collect()) > max(
        before_df.select("songplay_id").collect()
    )


def test_append_new_plays_is_idempotent(warehouse, data, new_events):
    star = StagedStar.of(data)
    warehouse.append_all(
        (STAGING_EVENTS, star.events), (SONGPLAYS, star.table(SONGPLAYS))
    )
    before_df = warehouse.read(SONGPLAYS)
    added_df = increments.append_new_plays(warehouse, new_events, star.catalog)
    staged_count = warehouse.read(STAGING_EVENTS).count()
    assert 0 < staged_count - star.events.count() < new_events.count()

    assert increments.append_new_plays(warehouse, new_events, star.catalog).count() == 0
    assert warehouse.read(STAGING_EVENTS).count() == staged_count
    assert_appended(before_df, added_df, warehouse.read(SONGPLAYS))


def test_apply_delivery_matches_full_rebuild_and_is_idempotent(warehouse, data):
    star = StagedStar.of(data)
    warehouse.append_all((STAGING_EVENTS, star.events), (STAGING_SONGS, star.catalog))
    store_star(warehouse, star)
    before_df = warehouse.read(SONGPLAYS)
    assert all(
        row.added_rows > 0
        for row in apply_delivery(warehouse, data.delivery()).collect()
    )
    assert all(
        row.added_rows == 0
        for row in apply_delivery(warehouse, data.delivery()).collect()
    )

    rebuilt = StagedStar(warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS))
    for table in STAR_TABLES:
        assert_same_rows(
            warehouse.read(table).select(*table.supplied), rebuilt.table(table)
        )
    assert before_df.exceptAll(warehouse.read(SONGPLAYS)).isEmpty()
    assert_unique_ids(warehouse.read(SONGPLAYS))
    assert reconcile_plays(warehouse, rebuilt).filter("unaccounted != 0").isEmpty()
    assert warehouse.read(QUARANTINE).count() == 17


def test_backfill_appends_newly_matched_plays_once(warehouse, data, new_songs):
    star = StagedStar.of(data)
    unmatched_df = increments.find_unmatched_events(star.events, star.catalog)
    warehouse.append_all(
        (SONGPLAYS, star.table(SONGPLAYS)), (increments.WAITING_EVENTS, unmatched_df)
    )
    before_df = warehouse.read(SONGPLAYS)
    added_df = increments.backfill_plays(warehouse, new_songs)

    assert increments.backfill_plays(warehouse, new_songs).count() == 0
    assert_appended(before_df, added_df, warehouse.read(SONGPLAYS))
    join_keys = {
        (s.title, s.artist_name)
        for s in new_songs.collect()
        if s.song_id and s.artist_id
    }
    assert_same_rows(
        warehouse.read(increments.WAITING_EVENTS),
        [
            event
            for event in unmatched_df.collect()
            if (event.song, event.artist) not in join_keys
        ],
    )


def test_extend_time_matches_full_rebuild_and_is_idempotent(
    warehouse, data, new_events
):
    increments.extend_time(warehouse, data.events())
    assert increments.extend_time(warehouse, new_events).count() > 0
    assert increments.extend_time(warehouse, new_events).count() == 0
    rebuilt_df = StagedStar(data.events().union(new_events), data.catalog()).table(TIME)
    assert_same_rows(warehouse.read(TIME), rebuilt_df)


def test_pre_epoch_timestamps_are_truncated_toward_zero_and_deduplicated(
    spark, warehouse
):
    increments.extend_time(
        warehouse, create_df(spark, "ts bigint", [(0,), (-86_400_000,)])
    )
    late_events_df = create_df(spark, "ts bigint", [(-999,), (-86_400_001,)])
    assert increments.extend_time(warehouse, late_events_df).count() == 0


def test_refresh_writes_only_affected_partitions(warehouse, data, new_events):
    summary_df = increments.daily_plays(data.events(), data.catalog())
    warehouse.append_all(
        (STAGING_EVENTS, data.events()), (increments.DAILY_PLAYS, summary_df)
    )
    folder = Path(urlparse(warehouse.location).path, "daily_plays")
    files_before = set(folder.rglob("*.parquet"))
    december_df = new_events.filter("ts BETWEEN 1543622400000 AND 1546300799999")
    daily_rows = increments.refresh_daily_plays(
        warehouse, december_df, data.catalog()
    ).collect()

    affected = {
        f"play_date={row.play_date}" for row in daily_rows if row.action != "kept"
    }
    assert 0 < len(affected) < len(daily_rows)
    assert {
        file.parent.name for file in set(folder.rglob("*.parquet")) ^ files_before
    } == affected
    rerun_df = increments.refresh_daily_plays(warehouse, december_df, data.catalog())
    assert_same_rows(rerun_df, [(*row[:3], "kept") for row in daily_rows])


@pytest.mark.parametrize(
    "upsert",
    [dimensions.upsert_users, dimensions.upsert_songs, dimensions.upsert_artists],
)
def test_upsert_is_idempotent(warehouse, data, new_events, new_songs, upsert):
    uses_events = upsert is dimensions.upsert_users
    initial_df, updates_df = (
        (data.events(), new_events) if uses_events else (data.catalog(), new_songs)
    )
    assert {row.action for row in upsert(warehouse, initial_df).collect()} == {
        "inserted"
    }
    merged = upsert(warehouse, updates_df).collect()
    assert "updated" in {row.action for row in merged}
    assert_same_rows(
        upsert(warehouse, updates_df), [(*row[:-1], "unchanged") for row in merged]
    )


def test_validation_quarantines_bad_records_once(warehouse, data, caplog):
    for _ in range(2):
        loads.validate_and_quarantine(
            warehouse, STAGING_EVENTS, parse_log_lines(data.log_lines(), LOG_MAPPING)
        )
    assert warehouse.read(QUARANTINE).count() == 9
    assert "9 bad records" in caplog.text


def test_quarantine_keeps_bad_lines_unchanged(warehouse, data):
    lines_df = data.retry_lines()
    warehouse.commit(
        *loads.stage_with_quarantine(warehouse, parse_log_lines(lines_df, LOG_MAPPING))
    )
    quarantined = to_sorted_rows(warehouse.read(QUARANTINE).select(*lines_df.columns))
    assert quarantined and set(quarantined) <= set(to_sorted_rows(lines_df))
    record_count = lines_df.filter("trim(text) != ''").count()
    assert warehouse.read(TRACED_EVENTS).count() == record_count - len(quarantined)


def test_rejected_files_load_no_rows(warehouse, data):
    files = loads.load_valid_files(warehouse, data.retry_lines(), LOG_MAPPING).collect()
    rejected = [file.file_path for file in files if file.status == "refused"]
    assert 0 < len(rejected) < len(files)
    assert to_sorted_rows(
        warehouse.read(loads.REFUSED_FILES).select("file_path")
    ) == sorted(zip(rejected))
    parsed_df = parse_log_lines(data.retry_lines(), LOG_MAPPING)
    valid_df = parsed_df.filter(~parsed_df.file_path.isin(rejected)).select(
        *STAGING_EVENTS.columns
    )
    assert_same_rows(warehouse.read(STAGING_EVENTS), valid_df)


def test_incomplete_mapping_fails_load_and_logs_cause(spark, tmp_path, caplog):
    lines = [("activity/a.json", 1, '{"ts": 1}')]
    folder = write_data_folder(
        tmp_path, log_lines=lines, log_paths=enumerate(LOG_MAPPING[:17])
    )
    assert plans.load_event_log(spark, folder).count() == 0
    assert "17 paths" in caplog.text
    statuses = (
        plans.etl_full_run(spark, folder).orderBy("step_no").select("status").collect()
    )
    assert [row.status for row in statuses] == ["failed"] + ["skipped"] * 6


def test_export_is_partitioned_by_month_and_overwritten_on_rerun(spark, tmp_path, data):
    folder = tmp_path / "export"
    exports.export_wide_plays(data.events(), data.catalog(), str(folder))
    recent_events_df = data.events().filter("ts >= 1546300800000")
    exported_df = exports.export_wide_plays(
        recent_events_df, data.catalog(), str(folder)
    )
    partitions = {path.parts[-2:] for path in folder.glob("year=*/month=*")}
    assert partitions == {("year=2019", "month=1"), ("year=2019", "month=3")}
    assert_same_rows(
        exported_df, exports.build_wide_plays(recent_events_df, data.catalog())
    )
    assert_same_rows(
        exported_df, spark.read.parquet(str(folder)).select(*exported_df.columns)
    )
    with pytest.raises(FileExistsError):
        exports.overwrite_export(exported_df, str(tmp_path))


def test_sample_includes_all_rows_for_about_ten_percent_of_users(spark, large_folder):
    all_users = query_duckdb(
        large_folder,
        """SELECT user_id, count(*), count(*) FILTER (page = 'Play') FROM staging_events
           WHERE user_id IS NOT NULL GROUP BY user_id""",
    )
    sampled_users = to_sorted_rows(plans.sample_users_extract(spark, large_folder))
    assert set(sampled_users) <= set(all_users)
    assert (
        abs(len(sampled_users) - 0.1 * len(all_users))
        <= 1 + 1.2 * len(all_users) ** 0.5
    )

    user_ids_df = create_df(
        spark, "user_id bigint", [(None,), *((row[0],) for row in all_users)]
    )
    assert to_sorted_rows(exports.sample_users(user_ids_df)) == [
        row[:1] for row in sampled_users
    ]
