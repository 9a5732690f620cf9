"""Reports on a few made-up events whose results are worked out by hand."""

from datetime import date

import pytest

from playmart.discovery import queries as discovery
from playmart.operators.repeats import exclude_existing_rows
from playmart.quality import queries as quality
from playmart.reports import queries as reports
from playmart.schema import STAGING_EVENTS
from playmart.streaming import queries as streaming
from tests import micro
from tests.support import (
    assert_same_rows,
    epoch_ms,
    create_df,
    to_sorted_rows,
    write_data_folder,
)

MONDAY_MS = epoch_ms("2019-01-07")
SECOND = 1000
HOUR = 3_600_000
DAY = 86_400_000
WEEK = 604_800_000


@pytest.fixture
def run(spark, tmp_path):
    def result(query, fields, *rows):
        usual = {**micro.EVENTS[0], "page": "Play", "length": 100.0}
        events = [usual | dict(zip(fields.split(), row)) for row in rows]
        folder = tmp_path / query.__name__
        return query(
            spark,
            write_data_folder(folder, staging_events=events, staging_songs=micro.SONGS),
        )

    return result


def test_cohort_retention(run):
    rows = [
        (1, MONDAY_MS, MONDAY_MS),
        (1, MONDAY_MS + WEEK, MONDAY_MS + 2 * WEEK),
        (1, None, MONDAY_MS - 1),
    ]
    rows += [
        (2, MONDAY_MS + WEEK - 1, MONDAY_MS + DAY),
        (3, MONDAY_MS, None),
        (4, None, MONDAY_MS),
    ]
    result = run(reports.cohort_retention, "user_id registration ts", *rows)
    week = date(2019, 1, 7)
    assert_same_rows(result, [(week, 0, 2, 3, 2 / 3), (week, 2, 1, 3, 1 / 3)])


def test_upgrade_funnel(run):
    steps = {
        1: [("Play", 0), ("UpgradeDone", 1), ("UpgradeOffer", 2), ("UpgradeDone", 5)],
        2: [("Play", 0), ("UpgradeOffer", 0), ("UpgradeDone", 1)],
        3: [("Play", 1), ("UpgradeOffer", 400), ("UpgradeDone", 400)],
    }
    rows = [
        (n, page, MONDAY_MS + hours * HOUR, "free")
        for n in steps
        for page, hours in steps[n]
    ]
    rows.append((4, "Play", MONDAY_MS, "paid"))
    result = run(reports.upgrade_funnel, "user_id page ts level", *rows)
    assert to_sorted_rows(result) == [(date(2019, 1, 7), 3, 2, 1, 5.0)]


def test_peak_concurrent_listens(run):
    starts = [(MONDAY_MS + seconds * SECOND,) for seconds in (-50, 10, 10, 50, 60, 200)]
    assert to_sorted_rows(run(reports.peak_concurrent_listens, "ts", *starts)) == [
        (date(2019, 1, 6), 1, 1, MONDAY_MS - 50 * SECOND),
        (date(2019, 1, 7), 4, 3, MONDAY_MS + 60 * SECOND),
    ]


def test_weekly_song_chart(run):
    rows = [("Dawn", "Alder", 1, MONDAY_MS - 1), ("Dusk", "Alder", 1, MONDAY_MS - 1)]
    rows += [("Dusk", "Alder", user, MONDAY_MS) for user in (1, 1, 2)] + [
        ("Dawn", "Birch", 1, MONDAY_MS)
    ]
    assert to_sorted_rows(
        run(reports.weekly_song_chart, "song artist user_id ts", *rows)
    ) == [
        (date(2018, 12, 31), 1, "SO1", 1, 1, None),
        (date(2018, 12, 31), 2, "SO2", 1, 1, None),
        (date(2019, 1, 7), 1, "SO2", 3, 2, 2),
        (date(2019, 1, 7), 2, "SO3", 2, 1, None),
    ]


def test_artist_flow_rank(run):
    """With one step from A to B, a = 0.075 + 0.425 * (1 - a) settles at 20 / 57."""
    scores = run(discovery.artist_flow_rank, "artist ts", ("Alder", 1), ("Birch", 2))
    assert dict(scores.collect()) == pytest.approx({"AR1": 20 / 57, "AR2": 37 / 57})


def test_shared_account_overlaps(run):
    stays = [
        (1, "Oslo", 0, 10),
        (2, "Oslo", 5, 20),
        (3, "Lima", 15, 30),
        (4, "Rome", 30, 35),
    ]
    rows = [(1, session, place, ts) for session, place, *ends in stays for ts in ends]
    rows += [(2, 1, "Oslo", 3), (2, 1, "Lima", 3), (3, 1, "Oslo", 1), (3, 1, "", 2)]
    result = run(
        reports.shared_account_overlaps, "user_id session_id location ts", *rows
    )
    assert to_sorted_rows(result) == [(1, 3, 35, 5, 2, 15), (2, 2, 0, 0, 0, None)]


def test_client_health_report(run):
    agent = "Tune/1.2 (Phone; Pear 9.1)"
    rows = [
        (agent, 200),
        (f'"{agent} more"', 404),
        (f" {agent}", 500),
        (None, None),
        ("", 200),
    ]
    assert to_sorted_rows(
        run(reports.client_health_report, "user_agent status", *rows)
    ) == [
        (None, None, None, None, 3, 3, 1, 1, 1 / 3, 1 / 2),
        ("Tune", "1.2", "Phone", "Pear", 2, 2, 1, 1, 1 / 2, 1 / 3),
    ]


def test_listener_recaps(run):
    rows = [(1, "Birch", MONDAY_MS + day * DAY, 9.9) for day in (0, 0, 1, 3)]
    rows += [(2, "Birch", MONDAY_MS, 0.5), (2, "Cedar", MONDAY_MS, 7.0)]
    assert to_sorted_rows(
        run(reports.export_listener_recaps, "user_id artist ts length", *rows)
    ) == [
        (1, 3, 27, ["Birch"], "Dawn", "Birch", 2, 1, 0.5),
        (2, 2, 7, ["Birch", "Cedar"], "Dawn", "Birch", 1, 2, 0.0),
    ]


def test_events_whose_hashes_collide_stay_two(spark, run):
    # Made-up user agents that xxhash64 maps to the same value under every seed.
    halves = [("vGzZRzBJ", "zzzzxYy6"), ("ZzAuzezz", "zzzzZz9z")]
    rows = [(first + "-" * 24 + second + "-" * 24,) for first, second in halves]
    assert run(reports.session_summary, "user_agent", *rows).first().events == 2
    assert run(reports.peak_concurrent_listens, "user_agent", *rows).first().peak == 2
    assert run(quality.match_one_song_per_listen, "user_agent", *rows).count() == 2
    assert run(streaming.stream_dedupe_events, "user_agent", *rows).count() == 2
    new, known = (
        create_df(spark, STAGING_EVENTS.columns, [{"user_agent": text}])
        for (text,) in rows
    )
    assert exclude_existing_rows(new, known).count() == 1
