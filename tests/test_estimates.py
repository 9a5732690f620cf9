"""Compare sketch-based estimates with exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playmart.plans.duckdb_sql import STAR
from playmart.plans.star import StagedStar
from playmart.reports import estimates
from playmart.reports import queries as reports
from playmart.schema import STAGING_SONGS
from tests import micro
from tests.support import assert_same_rows, create_df, to_sorted_rows, query_duckdb


def test_artist_listener_counts_are_exact_at_low_cardinality(spark, any_folder):
    exact_sql = f"""WITH {STAR}
        SELECT artist_id, count(*), count(DISTINCT user_id) FROM songplays GROUP BY artist_id"""
    listeners_df = reports.approx_artist_listeners(spark, any_folder)
    assert_same_rows(listeners_df, query_duckdb(any_folder, exact_sql))


def test_active_user_counts_are_exact_at_low_cardinality(spark, any_folder):
    exact_sql = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(nullif(grain, 'all'), epoch_ms(ts))::date),
            count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM staging_events)
        WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""
    rollup_df = reports.approx_active_users_rollup(spark, any_folder)
    assert_same_rows(rollup_df, query_duckdb(any_folder, exact_sql))


def test_high_cardinality_sketches_are_accurate_size_bounded_and_ignore_duplicates(
    spark,
):
    num_users = 300_000
    events_df = spark.range(num_users).selectExpr(
        "id AS user_id",
        "id % 3 * 86400000 AS ts",
        "'Dawn' AS song",
        "'Alder' AS artist",
    )
    catalog_df = create_df(spark, STAGING_SONGS.columns, micro.SONGS)

    def estimate_user_counts(df):
        sketches_df = estimates.build_daily_audience_sketches(df)
        assert sketches_df.agg(F.max(length("users"))).first()[0] < 129 * 1024
        total_users = (
            estimates.roll_up_audience(sketches_df)
            .filter("grain = 'all'")
            .first()
            .users
        )
        return (
            total_users,
            estimates.artist_listeners(StagedStar(df, catalog_df)).first().listeners,
        )

    baseline = estimate_user_counts(events_df.coalesce(1))
    assert baseline == pytest.approx((num_users, num_users), rel=0.05)
    assert estimate_user_counts(events_df.union(events_df).repartition(5)) == baseline


def test_session_quantile_rank_error_is_within_half_a_percent(spark, any_folder):
    durations = dict(
        query_duckdb(
            any_folder,
            """SELECT date_trunc('month', epoch_ms(start))::date, list(span ORDER BY span)
               FROM (SELECT min(ts) AS start, max(ts) - min(ts) AS span FROM staging_events
                     WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
                     GROUP BY user_id, session_id) GROUP BY 1""",
        )
    )
    rows = to_sorted_rows(reports.approx_session_quantiles(spark, any_folder))
    assert [row[:2] for row in rows] == [
        (key, len(durations[key])) for key in sorted(durations)
    ]
    for month, sessions, *quantiles in rows:
        for prob, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((prob - 0.005) * sessions), 1)
            assert (
                estimate
                in durations[month][min_rank - 1 : math.ceil((prob + 0.005) * sessions)]
            )


def assert_heavy_hitter_songs(actual_df, counts, total):
    rows_by_song = {(row.song, row.artist): row for row in actual_df.collect()}
    assert {song for song, count in counts.items() if count >= 0.002 * total} <= set(
        rows_by_song
    )
    for song, row in rows_by_song.items():
        assert counts[song] >= 0.001 * total
        assert abs(row.listens - counts[song]) <= 0.001 * total
        assert row.total_listens == total


def test_heavy_hitters_are_within_error_bounds(spark, any_folder):
    exact_sql = """SELECT song, artist, count(*) FROM staging_events
               WHERE page = 'Play' AND song || artist IS NOT NULL GROUP BY ALL"""
    counts = {
        (song, artist): count
        for song, artist, count in query_duckdb(any_folder, exact_sql)
    }
    assert_heavy_hitter_songs(
        reports.approx_heavy_songs(spark, any_folder), counts, sum(counts.values())
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_000_000
    events_df = spark.range(total).selectExpr(
        "'Play' AS page",
        "if(id % 500 < 100, concat('12:', id % 500), string(id)) AS song",
        "':🎵' AS artist",
    )
    counts = {(f"12:{number}", ":🎵"): total // 500 for number in range(100)}
    assert_heavy_hitter_songs(
        estimates.find_heavy_hitter_songs(events_df), counts, total
    )
