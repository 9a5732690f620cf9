"""Compare SQL-expressible queries with reference SQL on realistic, edge-case and empty data."""

from functools import partial

import pytest
from playmart.plans import duckdb_sql as plans_sql
from playmart.plans import queries as plans
from playmart.reports import queries as reports
from playmart.session import run_concurrently
from playmart.streaming import queries as streaming
from tests.support import assert_matches_sql, assert_unique_ids

EXPECTED_SQL_WITHOUT_IDS = {
    plans.build_songplays: plans_sql.PLAYS,
    plans.append_new_plays: plans_sql.APPENDED_PLAYS,
    plans.backfill_unmatched_plays: plans_sql.BACKFILLED_PLAYS,
    streaming.stream_songplays: plans_sql.PLAYS,
}

ATOMIC_JOBS = [
    plans.load_event_log,
    plans.load_song_files,
    plans.etl_full_run,
    reports.warehouse_check_report,
]


@pytest.fixture
def on_every_folder(spark, small_folder, awkward_folder, empty_folder):
    """Return a function that runs a check concurrently on all three data folders."""
    folders = (small_folder, awkward_folder, empty_folder)
    return lambda check: run_concurrently(
        spark, *(partial(check, folder) for folder in folders)
    )


@pytest.mark.parametrize("query", EXPECTED_SQL_WITHOUT_IDS)
def test_query_matches_sql_and_generates_unique_ids(spark, query, on_every_folder):
    def check_result(folder):
        plays_df = query(spark, folder)
        assert plays_df.dtypes[0] == ("songplay_id", "bigint")
        assert_unique_ids(plays_df)
        assert_matches_sql(
            plays_df.drop("songplay_id"), folder, EXPECTED_SQL_WITHOUT_IDS[query]
        )

    on_every_folder(check_result)
