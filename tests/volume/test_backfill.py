"""Backfill handles skew: no single task sorts all events for a hot key."""

import pytest

from playmart.plans import increments
from tests.support import to_sorted_rows
from tests.volume.events import catalog, events


@pytest.fixture
def half_hits(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return events(
        spark.range(200_000), song="if(id % 2 = 0, 0, id % 1000)", ts="1000 * id"
    )


@pytest.mark.parametrize("first_listed, expected", [(0, 50_000), (1, 150_000)])
def test_hot_key_is_split_whether_matched_or_not(
    spark, half_hits, shuffles, first_listed, expected
):
    unmatched_df = increments.find_unmatched_events(
        half_hits, catalog(spark.range(first_listed, 500))
    )
    with shuffles() as metrics:
        assert unmatched_df.count() == expected
    assert metrics.task_rows < 60_000


def test_backfill_joins_hot_key_to_all_matching_catalog_rows(
    spark, half_hits, warehouse, shuffles
):
    warehouse.append(increments.WAITING_EVENTS, half_hits)
    with shuffles() as metrics:
        plays = increments.backfill_plays(
            warehouse, catalog(spark.range(2).union(spark.range(1)))
        )
    assert to_sorted_rows(plays.groupBy("song_id").count()) == [
        ("0", 200_000),
        ("1", 200),
    ]
    assert warehouse.read(increments.WAITING_EVENTS).count() == 99_800
    assert metrics.task_rows < 60_000
