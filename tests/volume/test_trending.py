"""Only candidate songs for the trending chart are aggregated by window."""

from playmart.streaming import totals
from tests.support import create_df
from tests.volume.events import events


def test_window_aggregation_does_not_shuffle_long_tail_songs(
    spark, warehouse, shuffles
):
    listens_df = events(spark.range(21_000), song="if(id < 1000, id % 5, id)")
    with shuffles() as shuffled:
        warehouse.commit(*totals.update_trending(warehouse, listens_df))
    chart_df = warehouse.read(totals.TRENDING_SONGS)
    assert (
        chart_df.filter("listens = 200 AND song = place - 1").count()
        == chart_df.count()
        == 20
    )
    assert shuffled.rows < 2.5 * 20_000


def test_song_can_rank_first_in_window_without_ranking_first_in_any_slot(
    spark, warehouse
):
    rows = [
        (song, "Alder", slot * totals.CHART_SLIDE_MS, "Play")
        for slot in range(4)
        for song in ["Always"] * 2 + [f"Brief {slot}/{n}" for n in range(5)] * 8
    ]
    listens_df = create_df(
        spark, "song string, artist string, ts bigint, page string", rows
    )
    warehouse.commit(*totals.update_trending(warehouse, listens_df))
    daily_chart_df = warehouse.read(totals.TRENDING_SONGS).filter(
        "window_start = TIMESTAMP_NTZ '1970-01-01'"
    )
    assert daily_chart_df.filter("place = 1").select("song", "listens").collect() == [
        ("Always", 8)
    ]
