"""An incremental load does not shuffle unaffected historical events."""

from playmart.plans.increments import stage_new_events
from playmart.plans.update import stage_star_additions
from playmart.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from tests.support import to_sorted_rows
from tests.volume.events import catalog, events


def test_shuffles_existing_events_only_for_new_songs(spark, warehouse, shuffles):
    warehouse.append(STAGING_EVENTS, events(spark.range(20_000)))
    staged = (
        stage_new_events(warehouse, events(spark.range(19_999, 20_001))),
        warehouse.stage(STAGING_SONGS, catalog(spark.range(19_998, 20_005))),
    )
    with shuffles() as shuffled:
        warehouse.commit(*staged, *stage_star_additions(warehouse, *staged))
    assert to_sorted_rows(warehouse.read(SONGPLAYS).select("user_id")) == [
        (19_998,),
        (19_999,),
        (20_000,),
    ]
    assert shuffled.rows < 1_000
