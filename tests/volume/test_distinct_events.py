"""Full event rows are shuffled only for file layout, and are copied to an inbox unsorted."""

import pyarrow.parquet as pq

from playmart.operators.repeats import exclude_existing_rows_by_hash
from playmart.streaming import loading
from playmart.streaming.runner import replay
from tests.support import create_arrow_table, create_df, to_sorted_rows
from tests.volume.events import events


def test_shuffles_batch_once_without_shuffling_stored_events(
    spark, warehouse, shuffles
):
    def make_batch(start, end):
        digests = "concat_ws('', transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 256)))"
        return events(spark.range(start, end), user_agent=digests)

    warehouse.commit(*loading.append_distinct_events(warehouse, make_batch(0, 2_000)))
    incoming_df = make_batch(1_990, 4_000).union(make_batch(3_990, 4_000))
    with shuffles() as shuffled:
        warehouse.commit(*loading.append_distinct_events(warehouse, incoming_df))
    stored_df = warehouse.read(loading.DISTINCT_EVENTS).drop("event_date")
    assert to_sorted_rows(stored_df) == to_sorted_rows(make_batch(0, 4_000))
    assert shuffled.bytes < 1.5 * 2_000 * 1_024


def test_distinguishes_rows_with_hash_collisions(spark):
    """Hashing skips nulls, so all of these rows have the same hash."""
    schema = "a string, b string, c string"
    first = ("x", None, None)
    second = (None, "x", None)
    third = (None, None, "x")
    incoming_df = create_df(spark, schema, [first, second, second, third])
    existing_df = create_df(spark, schema, [first])
    assert to_sorted_rows(
        exclude_existing_rows_by_hash(incoming_df, existing_df)
    ) == to_sorted_rows([second, second, third])
    assert to_sorted_rows(
        exclude_existing_rows_by_hash(incoming_df, existing_df, once=True)
    ) == to_sorted_rows([second, third])


def test_replay_splits_batches_evenly_across_file_boundaries(warehouse, tmp_path):
    table_dir, batches = tmp_path / "odd name", []
    table_dir.mkdir()
    for name, numbers in {
        "a 1": range(2),
        "b": (),
        "c+": range(2, 9),
        "d": range(9, 11),
    }.items():
        pq.write_table(
            create_arrow_table({"n": "bigint"}, zip(numbers)),
            table_dir / f"{name}.parquet",
        )

    def record_batch(_, batch_df):
        batches.append([number for (number,) in to_sorted_rows(batch_df)])
        return []

    replay([str(table_dir)], "n bigint", warehouse, record_batch)
    assert batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10]]
