"""Query plans for large and skewed data, triggered by lowering Spark's thresholds."""

import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from math import comb
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit, repeat, xxhash64

from playmart import scratch, storage
from playmart.discovery import queries as discovery
from playmart.operators.joins import replicated, spread_join
from playmart.operators.ranking import top_per_group
from playmart.operators.set_similarity import find_lsh_candidates, find_nearest_sets
from playmart.plans import builds
from playmart.plans.star import StagedStar, StoredStar
from playmart.quality import queries as quality
from playmart.quality.matching import match_nearest_duration
from playmart.reports import plays
from playmart.reports import queries as reports
from playmart.schema import SONGPLAYS, SONGS, STAGING_EVENTS, TIME, USERS
from playmart.sources.dataset import Dataset
from playmart.sources.delivery import parse_log_lines
from playmart.sources.records import get_valid_records
from playmart.warehouse import Warehouse
from tests.support import LOG_MAPPING, get_final_plan, create_df, to_sorted_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": 100,
}


@pytest.fixture(scope="module")
def stored(spark, small_folder):
    warehouse = Warehouse.new(spark, "plans")
    builds.store_star(warehouse, StagedStar.of(Dataset(spark, small_folder)))
    return warehouse


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the events share one song and another third share one timestamp."""
    events = spark.range(150_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 5000)) AS song",
        "'Alder' AS artist",
        "if(id % 3 = 1, 0, id * 1000) AS ts",
        "xxhash64(id) AS user_id",
        "id AS session_id",
        *(f"string(NULL) AS {name}" for name in ("level", "location", "user_agent")),
    )
    catalog = spark.range(5000).selectExpr(
        "string(id) AS title",
        "'Alder' AS artist_name",
        "hex(id) AS song_id",
        "'AR1' AS artist_id",
    )
    return StagedStar(
        scratch.materialize(events, "events"), scratch.materialize(catalog, "songs")
    )


def test_plays_join_time_dimension_without_shuffle(stored, settings):
    settings(NO_BROADCAST_CONF)
    plan = get_final_plan(StoredStar(stored).timed_plays(col("day") == 5))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_dimensions_are_broadcast_only_below_size_limit(stored, settings):
    settings(NO_BROADCAST_CONF)
    assert (
        get_final_plan(plays.plays_on_day(StoredStar(stored))).count(
            "BroadcastHashJoin"
        )
        == 3
    )
    assert "Broadcast" not in get_final_plan(
        plays.plays_on_day(StoredStar(stored, 1_000))
    )


def test_highly_compressed_large_table_is_not_broadcast(spark, settings):
    settings(NO_BROADCAST_CONF)
    wide_df = spark.range(1_000).withColumn("text", repeat(lit("x"), 10_000))
    joined = spark.range(10).join(
        replicated(scratch.materialize(wide_df, "wide"), 2**20), "id"
    )
    assert "Broadcast" not in get_final_plan(joined)


def test_catalog_join_splits_skewed_song_partition(skewed, settings):
    settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    for matched in (skewed.table(SONGPLAYS), skewed.weighted_plays()):
        assert "skew=true" in get_final_plan(
            matched.groupBy("song_id").agg(F.max("user_id"))
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_spread_join_splits_hot_key_when_plain_join_does_not(skewed, settings, how):
    settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    lookup = (
        skewed.catalog.filter("title != '1'")
        .groupBy(col("title").alias("song"))
        .count()
    )

    def get_plan(joined):
        return get_final_plan(joined.groupBy("song").agg(F.max(xxhash64("*"))))

    assert "skew=true" not in get_plan(skewed.events.join(lookup, "song", how))
    assert "skew=true" in get_plan(spread_join(skewed.events, lookup, ["song"], how))


def test_skewed_timestamp_is_written_by_multiple_tasks(skewed, settings, warehouse):
    settings(SMALL_PARTITIONS_CONF)
    warehouse.append(SONGPLAYS, skewed.table(SONGPLAYS))
    hot_key_df = warehouse.read(SONGPLAYS).filter(
        "start_time = TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    assert hot_key_df.select(input_file_name()).distinct().count() > 2
    assert warehouse.read(SONGPLAYS).select("songplay_id").distinct().count() == 150_000


def test_predicted_bucket_skew_matches_actual_write(spark, warehouse, awkward_folder):
    bucketed = Warehouse(spark, f"{warehouse.location}-64", buckets=64)
    by_user = replace(SONGPLAYS, distributed_by="user_id")
    bucketed.append(
        by_user, StagedStar.of(Dataset(spark, awkward_folder)).table(SONGPLAYS)
    )
    files = bucketed.read(by_user).select(input_file_name()).collect()
    bucket_sizes = Counter(re.search(r"_(\d{5})\.c\d", name)[1] for (name,) in files)
    max_size = max(bucket_sizes.values())

    report = quality.distribution_key_skew(spark, awkward_folder)
    assert to_sorted_rows(report.filter("column_name = 'user_id'")) == [
        ("user_id", len(files), len(bucket_sizes), max_size, max_size * 64 / len(files))
    ]
    assert report.count() == 4


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = get_final_plan(top_per_group(skewed.events, ["song"], ["ts"], 3))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_frequent_elements_do_not_cause_pair_explosion(spark):
    """A self-join on the three common elements would produce 10^10 rows."""
    sets = spark.range(100_000).withColumnRenamed("id", "set_id")
    members = sets.selectExpr(
        "set_id", "explode(array(-1, -2, -3, set_id div 2)) AS element"
    )
    nearest = (
        find_nearest_sets(members, 2).filter("set_id = 501").orderBy("place").collect()
    )
    assert nearest == [(501, 1, 500, 4, 1.0), (501, 2, 0, 3, 0.6)]


def test_lsh_collision_rate_drops_at_scale_with_only_frequent_elements(
    spark, record_property
):
    def compute_collision_rate(num_sets):
        members = spark.range(20 * num_sets).selectExpr(
            "id div 20 AS set_id", "pmod(xxhash64(id), 200) AS element"
        )
        num_candidates = find_lsh_candidates(
            members.distinct(), Fraction(1, 2), 1, 1e-3
        ).count()
        record_property(f"candidates_of_{num_sets}", num_candidates)
        return num_candidates / comb(num_sets, 2)

    assert 0 < compute_collision_rate(10_000) < compute_collision_rate(1_000) / 3


def test_nearest_sets_with_many_combinations_of_frequent_elements(spark):
    """Nearly all 12,000 sets have a unique combination of the 20 frequent elements."""
    rng = np.random.default_rng(0)
    frequent = (rng.random((12_000, 20)) < 0.35).astype(int)
    num_unique = rng.integers(1, 30, 12_000)
    rows = np.argwhere(frequent).tolist()
    rows += [
        (n, 100 * (n + 1) + i)
        for n, count in enumerate(num_unique)
        for i in range(count)
    ]
    nearest = find_nearest_sets(
        create_df(spark, "set_id bigint, element bigint", rows), 5
    )

    sizes = frequent.sum(axis=1) + num_unique
    expected = []
    for n in range(0, len(frequent), 100):
        overlap = frequent @ frequent[n]
        ranked = np.argsort(-overlap / (sizes + sizes[n] - overlap), kind="stable")
        neighbors = ranked[(overlap[ranked] >= 2) & (ranked != n)][:5]
        expected += [
            (n, rank, neighbor) for rank, neighbor in enumerate(neighbors, start=1)
        ]
    assert [row[:3] for row in to_sorted_rows(nearest) if row[0] % 100 == 0] == expected


@pytest.mark.parametrize(
    "shared, own", [("artist_id", "song_id"), ("song_id", "artist_id")]
)
def test_ids_with_many_versions_do_not_cause_join_fanout(spark, shared, own):
    """Joining all versions of the single user and ``shared`` id would produce 10^10 rows."""
    events = spark.range(100_000).selectExpr(
        "string(if(id < 100, id % 2, id)) AS song",
        "song AS artist",
        "4 * 86400000L AS ts",
        "1L AS user_id",
        "1L AS session_id",
        "string(id) AS first_name",
        *(
            f"'' AS {name}"
            for name in ("last_name", "gender", "level", "location", "user_agent")
        ),
    )
    catalog = spark.range(100_000).selectExpr(
        *(f"string(id) AS {name}" for name in (own, "title", "artist_name")),
        *(f"'' AS {name}" for name in (shared, "artist_location")),
        *(
            f"0 AS {name}"
            for name in ("year", "duration", "artist_latitude", "artist_longitude")
        ),
    )
    star = StagedStar(events, catalog)
    assert plays.top_songs(star, 2).collect() == [("0", "0", 50), ("0", "1", 50)]
    assert plays.plays_on_day(star, n=2).collect() == [("0", "0", "0", 5, 1, 1970)] * 2


def test_top_songs_with_skewed_song_id_artist_id_and_title(spark):
    catalog = spark.range(135_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS song_id",
        "if(id div 3 % 3 = 0, 'hot', string(id)) AS artist_id",
        "if(id div 9 % 3 = 0, 'Hot', string(id)) AS title",
        "string(1000000 + id) AS artist_name",
        "'' AS artist_location",
        "id AS duration",
        *(f"0 AS {name}" for name in ("year", "artist_latitude", "artist_longitude")),
    )
    events = catalog.selectExpr(
        "title AS song", "artist_name AS artist", "0L AS ts", "1L user_id"
    )
    # 15,000 plays have both hot ids, and each joins to 15,000 song versions with the hot title.
    # Another 10,000 plays match that title once.
    expected_plays = 15_000 * 15_000 + 10_000
    top_songs = plays.top_songs(StagedStar(events, catalog), 2).collect()
    assert top_songs == [
        ("Hot", "1000000", expected_plays),
        ("Hot", "1000001", expected_plays),
    ]


@pytest.mark.parametrize("varying", ["title", "artist_name"])
def test_top_song_can_be_least_frequent_name_for_each_id(spark, varying):
    versions = spark.range(9).selectExpr(
        "string(id div 3) AS song_id",
        "song_id AS artist_id",
        "'Same' AS title",
        "'Same' AS artist_name",
        "string(id) AS artist_location",
        "id AS duration",
        *(f"0 AS {name}" for name in ("year", "artist_latitude", "artist_longitude")),
    )
    catalog = versions.withColumn(
        varying, expr("if(duration % 3 = 0, 'Same', song_id)")
    )
    events = catalog.selectExpr(
        "title AS song", "artist_name AS artist", "0L AS ts", "1L user_id"
    )
    # Each id has 2 * 2 + 3 plays, each joined to three versions in the other dimension. These 21
    # rows count twice for the id-specific name and once for the name shared by all three ids.
    star = StagedStar(events, catalog)
    assert plays.top_songs(star, 1).collect() == [("Same", "Same", 3 * 21)]
    assert [row.plays for row in plays.top_songs(star, 2).collect()] == [3 * 21, 2 * 21]


def test_nearest_duration_match_with_many_lengths_and_candidates_per_title(
    spark, settings
):
    settings(SMALL_PARTITIONS_CONF | {"spark.sql.shuffle.partitions": 8})
    base_df = spark.range(50_000).selectExpr(
        "id", "'Dawn' AS song", "'Alder' AS artist"
    )
    events = base_df.selectExpr(
        "*",
        "'Play' page",
        "id + 0.75D length",
        "id ts",
        "1L user_id",
        "1L session_id",
        "'' level",
    )
    catalog = base_df.selectExpr(
        "song title",
        "artist artist_name",
        "string(id) song_id",
        "'' artist_id",
        "1D * id duration",
    )
    matched = match_nearest_duration(events, catalog)
    assert (
        matched.filter("song_id = least(ts + 1, 49999) AND candidates = 50000").count()
        == 50_000
    )
    sparse_matches = match_nearest_duration(
        events, catalog.filter("duration IN (0, 40000)")
    )
    assert to_sorted_rows(sparse_matches.groupBy("song_id").count()) == [
        ("0", 20_000),
        ("40000", 30_000),
    ]


def test_time_dimension_join_splits_skewed_timestamp_partition(
    skewed, settings, warehouse
):
    warehouse.append_all(
        (SONGPLAYS, skewed.table(SONGPLAYS)), (TIME, skewed.table(TIME))
    )
    settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    star = StoredStar(warehouse, bucket_limit_bytes=2**20)
    assert "skew=true" in get_final_plan(plays.plays_by_weekday_and_hour(star))


@pytest.mark.parametrize("table", [SONGPLAYS, USERS])
def test_valid_rows_and_rejects_share_one_event_scan(
    spark, warehouse, awkward_folder, table
):
    dataset = Dataset(spark, awkward_folder)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    events = dataset.events().mapInArrow(count_rows, STAGING_EVENTS.ddl)
    builds.store_star(warehouse, StagedStar(events, dataset.catalog()), [table])
    assert rows_scanned.value == dataset.events().count()


def test_invalid_timestamp_filter_is_pushed_down(spark, small_folder):
    plan = get_final_plan(
        builds.build_time_rejects(Dataset(spark, small_folder).events())
    )
    assert "PushedFilters: [Or(Or(IsNull(ts)" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_folder, stored, settings
):
    settings({"spark.sql.maxMetadataStringLength": 2_000})
    weekday_plan = get_final_plan(reports.plays_on_weekday(spark, small_folder))
    assert "GreaterThanOrEqual(ts,1541030400000)" in weekday_plan
    level_plan = get_final_plan(reports.plays_by_level(spark, small_folder))
    assert (
        "struct<artist:string,level:string,song:string,ts:bigint,user_id:bigint>"
        in level_plan
    )
    assert "EqualTo(page,Play)" in get_final_plan(
        reports.approx_heavy_songs(spark, small_folder)
    )
    assert "GreaterThan(year,2010)" in get_final_plan(
        stored.read(SONGS).filter("year > 2010")
    )


def test_each_record_is_parsed_once(spark, tiny_folder, settings):
    settings({"spark.sql.debug.maxToStringFields": 1_000})
    records = parse_log_lines(Dataset(spark, tiny_folder).log_lines(), LOG_MAPPING)
    plan = get_final_plan(
        get_valid_records(records, STAGING_EVENTS).filter("ts > 0 AND level = 'paid'")
    )
    assert plan.count("from_json") == 1 and "parseJson" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.match_normalized,
        quality.match_misspelled_titles,
        reports.song_skip_rates,
        reports.active_users_rolling,
        reports.peak_concurrent_listens,
        discovery.similar_artists,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition_window(
    spark, tiny_folder, query
):
    plan = get_final_plan(query(spark, tiny_folder))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1).coalesce(1), "probe").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_outputs_use_configured_output_folder(spark, settings, tmp_path):
    settings({scratch.OUTPUT_FOLDER_SETTING: tmp_path})
    assert str(tmp_path) in Warehouse.new(spark, "kept").location


def test_cluster_never_falls_back_to_local_folder():
    def mock_cluster_session(warehouse_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse_dir}
        )

    assert (
        scratch.get_shared_folder(mock_cluster_session("hdfs:/tables"))
        == "hdfs:/tables"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_cluster_session("file:/tables"))


def test_superseded_scratch_tables_are_deleted(spark):
    first = scratch.materialize(spark.range(3).coalesce(1), "probe")
    (file,) = first.inputFiles()
    second = scratch.replace_materialized(first, first.selectExpr("id + 1"), "probe")
    assert not storage.exists(spark, file) and to_sorted_rows(second) == [
        (1,),
        (2,),
        (3,),
    ]
