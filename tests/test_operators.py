"""Compare the generic operators with brute-force Python implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col

from playmart.functions import calendar
from playmart.functions.text import normalize_for_matching
from playmart.operators import graphs
from playmart.operators.days import day_range_filter
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.ranking import with_sequential_id
from playmart.operators.repeats import exclude_existing_rows
from playmart.operators.set_similarity import find_nearest_sets, find_similar_pairs
from playmart.quality import queries as quality
from tests.support import assert_same_rows, create_df, to_sorted_rows, query_duckdb


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(row[-1] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return row[-1]


def generate_random_sets(seed, count=70, elements=30):
    """Generate sets with skewed element frequencies and many duplicates and near-duplicates."""
    rng = random.Random(seed)
    sets = []
    for _ in range(count):
        if sets and rng.random() < 0.4:
            sets.append(
                rng.choice(sets) ^ set(rng.sample(range(elements), rng.randrange(4)))
            )
        else:
            density = rng.choice([0.6, 1.5, 4])
            sets.append(
                {e for e in range(elements) if rng.random() < density / (e + 1) ** 0.8}
            )
    return sets


def create_set_members_df(spark, sets):
    rows = [
        (set_id, element) for set_id, members in enumerate(sets) for element in members
    ]
    return create_df(spark, "set_id int, element int", rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_ids_are_gapless_regardless_of_partitioning(
    spark, settings, partitions
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    values = (
        [None] * 40
        + ["copy"] * 300
        + [str(number) for number in range(200)]
        + ["𝒦", "￮"]
    )
    df = create_df(spark, "value string", zip(values)).repartition(partitions)
    numbered_df = with_sequential_id(df, "id", ["value"], seed=2**40, step=3)
    indexed_rows = enumerate(to_sorted_rows(zip(values)))
    assert to_sorted_rows(numbered_df) == [
        (2**40 + 3 * i, *row) for i, row in indexed_rows
    ]


def test_exclude_existing_rows_uses_same_equality_as_distinct(spark):
    texts = [None, "", "a", "ab", "b"]
    numbers = [None, 0.0, -0.0, math.nan, -math.nan]
    rows = [(a, b, x) for a in texts for b in texts for x in numbers] * 2
    df = create_df(spark, "a string, b string, x double", rows)
    existing_df = df.filter("a IS NULL OR b = ''").distinct()
    assert (
        df.distinct().count() == 75
        and exclude_existing_rows(df, df.distinct()).isEmpty()
    )
    assert exclude_existing_rows(df, existing_df).count() == 2 * 4 * 4 * len(numbers)


def test_normalize_for_matching(spark):
    expected = {
        " CAFÉ\t\r\n au  lait ": "café au lait",
        "ΟΔΟΣ İI": "οδος i̇i",
        "a b ﬁ": "a b ﬁ",
        "": "",
        None: None,
    }
    df = create_df(spark, "text string", zip(expected))
    assert (
        dict(df.select("text", normalize_for_matching(col("text"))).collect())
        == expected
    )


def test_day_range_filter_covers_non_contiguous_dates(spark):
    days = [date(1969, 12, 1) + timedelta(days=n * (n + 1) // 2) for n in range(60)]
    bounds = [
        calendar.midnight_ms(day) + ms
        for day in days
        for ms in (0, calendar.DAY_MS - 1)
    ]
    df = create_df(
        spark, "ts bigint", zip([*bounds, None, bounds[-1] + 1, bounds[-2] - 1])
    )
    assert_same_rows(
        df.filter(day_range_filter("ts", map(calendar.epoch_day, days))), zip(bounds)
    )
    assert to_sorted_rows(df.filter(day_range_filter("ts", [None]))) == [(None,)]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_edit_distance_join(spark, max_edits):
    rng = random.Random(max_edits)
    words = {"".join(rng.choices("abé🎵", k=rng.randrange(10))) for _ in range(350)}
    left_df = create_df(spark, "one string", zip(words))
    pairs_df = edit_distance_join(
        left_df, "one", left_df.toDF("other"), "other", [], max_edits
    )
    distances = (
        (left, right, edit_distance(left, right)) for left in words for right in words
    )
    assert set(to_sorted_rows(pairs_df)) == {
        pair for pair in distances if pair[2] <= max_edits
    }


def test_match_misspelled_titles(spark, any_folder):
    candidates = query_duckdb(
        any_folder,
        """SELECT song, artist, events, song_id, title
           FROM (SELECT song, artist, count(*) AS events FROM staging_events
                 ANTI JOIN staging_songs ON song = title AND artist = artist_name GROUP BY ALL)
           JOIN staging_songs ON artist = artist_name WHERE song || title || song_id IS NOT NULL""",
    )
    fuzzy_matches = defaultdict(list)
    for song, artist, event_count, song_id, title in candidates:
        if (
            abs(len(song) - len(title)) <= 2
            and (distance := edit_distance(song, title)) <= 2
        ):
            fuzzy_matches[song, artist, event_count].append((distance, song_id, title))
    expected = [
        (*key, *min(matches)[1:], min(matches)[0])
        for key, matches in fuzzy_matches.items()
    ]
    assert_same_rows(quality.match_misspelled_titles(spark, any_folder), expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(text) for text in ("1/2", "1/5", "9/10", "1")]
)
def test_find_similar_pairs(spark, threshold):
    sets = generate_random_sets(threshold.denominator, count=150, elements=120)
    expected = [
        (frozenset((a, b)), len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and len(left & right) >= threshold * len(left | right)
    ]
    actual = find_similar_pairs(
        create_set_members_df(spark, sets), threshold, min_size=3
    ).collect()
    assert len(actual) == len(expected) > 0
    assert {(frozenset(row[:2]), *row[2:]) for row in actual} == set(expected)


@pytest.mark.parametrize(
    "crowd, elements", [(1, 30), (2, 400), (12, 30), (35, 30), (1000, 30)]
)
def test_nearest_sets_are_exact_regardless_of_frequent_element_count(
    spark, crowd, elements
):
    sets = generate_random_sets(crowd, elements=elements)
    neighbours = defaultdict(list)
    for (a, left), (b, right) in permutations(enumerate(sets), 2):
        if len(left & right) >= 2:
            neighbours[a].append(
                (-len(left & right) / len(left | right), b, len(left & right))
            )
    expected = [
        (a, rank, b, overlap, -neg_jaccard)
        for a, candidates in neighbours.items()
        for rank, (neg_jaccard, b, overlap) in enumerate(
            sorted(candidates)[:3], start=1
        )
    ]
    assert_same_rows(
        find_nearest_sets(create_set_members_df(spark, sets), 3, crowd), expected
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(0).sample(range(2000), 2000)
    chain = nodes[:1500]
    star = nodes[1500:1990]
    cycle = nodes[1990:1999]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (nodes[-1], nodes[-1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        graphs.connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_detects_planted_communities_despite_hub_node(spark, caplog):
    rng = random.Random(0)
    planted = [range(start, start + 40) for start in range(0, 200, 40)]
    groups = [[200, *rng.sample(planted[i % 5], 6)] for i in range(1500)]
    rows = [
        (node, i) for i, group in enumerate([*groups, range(200)]) for node in group
    ]
    with caplog.at_level("INFO", graphs.logger.name):
        members_df = graphs.detect_communities(
            create_df(spark, "node bigint, group bigint", rows)
        )
    node_labels = {row.node: row.community for row in members_df.collect()}
    top_labels = [
        Counter(map(node_labels.get, nodes)).most_common(1)[0] for nodes in planted
    ]
    assert (
        len({label for label, _ in top_labels}) == 5
        and min(size for _, size in top_labels) >= 36
    )
    modularity = [r.args[0] for r in caplog.records if r.name == graphs.logger.name]
    assert len(modularity) > 7 and modularity[-1] - modularity[-2] <= 1e-4
