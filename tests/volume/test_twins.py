"""Set similarity search scales linearly with the number of set elements."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from playmart.operators.set_similarity import find_similar_pairs
from tests.support import create_df


def test_skips_lsh_banding_for_sets_of_rare_elements(spark, shuffles):
    members_df = spark.range(20_000).selectExpr(
        "id div 10 AS set_id", "if(id < 20, id % 10, if(id % 10 = 0, 0, id)) AS element"
    )
    with shuffles() as shuffled:
        assert find_similar_pairs(members_df, Fraction(1, 2), 8, 1e-3).collect() == [
            (0, 1, 10, 1.0)
        ]
    assert shuffled.rows < 5 * 20_000


@pytest.mark.parametrize("crowd", [1, 12, 40])
def test_finds_pairs_above_and_below_element_frequency_threshold(spark, crowd):
    rng = random.Random(crowd)
    sets = [
        {int(60 * rng.random() ** 3) for _ in range(rng.randint(2, 12))}
        for _ in range(200)
    ]
    expected = [
        (id_a, id_b, len(set_a & set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(enumerate(sets), 2)
        if 2 * len(set_a & set_b) >= len(set_a | set_b)
    ]
    rows = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    members_df = create_df(spark, "set_id bigint, element bigint", rows)
    pairs = find_similar_pairs(members_df, Fraction(1, 2), crowd=crowd).collect()
    assert sorted((*sorted(row[:2]), row.shared) for row in pairs) == expected != []
