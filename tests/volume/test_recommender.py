"""Scenes that cannot contribute a recommendation are pruned, and top-k results remain exact."""

import random
from collections import Counter

from playmart.models.recommender import ArtistRecommender
from tests.support import assert_same_rows, create_df


def test_multi_scene_users_get_exact_top_k_from_pruned_candidates(spark, shuffles):
    rng = random.Random(0)
    members = [
        (f"{scene}/{rank:02}", str(scene), rank, 1 / (rank // 2 + 2 + scene % 7))
        for scene in range(100)
        for rank in range(3 if scene % 10 == 1 else 20 if scene else 90)
    ]
    histories = [rng.sample(members, 100) for _ in range(100)]
    histories += [members[:depth] + members[-1:] for depth in (55, 61, 62, 70)] + [
        members[1:70]
    ]
    expected = []
    for user, history in enumerate(histories):
        scene_counts = Counter(scene for _, scene, _, _ in history)
        candidates = set(members) - set(history)
        top_k = sorted(
            (-scene_counts[scene] * share, artist)
            for artist, scene, _, share in candidates
        )[:10]
        expected += [
            (user, n, artist, -score)
            for n, (score, artist) in enumerate(top_k, start=1)
        ]

    model = ArtistRecommender(
        create_df(
            spark,
            "artist_id string, scene_id string, rank bigint, share double",
            members,
        ),
        create_df(
            spark, "rank bigint, artist_id string", enumerate(row[0] for row in members)
        ),
    )
    rows = [
        (user, artist, 1)
        for user, history in enumerate(histories)
        for artist, *_ in history
    ]
    plays_df = create_df(spark, "user_id bigint, artist_id string, plays bigint", rows)
    with shuffles() as shuffled:
        assert_same_rows(model.recommend(plays_df), expected)
    assert shuffled.rows < 11 * len(rows)
