import random

import numpy as np
import pytest

from playmart.llm import linking, queries
from playmart.llm.minhash import SimilarityConfig, compute_minhash_signature
from playmart.llm.near_dedup import (
    BayesianCandidateFilter,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    make_documents,
    replace_words,
    brute_force_cluster_ids,
    random_text,
    shingle_set,
    read_document_texts,
    with_conflicting_columns,
    random_words,
)
from tests.support import to_sorted_rows

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def brute_force_clusters(texts):
    shingles = {doc_id: shingle_set(text, 2) for doc_id, text in texts.items()}
    return sorted(
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_cluster_ids(shingles).items()
    )


def assert_matches_brute_force(spark, texts, similarity=BIGRAM_SIMILARITY):
    result = to_sorted_rows(
        cluster_near_duplicates(make_documents(spark, texts), similarity)
    )
    assert result == brute_force_clusters(dict(enumerate(texts)))
    return [row[2] for row in result]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts, original = [], linking._links
    monkeypatch.setattr(
        linking,
        "_links",
        lambda *args: pair_counts.append(args[0].count()) or original(*args),
    )
    return pair_counts


def test_query_matches_brute_force(spark, small_folder):
    result = queries.near_duplicates(spark, small_folder)
    assert to_sorted_rows(result) == brute_force_clusters(
        read_document_texts(small_folder)
    )


def test_normalization_and_threshold_edge_cases(spark):
    words = random_words(101, 1)
    other_words = random_words(101, 2)
    long_text = random_text(150_000, 3)
    texts = [None, "", " \n", "", "One", "one ", "É", "é", "a  b", "A\tB", "b a"]
    texts += [
        " ".join(words),
        " ".join(words[:81]),
        " ".join(other_words),
        " ".join(other_words[:80]),
    ]
    texts += [long_text, f"{long_text} more", long_text[: len(long_text) // 2]]
    cluster_ids = assert_matches_brute_force(spark, texts)
    assert cluster_ids == [0, 1, 2, 3, 4, 4, 6, 7, 8, 8, 10, 11, 11, 13, 14, 15, 15, 17]


def test_transitive_matches_form_one_cluster(spark):
    words = random_words(500, 1)
    assert set(
        assert_matches_brute_force(
            spark, [" ".join(words[n : n + 100]) for n in range(0, 400, 10)]
        )
    ) == {0}


def test_finds_matches_between_non_pivot_documents(spark, compared):
    # With only a few short LSH bands, nearly all template variants hash to the same buckets.
    rng = random.Random(1)
    template = random_text(200, 1)
    variants = [
        replace_words(template, set(rng.sample(range(200), 9)), n) for n in range(150)
    ]
    texts = variants + [
        replace_words(text, {rng.randrange(200)}, "twin") for text in variants
    ]
    cluster_ids = assert_matches_brute_force(
        spark, texts, SimilarityConfig(2, band_rows=1, miss_probability=1e-2)
    )
    assert len(set(cluster_ids)) == len(variants) and len(compared) == 2


def test_avoids_quadratic_comparisons_with_many_duplicates(spark, compared):
    rng = random.Random(2)
    template = random_text(120, 2)
    texts = [
        replace_words(template, set(rng.sample(range(120), n % 12)), n)
        for n in range(1200)
    ]
    assert_matches_brute_force(spark, texts)
    assert sum(compared) < 20 * len(texts)


def test_lsh_bands_match_pairs_at_similarity_threshold():
    match_rates = []
    for seed in range(300):
        words = random_words(101, seed)
        full_text, prefix = " ".join(words).encode(), " ".join(words[:81]).encode()
        assert (
            BIGRAM_SIMILARITY.sketch(full_text)[1]
            == BIGRAM_SIMILARITY.sketch(prefix)[1]
        ).any()
        full_sig, prefix_sig = (
            compute_minhash_signature(
                BIGRAM_SIMILARITY.shingle_hashes(t), 256, "screen"
            )
            for t in (full_text, prefix)
        )
        match_rates.append((full_sig == prefix_sig).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.005)
    assert np.std(match_rates) == pytest.approx((0.8 * 0.2 / 256) ** 0.5, rel=0.2)


def test_candidate_filter_prunes_by_posterior_probability():
    candidate_filter = BayesianCandidateFilter(BIGRAM_SIMILARITY, miss_probability=1e-4)
    grid = np.linspace(0, 1, 200_001)
    for batch, min_matches in enumerate(candidate_filter.needed_matches, start=1):
        densities = (
            grid**m * (1 - grid) ** (32 * batch - m)
            for m in (min_matches - 1, min_matches)
        )
        posterior_below_min, posterior_at_min = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert posterior_below_min < 1e-4 <= posterior_at_min

    for seed in range(100):
        words = random_words(101, seed)
        full_sig, similar_sig, dissimilar_sig = (
            candidate_filter.signature(" ".join(words[:n]).encode())
            for n in (101, 81, 51)
        )
        assert candidate_filter.passes(
            full_sig, similar_sig
        ) and not candidate_filter.passes(full_sig, dissimilar_sig)


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    text = random_text(60, 1)
    other_text = random_text(60, 2)
    rows = [(5, text), (5, text), (None, text), (7, f"{text} x"), (None, other_text)]
    rows += [(8, None), (9, None)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert to_sorted_rows(cluster_near_duplicates(docs).drop("n_shingles")) == [
        (None, None, True),
        (None, 5, False),
        (5, 5, True),
        (5, 5, True),
        (7, 5, False),
        (8, 8, True),
        (9, 9, True),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[:2] for row in to_sorted_rows(deduplicated)] == [
        (None, other_text),
        (5, text),
        (8, None),
        (9, None),
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
