"""Texts with no LSH bucket collisions are not shuffled, and their buckets are only counted."""

from playmart.llm.linking import cluster_by_similarity
from playmart.llm.paragraph_dedup import PARAGRAPH_SIMILARITY
from tests.llm.corpus import make_documents, replace_words, random_text
from tests.support import to_sorted_rows


def test_joins_exclude_unmatched_texts_and_singleton_buckets(spark, shuffles):
    texts = [random_text(300, seed) for seed in range(1_000)]
    texts.append(replace_words(texts[7], {150}, "new"))
    texts_df = make_documents(spark, texts).selectExpr(
        "doc_id AS place", "binary(text) AS text"
    )
    with shuffles() as shuffled:
        clusters_df = cluster_by_similarity(texts_df, PARAGRAPH_SIMILARITY)
    assert to_sorted_rows(
        clusters_df.filter("place != first_place").drop("n_shingles")
    ) == [(1_000, 7)]
    assert shuffled.bytes < sum(map(len, texts)) / 2
    assert shuffled.rows < 2 * PARAGRAPH_SIMILARITY.bands * len(texts)
