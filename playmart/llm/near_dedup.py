"""Cluster near-duplicate documents, with sequential Bayesian verification of candidate pairs."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from playmart.llm.columns import (
    get_passthrough_names,
    restore_columns,
    row_key,
    set_aside,
    text_bytes,
)
from playmart.llm.linking import cluster_by_similarity
from playmart.llm.minhash import SimilarityConfig, compute_minhash_signature
from playmart.operators.ranking import one_row_per_key


class BayesianCandidateFilter:
    """Compares two signatures batch by batch, stopping early once a match is too unlikely.

    After ``m`` matches in ``n`` hashes, a uniform prior gives the similarity a Beta(m + 1,
    n - m + 1) posterior. A pair is pruned when the posterior mass at or above the threshold is less
    than ``miss_probability`` (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
    Fast Similarity Search", 2012). The hashes are independent of those used to generate candidates.
    """

    def __init__(
        self,
        similarity: SimilarityConfig,
        miss_probability: float = 1e-6,
        batch_hashes: int = 32,
        num_batches: int = 8,
    ):
        self._similarity = similarity
        self._batch_hashes = batch_hashes
        self.needed_matches = [
            _min_required_matches(
                batch_hashes * batch, similarity.threshold, miss_probability
            )
            for batch in range(1, num_batches + 1)
        ]

    def signature(self, text: bytes) -> bytes:
        """Return a signature with 16 bits per hash; collisions can only cause false positives."""
        num_hashes = self._batch_hashes * len(self.needed_matches)
        minhashes = compute_minhash_signature(
            self._similarity.shingle_hashes(text), num_hashes, "screen"
        )
        return minhashes.astype("<u2").tobytes()

    def passes(self, left: bytes, right: bytes) -> bool:
        """Return whether the pair has enough cumulative hash matches after every batch."""
        left_batches, right_batches = (
            np.frombuffer(signature, "<u2").reshape(-1, self._batch_hashes)
            for signature in (left, right)
        )
        matches = accumulate(
            np.count_nonzero(a == b) for a, b in zip(left_batches, right_batches)
        )
        return all(
            observed >= required
            for observed, required in zip(matches, self.needed_matches)
        )


def _min_required_matches(
    num_hashes: int, threshold: float, miss_probability: float
) -> int:
    """Return the minimum number of matching hashes a pair needs to avoid being pruned.

    The posterior mass above ``threshold`` equals P(Binomial(num_hashes + 1, threshold) <= matches).
    """
    trials, posterior = num_hashes + 1, 0.0
    for matches in range(num_hashes):
        log_prob = matches * math.log(threshold) + (trials - matches) * math.log1p(
            -threshold
        )
        posterior += math.exp(math.log(math.comb(trials, matches)) + log_prob)
        if posterior >= miss_probability:
            return matches
    return num_hashes


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    pruning_miss_probability: float = 1e-6,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    The result has one row per input row. Two documents match if their Jaccard similarity is at or
    above the threshold. ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true for the document with that id.

    Null texts and texts with no words never match. Texts are compared in full, regardless of
    length. Duplicate rows get identical results. Null ids sort last, so ``component_id`` is null
    only if the component has no other id. Other columns are ignored, and empty input returns an
    empty result.
    """
    clusters = _cluster_documents(
        docs, similarity, pruning_miss_probability, id_column, text
    )
    return clusters.selectExpr(
        "place.id AS doc_id",
        "n_shingles",
        "first_place.id AS component_id",
        "place.id <=> first_place.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    pruning_miss_probability: float = 1e-6,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Exactly one row per cluster is returned, unchanged. Ties on id are broken by a hash of the text,
    then by a hash of the columns. Rows with no words are all kept, except for duplicates on both
    id and text.
    """
    clusters = _cluster_documents(
        docs, similarity, pruning_miss_probability, id_column, text
    )
    duplicate_keys = (
        clusters.filter("place != first_place").selectExpr("place AS key").distinct()
    )
    row_hash = xxhash64(
        *(col(name).cast("string") for name in get_passthrough_names(docs))
    )
    keyed_docs = set_aside(docs, key=row_key(id_column, text)).withColumn(
        "content", row_hash
    )
    keyed_docs = one_row_per_key(keyed_docs, ["key"], ["content"])
    return restore_columns(keyed_docs.join(duplicate_keys, "key", "left_anti"), docs)


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    miss_probability: float,
    id_column: str,
    text: str,
) -> DataFrame:
    records = docs.select(
        row_key(id_column, text).alias("place"), text_bytes(text).alias("text")
    )
    return cluster_by_similarity(
        records, similarity, BayesianCandidateFilter(similarity, miss_probability)
    )
