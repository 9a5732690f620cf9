"""Word shingling, Jaccard similarity, MinHash signatures and LSH banding."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property

import numpy as np

from playmart.llm.arrays import hash_items

_MAX_PRODUCTS_PER_BATCH = 2**17


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH banding parameters for near-duplicate detection.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter text has one shingle, and a text with no
    words has none. Each band has ``band_rows`` hashes, and the number of bands is chosen so that a
    pair exactly at ``threshold`` is missed with probability at most ``miss_probability``. More
    similar pairs have a much lower false negative rate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 8
    miss_probability: float = 1e-5

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be at least 1")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_probability = self.threshold**self.band_rows
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct word shingles of ``text``."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return a signed 64-bit hash of each shingle."""
        return hash_items(self.shingles(text)).view(np.int64)

    def holds(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""
        left_set = self.shingles(left)
        right_set = self.shingles(right)
        overlap = len(left_set & right_set)
        return overlap > 0 and overlap >= self.ratio * (
            len(left_set) + len(right_set) - overlap
        )

    def sketch(self, text: bytes) -> tuple[int, np.ndarray]:
        """Return the distinct shingle count of ``text`` and its LSH bucket in each band."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, hashes
        count = self.bands * self.band_rows
        mixed = compute_minhash_signature(
            hashes, count, "bands"
        ) * _generate_odd_multipliers(count, "buckets", np.uint64)
        return len(hashes), mixed.reshape(self.bands, -1).sum(axis=1).view(np.int64)


@cache
def _generate_odd_multipliers(count: int, family: str, dtype: type) -> np.ndarray:
    return (hash_items([f"{family} {n}".encode() for n in range(count)]) | 1).astype(
        dtype
    )


def compute_minhash_signature(
    hashes: np.ndarray, count: int, family: str
) -> np.ndarray:
    """Return the minimum hash under each of ``count`` permutations seeded by ``family``."""
    multipliers = _generate_odd_multipliers(count, family, np.uint32)
    values = hashes.astype(np.uint32)[:, None] | 1
    batch_size = max(_MAX_PRODUCTS_PER_BATCH // count, 1)
    signature = (values[:batch_size] * multipliers).min(axis=0)
    for i in range(batch_size, len(values), batch_size):
        np.minimum(
            signature,
            (values[i : i + batch_size] * multipliers).min(axis=0),
            out=signature,
        )
    return signature
