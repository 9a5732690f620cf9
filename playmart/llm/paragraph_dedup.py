"""Remove exact and near-duplicate paragraphs using MinHash LSH.

Each line is treated as a paragraph. Paragraphs that collide in a band are verified by their exact
Jaccard similarity and clustered into connected components. Only the first in each is kept.

A passage embedded in otherwise different paragraphs does not make them similar enough to collide,
so *excerpts* are compared too: fixed-length word windows whose minimum-hash shingle is their first
or last. This selection is independent of the surrounding text, so every copy of a passage has the
same excerpts, and consecutive excerpts are close enough to overlap (Edgar, "Syncmers are more
sensitive than minimizers for selecting conserved k-mers in biological sequences", 2021).
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from playmart.llm.arrays import hash_items, sliding_min
from playmart.llm.columns import row_key, text_bytes
from playmart.llm.linking import cluster_by_similarity
from playmart.llm.minhash import SimilarityConfig
from playmart.llm.spans import remove_byte_ranges
from playmart.llm.workers import make_arrow_udf
from playmart.operators.joins import spread_join
from playmart.scratch import materialize, replace_materialized

# Unrelated paragraphs rarely share five-word shingles, so short bands improve recall at low cost.
PARAGRAPH_SIMILARITY = SimilarityConfig(
    shingle_words=5, band_rows=4, miss_probability=1e-4
)

_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_BLANK = np.array([bytes([byte]).isspace() for byte in range(256)])
_PARAGRAPHS_SCHEMA = "array<struct<start: int, end: int, text: binary>>"
_EXCERPTS_SCHEMA = "array<struct<start: int, end: int, high: bigint, low: bigint>>"


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    *,
    passage_words: int | None = 50,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping the first occurrence by id, then by position.

    A paragraph of any length is removed, along with its line ending, if it is transitively linked
    to an earlier one through identical or similar paragraphs. A verbatim repeat of at least
    ``passage_words`` words is removed wherever it occurs; a few words at either end may remain, and
    repeats over half that length may also be removed. ``None`` disables passage deduplication. The
    output columns are those of :func:`remove_byte_ranges` and overwrite input columns of the same
    name.

    Null texts and blank lines contain no paragraphs. Texts are searched in full, regardless of
    length. Null ids sort last. Rows with the same id and text count as one occurrence and get
    identical results. Empty input returns an empty result.
    """
    texts = docs.select(
        row_key(id_column, text).alias("key"), text_bytes(text).alias("text")
    )
    duplicates = _find_duplicate_paragraphs(texts, similarity)
    if passage_words is not None:
        duplicates = duplicates.union(
            _find_duplicate_excerpts(texts, passage_words, similarity.shingle_words)
        )
    return remove_byte_ranges(docs, duplicates, id_column, text)


def _find_duplicate_paragraphs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    paragraphs_udf = make_arrow_udf(texts.sparkSession, paragraphs, _PARAGRAPHS_SCHEMA)
    records = texts.select("key", inline(paragraphs_udf("text")))
    records = records.selectExpr("struct(key, start, end) AS place", "text")
    return (
        cluster_by_similarity(records, similarity)
        .filter("place != first_place")
        .select("place.*")
    )


def _find_duplicate_excerpts(
    texts: DataFrame, passage_words: int, shingle_words: int
) -> DataFrame:
    if passage_words < shingle_words:
        raise ValueError("passage_words must be at least shingle_words")
    extract_excerpts = partial(
        excerpts, (passage_words + shingle_words + 1) // 2, shingle_words
    )
    excerpts_udf = make_arrow_udf(
        texts.sparkSession, extract_excerpts, _EXCERPTS_SCHEMA
    )
    occurrences = materialize(
        texts.select("key", inline(excerpts_udf("text"))), "excerpts"
    )

    repeated_hashes = occurrences.groupBy("high").count().filter("count > 1")
    candidates = spread_join(occurrences, repeated_hashes, ["high"], "left_semi")
    candidates = candidates.selectExpr(
        "high", "low", "struct(key, start, end) AS place"
    )
    candidates = replace_materialized(occurrences, candidates, "shared-excerpts")

    first_occurrences = candidates.groupBy("high", "low").agg(
        F.min("place").alias("first")
    )
    duplicates = spread_join(candidates, first_occurrences, ["high", "low"]).filter(
        "place.key != first.key OR place.start >= first.end"
    )
    return replace_materialized(
        candidates, duplicates.select("place.*"), "later-excerpts"
    )


def paragraphs(text: bytes) -> list[tuple[int, int, bytes]]:
    """Return ``(start, end, line)`` per non-blank line; the byte range includes the line ending."""
    spans, start = [], 0
    for line in text.split(b"\n"):
        end = min(start + len(line) + 1, len(text))
        if line.strip():
            spans.append((start, end, line))
        start = end
    return spans


def excerpts(
    length: int, shingle_words: int, text: bytes
) -> list[tuple[int, int, int, int]]:
    """Return the byte range and 128-bit digest of each excerpt of ``length`` words.

    Any ``2 * length - shingle_words - 1`` consecutive words contain at least one excerpt.
    """
    words = text.lower().split()
    if len(words) < length:
        return []
    shingles = word_hashes = hash_items(words)
    for offset in range(1, shingle_words):
        shingles = shingles[:-1] * _SHINGLE_BASE + word_hashes[offset:]
    minima = sliding_min(shingles, length - shingle_words + 1)
    is_syncmer = (minima == shingles[: len(minima)]) | (
        minima == shingles[-len(minima) :]
    )
    start_indices = is_syncmer.nonzero()[0]

    is_whitespace = _IS_BLANK[np.frombuffer(b" " + text + b" ", np.uint8)]
    boundaries = (is_whitespace[1:] != is_whitespace[:-1]).nonzero()[0]
    starts = boundaries[2 * start_indices]
    ends = boundaries[2 * (start_indices + length) - 1]
    digests = b"".join(
        blake2b(b" ".join(words[i : i + length]), digest_size=16).digest()
        for i in start_indices.tolist()
    )
    digest_halves = np.frombuffer(digests, "<i8").tolist()
    return list(
        zip(starts.tolist(), ends.tolist(), digest_halves[::2], digest_halves[1::2])
    )
