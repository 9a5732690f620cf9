"""Cluster near-duplicate texts from MinHash buckets without enumerating all pairs in a bucket.

1. Identical texts are deduplicated into one *item*.
2. Each item is compared with the *pivot* (the most central member) of each of its buckets. This
   clusters a large group of near-duplicates with a linear number of comparisons.
3. A bucket may still contain items from different clusters that are similar to each other but not
   to the pivot. A lossless prefix filter generates cross-cluster candidate pairs for those items.

As a result, two similar texts that share any bucket always end up in the same cluster.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
)

from playmart.llm.columns import digest
from playmart.llm.minhash import SimilarityConfig
from playmart.llm.workers import make_arrow_udf
from playmart.operators.graphs import connected_components
from playmart.operators.joins import split_by_bloom_filter, spread_join
from playmart.scratch import discard, materialize, replace_materialized


class CandidateFilter(Protocol):
    """A cheap filter that prunes candidate pairs before their texts are joined in."""

    def signature(self, text: bytes) -> bytes:
        """Compute the signature used to compare ``text`` with other texts."""

    def passes(self, left: bytes, right: bytes) -> bool:
        """Return whether the texts with these signatures may be similar."""


def cluster_by_similarity(
    records: DataFrame,
    similarity: SimilarityConfig,
    screen: CandidateFilter | None = None,
) -> DataFrame:
    """Return each record's ``place`` and ``n_shingles``, and the ``first_place`` of its cluster.

    ``records`` must have a binary ``text`` and a sort key ``place``, both non-null. A record with
    no words forms its own cluster. Every match is verified on the full shingle sets. The result is
    materialized.
    """
    sketch_udf = make_arrow_udf(
        records.sparkSession,
        similarity.sketch,
        "struct<n_shingles: bigint, buckets: array<bigint>>",
    )
    records = records.withColumn("digest", digest("text"))
    sketches = records.select("place", "digest", sketch_udf("text").alias("sketch"))
    sketches = materialize(sketches.select("place", "digest", "sketch.*"), "sketches")
    items = materialize(
        sketches.select("digest", "buckets")
        .dropDuplicates(["digest"])
        .withColumn("item", monotonically_increasing_id()),
        "items",
    )
    components = _find_components(records, items, similarity, screen)

    clustered = spread_join(
        sketches, _with_cluster(items.drop("buckets"), components), ["digest"]
    )
    clustered = materialize(clustered.select("place", "n_shingles", "class"), "classes")
    discard(sketches, items, components)
    first_occurrences = clustered.groupBy("class").agg(F.min("place").alias("first"))
    result = spread_join(clustered, first_occurrences, ["class"]).selectExpr(
        "place", "n_shingles", "if(n_shingles > 0, first, place) AS first_place"
    )
    return replace_materialized(clustered, result, "first-places")


def _find_components(
    records: DataFrame,
    items: DataFrame,
    similarity: SimilarityConfig,
    screen: CandidateFilter | None,
) -> DataFrame:
    entries = items.select("item", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    entries, _ = split_by_bloom_filter(entries, shared_buckets, ["bucket"])
    members = replace_materialized(
        shared_buckets, spread_join(entries, shared_buckets, ["bucket"]), "members"
    )

    candidates = items.select("item", "digest").join(
        members.select("item").distinct(), "item"
    )
    candidates = materialize(candidates, "wanted")
    texts, _ = split_by_bloom_filter(
        records.select("digest", "text"), candidates, ["digest"]
    )
    texts = texts.dropDuplicates(["digest"]).join(candidates, "digest")
    if screen:
        signature_udf = make_arrow_udf(records.sparkSession, screen.signature, "binary")
        texts = texts.withColumn("signature", signature_udf("text"))
    texts = replace_materialized(candidates, texts.drop("digest"), "candidates")

    non_pivots = replace_materialized(
        members, _with_pivot(members).filter("item != pivot"), "members"
    )
    pivot_pairs = non_pivots.selectExpr("item AS one", "pivot AS other").distinct()
    components = connected_components(_links(pivot_pairs, texts, similarity, screen))

    unresolved = materialize(
        texts.join(_find_unresolved_items(non_pivots, components), "item"), "unsettled"
    )
    if not unresolved.isEmpty():
        pairs = _find_cross_cluster_pairs(unresolved, similarity)
        edges = _links(pairs, unresolved, similarity, screen)
        merged_components = connected_components(edges.union(components))
        discard(pairs, components)
        components = merged_components
    discard(non_pivots, texts, unresolved)
    return components


def _with_pivot(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot``: its most central member, measured by total collisions."""
    collisions = members.groupBy("item").agg(F.sum("count").alias("collisions"))
    pivots = (
        members.join(collisions, "item")
        .groupBy("bucket")
        .agg(max_by("item", "collisions").alias("pivot"))
    )
    return spread_join(members.drop("count"), pivots, ["bucket"])


def _with_cluster(rows: DataFrame, components: DataFrame) -> DataFrame:
    clustered = spread_join(rows, components.toDF("item", "class"), ["item"], "left")
    return clustered.withColumn("class", coalesce("class", "item"))


def _links(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    screen: CandidateFilter | None,
) -> DataFrame:
    """Return the pairs (``one``, ``other``) that pass ``screen`` and the exact similarity check."""
    predicates = {"signature": screen.passes} if screen else {}
    for column, predicate in {**predicates, "text": similarity.holds}.items():
        for side in ("one", "other"):
            values = texts.select("item", column).toDF(side, f"{side}_value")
            pairs = spread_join(pairs, values, [side])
        predicate_udf = make_arrow_udf(texts.sparkSession, predicate, "boolean")
        pairs = pairs.filter(predicate_udf("one_value", "other_value")).select(
            "one", "other"
        )
    return pairs


def _find_unresolved_items(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``item`` and ``class`` of items that share a bucket with another cluster."""
    clustered = _with_cluster(members.select("bucket", "item"), components)
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg(expr("min(class) < max(class) AS mixed"))
        .filter("mixed")
    )
    return (
        spread_join(clustered, mixed_buckets, ["bucket"], "left_semi")
        .select("item", "class")
        .distinct()
    )


def _find_cross_cluster_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize candidate pairs (``one``, ``other``) that include every cross-cluster match.

    With each set sorted rarest shingle first, the overlap of two sets is bounded by the number of
    shingles remaining in either (``left``) at their first common shingle (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008). This bound prunes texts that only share
    a template.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def can_meet_threshold(max_overlap: Column, *size_columns: str) -> Column:
        return (numerator + denominator) * max_overlap >= numerator * sum(
            map(col, size_columns)
        )

    hashes_udf = make_arrow_udf(
        texts.sparkSession, similarity.shingle_hashes, "array<bigint>"
    )
    sets = materialize(
        texts.select("item", "class", hashes_udf("text").alias("set")), "sets"
    )
    shingles = sets.selectExpr(
        "item", "class", "bigint(size(set)) AS size", "explode(set) AS hash"
    )
    with_counts = spread_join(shingles, shingles.groupBy("hash").count(), ["hash"])
    rank = row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    prefixes = with_counts.withColumn("left", col("size") - rank + 1).filter(
        f"count > 1 AND {denominator} * left >= {numerator} * size"
    )
    prefixes = replace_materialized(sets, prefixes.drop("count"), "prefixes")

    # Keep each shingle's largest cluster off the probe side so it is never joined with itself.
    shingle_stats = (
        prefixes.groupBy("hash", "class")
        .agg(count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("hash")
        .agg(
            expr("max(struct(n, class)).class AS largest"),
            F.min("size").alias("least_size"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    candidates = spread_join(prefixes, shingle_stats, ["hash"])
    candidates = candidates.filter(
        can_meet_threshold(col("left"), "size", "least_size")
    )
    probes = candidates.filter("class != largest").selectExpr(
        "hash",
        "item AS other",
        "class AS other_class",
        "size AS other_size",
        "left AS other_left",
    )
    pairs = (
        spread_join(candidates, probes, ["hash"])
        .filter("class = largest OR class < other_class")
        .filter(can_meet_threshold(least("left", "other_left"), "size", "other_size"))
        .selectExpr("item AS one", "other")
        .distinct()
    )
    return replace_materialized(prefixes, pairs, "pairs")
