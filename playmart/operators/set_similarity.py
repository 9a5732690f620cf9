"""Jaccard similarity joins that avoid all-pairs comparisons on frequent elements.

Sets are represented throughout as distinct rows of ``set_id`` and ``element``. No set is collected
into a single row, so one very large set scales as well as many small ones.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from playmart.operators.joins import spread_join
from playmart.operators.ranking import top_per_group, with_sequential_id
from playmart.scratch import discard, materialize, replace_materialized

_SETS_PER_BLOCK = 256
HOT_ELEMENT_THRESHOLD = 256
_PAIR_COLUMNS = ["set_id", "size", "other_set_id", "other_size"]


def _jaccard(overlap_sql: str = "shared") -> Column:
    return expr(f"({overlap_sql}) / (size + other_size - ({overlap_sql}))")


def _with_other_prefix(df: DataFrame, *exclude_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude_cols else f"other_{name}" for name in df.columns)
    )


def _block_join(
    left: DataFrame, right: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Join on ``key``, salting ``left`` into blocks and replicating ``right`` to reduce skew."""
    block_count = ceil(col(count_col) / _SETS_PER_BLOCK)
    salted = left.withColumn("block", pmod(xxhash64("set_id"), block_count))
    replicated = right.withColumn("block", explode(sequence(lit(0), block_count - 1)))
    return salted.hint("merge").join(
        _with_other_prefix(replicated, key, "block"), [key, "block"]
    )


def _meets_threshold_sql(overlap_sql: str, threshold: Fraction) -> str:
    numerator, denominator = threshold.as_integer_ratio()
    return f"({overlap_sql}) * {numerator + denominator} >= (size + other_size) * {numerator}"


def find_similar_pairs(
    members: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    miss_probability: float = 1e-6,
    crowd: int = HOT_ELEMENT_THRESHOLD,
) -> DataFrame:
    """Find pairs of sets with at least ``min_size`` elements and similarity >= ``threshold``.

    Uses prefix filtering. With elements ordered by frequency, a set's *prefix* extends as long as
    at least a ``threshold`` fraction of the set remains. The rarest element shared by two similar
    sets is in both prefixes. If it occurs in at most ``crowd`` sets, the pair is guaranteed to be
    found, so only sets with a more frequent prefix element need :func:`find_lsh_candidates`. Every
    candidate pair is verified against the full sets.

    Returns:
        One row per pair with ``set_id``, ``other_set_id``, ``shared`` and ``similarity``.
    """
    members = materialize(members, "elements")
    frequencies = members.groupBy("element").agg(
        expr(f"least(count(*), {crowd + 1}) AS holders")
    )
    members = replace_materialized(
        members, spread_join(members, frequencies, ["element"]), "elements"
    )
    prefixes = materialize(_prefixes(members, threshold, min_size), "prefixes")
    shared_members = members.filter("holders > 1")

    candidates = _find_prefix_candidates(shared_members, prefixes, threshold, crowd)
    lsh_set_ids = prefixes.filter(col("holders") > crowd).select("set_id")
    if not lsh_set_ids.isEmpty():
        lsh_members = spread_join(
            members.drop("holders"), lsh_set_ids, ["set_id"], "left_semi"
        )
        lsh_members = materialize(lsh_members, "crowded-sets")
        lsh_candidates = find_lsh_candidates(
            lsh_members, threshold, min_size, miss_probability, screened=True
        )
        candidates = candidates.union(lsh_candidates).distinct()
        discard(lsh_members)
    candidates = replace_materialized(prefixes, candidates, "candidates")

    shared_members = shared_members.drop("holders")
    return (
        spread_join(shared_members, candidates, ["set_id"])
        .join(
            _with_other_prefix(shared_members, "element"), ["other_set_id", "element"]
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold_sql("shared", threshold))
        .select("set_id", "other_set_id", "shared", _jaccard().alias("similarity"))
    )


def _prefixes(members: DataFrame, threshold: Fraction, min_size: int) -> DataFrame:
    """Return one row for each element frequency (``holders``) in each set's prefix.

    ``left`` counts the set's elements with at least that frequency, and ``after`` counts those
    with a higher one.
    """
    set_window = Window.partitionBy("set_id")
    remaining = F.sum("count").over(set_window.orderBy(desc("holders")))
    return (
        members.groupBy("set_id", "holders")
        .count()
        .withColumns({"size": F.sum("count").over(set_window), "left": remaining})
        .filter(f"size >= {min_size} AND holders > 1")
        .filter(f"left * {threshold.denominator} >= size * {threshold.numerator}")
        .selectExpr("set_id", "holders", "size", "left", "left - count AS after")
    )


def _find_prefix_candidates(
    members: DataFrame, prefixes: DataFrame, threshold: Fraction, crowd: int
) -> DataFrame:
    """Return candidate pairs, smaller set first, whose prefixes share enough rare elements.

    A pair's overlap is bounded by its prefix overlap plus the number of elements after the prefix
    that ends first.
    """
    is_rare = col("holders") <= crowd
    set_window = Window.partitionBy("set_id")
    prefixes = prefixes.filter(is_rare).withColumns(
        {
            "last": F.max("holders").over(set_window),
            "after": F.min("after").over(set_window),
        }
    )
    fields = ["size", "set_id", "left", "last", "after"]
    following_sets = F.slice("sets", col("at") + 2, size("sets"))
    return (
        spread_join(members.filter(is_rare), prefixes, ["set_id", "holders"])
        .groupBy("element")
        .agg(sort_array(collect_list(struct(*fields))).alias("sets"))
        .select("sets", posexplode("sets").alias("at", "one"))
        .select(
            "one.*", inline(following_sets).alias(*(f"other_{name}" for name in fields))
        )
        .filter(_meets_threshold_sql("size", threshold))
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            expr(
                "count(*) + max(if(last <= other_last, after, other_after)) AS by_count"
            ),
            expr("max(least(left, other_left)) AS by_position"),
        )
        .filter(_meets_threshold_sql("least(by_count, by_position)", threshold))
        .select(*_PAIR_COLUMNS)
    )


def find_lsh_candidates(
    members: DataFrame,
    threshold: Fraction,
    min_size: int,
    miss_probability: float,
    screened: bool = False,
) -> DataFrame:
    """Return pairs that collide in a MinHash LSH band, with their sizes and the smaller set first.

    Each band gets one more hash per tenfold increase in the number of sets, so a set with 0.1
    similarity to all others averages less than one collision per band, regardless of element
    frequency. The band count limits the false negative rate at ``threshold`` to
    ``miss_probability``. If ``screened`` is true, pairs whose 64-bit signatures prove that they
    differ in too many elements are pruned.
    """
    set_count = members.agg(count_distinct("set_id")).first()[0]
    hashes_per_band = math.ceil(math.log10(max(set_count, 10)))
    collision_probability = min(
        float(threshold) ** hashes_per_band, 1 - miss_probability
    )
    band_count = math.ceil(
        math.log(miss_probability) / math.log1p(-collision_probability)
    )
    minhashes = (
        F.min(xxhash64("element", "band", lit(i))) for i in range(hashes_per_band)
    )
    signature = expr("bit_or(shiftleft(1L, hash(element) & 63)) AS bits")
    # Sort by set so that a task that runs out of memory spills each (set, band) group only once.
    entries = materialize(
        members.hint("rebalance", "set_id")
        .sortWithinPartitions("set_id")
        .withColumn("band", explode(sequence(lit(1), lit(band_count))))
        .groupBy("set_id", "band")
        .agg(count("*").alias("size"), signature, xxhash64(*minhashes).alias("bucket"))
        .filter(col("size") >= min_size)
        .drop("band"),
        "buckets",
    )
    collisions = spread_join(
        entries, entries.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    max_overlap = (
        "least(size, (size + other_size - bit_count(bits ^ other_bits)) div 2)"
    )
    return (
        _block_join(collisions, collisions, "bucket", "count")
        .filter("size < other_size OR size = other_size AND set_id < other_set_id")
        .filter(_meets_threshold_sql(max_overlap if screened else "size", threshold))
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def find_nearest_sets(
    members: DataFrame, k: int, crowd: int = HOT_ELEMENT_THRESHOLD
) -> DataFrame:
    """Find each set's ``k`` nearest neighbours among sets sharing at least two elements with it.

    Elements that occur in at most ``crowd`` sets are counted pairwise, which bounds the work per
    row. More frequent (hot) elements are handled by :func:`_add_hot_element_overlap`.

    Returns:
        ``set_id``, ``place``, ``other_set_id``, ``shared`` and ``similarity``. Ties are broken by
        ascending ``other_set_id``.
    """
    members = materialize(members, "elements")
    set_sizes = (
        members.groupBy("set_id").agg(count("*").alias("size")).filter("size >= 2")
    )
    hot_elements = materialize(
        members.groupBy("element")
        .agg(count("*").alias("holders"))
        .filter(f"holders > {crowd}"),
        "crowded",
    )
    members_with_size = spread_join(members, set_sizes, ["set_id"])

    inverted_index = (
        spread_join(members_with_size, hot_elements, ["element"], "left_anti")
        .groupBy("element")
        .agg(sort_array(collect_list(struct("set_id", "size"))).alias("holders"))
    )
    following_sets = F.slice("holders", col("at") + 2, size("holders"))
    pairs = (
        inverted_index.select("holders", posexplode("holders").alias("at", "one"))
        .select("one.*", inline(following_sets).alias("other_set_id", "other_size"))
        .groupBy("set_id", "size", "other_set_id", "other_size")
        .agg(count("*").alias("shared"))
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, set_id, size, other_set_id, other_size, other_set_id, other_size, set_id, size)"
        " AS (set_id, size, other_set_id, other_size)",
        "shared",
    )
    if not hot_elements.isEmpty():
        ranked_elements = with_sequential_id(
            hot_elements, "rank", ["holders", "element"]
        )
        directed_pairs = _add_hot_element_overlap(
            directed_pairs,
            spread_join(members_with_size, ranked_elements, ["element"]),
            k,
        )

    return _top_k_by_similarity(directed_pairs, k).select(
        "set_id", "place", "other_set_id", "shared", "similarity"
    )


def _top_k_by_similarity(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.filter("shared >= 2").withColumn("similarity", _jaccard())
    return top_per_group(scored, ["set_id"], [desc("similarity"), "other_set_id"], k)


def _add_hot_element_overlap(
    pairs: DataFrame, hot_members: DataFrame, k: int
) -> DataFrame:
    """Add hot-element overlap to ``shared``, plus pairs that could reach the top k on it alone.

    Sets with identical hot elements form an equivalence class (``kind``), and only the smallest
    sets in a class can qualify this way. Each set's ``k``-th best similarity among the existing
    pairs and a few seed candidates is a lower bound used to prune the rest.
    """
    hot_members = materialize(hot_members.drop("element"), "crowd-members")
    bitmask = expr("bit_or(shiftleft(1L, int(rank % 64))) AS bits")
    bitmaps = hot_members.groupBy("set_id", expr("rank div 64 AS word")).agg(bitmask)
    signatures = hot_members.groupBy("set_id", "size").agg(
        count("*").alias("crowds"), bitmask, bit_xor(xxhash64("rank")).alias("kind")
    )
    signatures = materialize(signatures.filter("crowds >= 2"), "crowd-sets")
    # Keep k + 1 because a set may itself be among the smallest in its equivalence class.
    smallest_sets = top_per_group(
        signatures, ["crowds", "bits", "kind"], ["size", "set_id"], k + 1
    )
    queries = spread_join(hot_members, signatures, ["set_id", "size"])
    candidates = spread_join(hot_members, smallest_sets, ["set_id", "size"])

    def compute_total_overlap(
        known_pairs: DataFrame, new_pairs: DataFrame
    ) -> DataFrame:
        """Union and deduplicate the pairs, then add their hot-element overlap to ``shared``."""
        new_pairs = new_pairs.filter("set_id != other_set_id").select(
            *_PAIR_COLUMNS, lit(0).alias("shared")
        )
        pair_bitmaps = spread_join(
            _merge_by_max_overlap(known_pairs, new_pairs), bitmaps, ["set_id"], "left"
        )
        pair_bitmaps = spread_join(
            pair_bitmaps,
            _with_other_prefix(bitmaps, "word"),
            ["other_set_id", "word"],
            "left",
        )
        overlap_sql = (
            "max(shared) + coalesce(sum(bit_count(bits & other_bits)), 0) AS shared"
        )
        return pair_bitmaps.groupBy(*_PAIR_COLUMNS).agg(expr(overlap_sql))

    seeds = top_per_group(
        candidates, ["rank"], [col("size") / col("crowds"), "set_id"], 4 * k
    )
    neighbours = compute_total_overlap(
        pairs, spread_join(queries, _with_other_prefix(seeds, "rank"), ["rank"])
    )
    neighbours = materialize(_top_k_by_similarity(neighbours, k), "known-neighbours")
    lower_bounds = neighbours.filter(col("place") == k).selectExpr(
        "set_id", "similarity AS bar"
    )
    bounded_queries = spread_join(queries, lower_bounds, ["set_id"], "left").fillna(
        0.0, "bar"
    )
    candidate_pairs = _within_reach(bounded_queries, candidates)
    return _merge_by_max_overlap(
        neighbours.select(*_PAIR_COLUMNS, "shared"),
        compute_total_overlap(pairs.limit(0), candidate_pairs),
    )


def _within_reach(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return pairs that may meet the query set's similarity bound (``bar``) on hot elements alone.

    With elements ordered by signature bit, two sets only need to be joined on their first common
    element, and share none of the elements skipped before it. Each hot element's candidates are
    therefore bucketed (``shelf``) by the number skipped, and a query probes only the buckets that
    can still meet its bound. Signatures are compared in the join condition, so only the few pairs
    that pass are emitted as rows.
    """
    skipped_count = "bit_count(bits & ~shiftleft(-1L, int(rank % 64)))"
    eligible_buckets = f"filter(sequence(0, rank % 64), n -> (crowds - {skipped_count}) / (size + n) >= bar)"
    probes = queries.withColumn("shelf", expr(f"explode({eligible_buckets})"))
    probes = materialize(
        probes.withColumn("shelf", expr("64 * rank + shelf")), "shelf-visits"
    )
    bucketed_candidates = candidates.withColumn(
        "shelf", expr(f"64 * rank + {skipped_count}")
    )
    probe_counts = probes.groupBy("shelf").count()
    join_inputs = (
        spread_join(df, probe_counts, ["shelf"]) for df in (probes, bucketed_candidates)
    )

    # Each differing signature bit implies an element that is in only one of the two sets.
    hamming_distance = "bit_count(bits ^ other_bits)"
    max_overlap = (
        f"least(crowds, other_crowds, (crowds + other_crowds - {hamming_distance}) / 2)"
    )
    return _block_join(*join_inputs, "shelf", "count").filter(
        (expr(max_overlap) >= 2) & (_jaccard(max_overlap) >= col("bar"))
    )


def _merge_by_max_overlap(pairs: DataFrame, other_pairs: DataFrame) -> DataFrame:
    return (
        pairs.unionByName(other_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )
