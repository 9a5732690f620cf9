"""Graph algorithms implemented as joins and aggregations.

A node's neighbours are never collected into a single row or window: they are partially aggregated
before each shuffle, and skewed joins on high-degree nodes are split. Intermediate results are
materialized to shared storage to truncate lineage between iterations.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from playmart.operators.joins import spread_join
from playmart.operators.ranking import with_sequential_id
from playmart.scratch import (
    discard,
    materialize,
    replace_materialized,
    register_projection,
)
from playmart.session import cached

logger = logging.getLogger(__name__)

_POOL = -1
_RANK_CHECKPOINT_INTERVAL = 10
# Merges are irreversible, so defer them until a pass of single-node moves gains at most this much.
_SLOW_PASS_GAIN = 0.01
_MEMBERSHIPS_PER_TASK = 1_000_000
MAX_BROADCAST_NODES = 2_000_000

_Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected, two-column edge list ``links``.

    A component is identified by its minimum node, which gets no row of its own. Alternating
    large-star and small-star steps shorten every path by a constant factor (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so long paths converge quickly.
    """
    edges = materialize(
        links.select(
            greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
        )
        .filter(col("high") != col("low"))
        .distinct(),
        "links",
    )
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _small_star(_large_star(edges)), "links")
    return register_projection(edges, edges.toDF("node", "component"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = spread_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        spread_join(edges, _min_neighbours(edges, "high"), ["high"])
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def _index_graph(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes with a non-negative ``id`` and outgoing ``degree``, and edges keyed by id.

    This lets iterations shuffle integers instead of names. Each edge includes its source's degree.
    """
    weights = edges.select(col("source").alias("node"), "weight")
    degrees = (
        weights.unionByName(nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("weight").alias("degree"))
    )
    nodes = materialize(
        degrees.withColumn("id", monotonically_increasing_id()), "nodes"
    )
    sources = nodes.selectExpr("node AS source", "id AS source_id", "degree")
    targets = nodes.selectExpr("node AS target", "id AS target_id")
    edges = spread_join(spread_join(edges, sources, ["source"]), targets, ["target"])
    return nodes, edges.selectExpr(
        "source_id AS source", "target_id AS target", "weight", "degree"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` has the columns ``source``, ``target`` and ``weight``. Scores start uniform and sum
    to 1. Dangling nodes distribute their score evenly across all nodes.

    The uniform part of every score is tracked by one virtual pool node, whose outgoing transitions
    are the sum of those of all nodes. Each iteration is then a single join and sum with no global
    aggregate, so several iterations can reuse one shuffle of the edges.
    """
    nodes, edges = _index_graph(nodes, edges)
    node_count = nodes.count()
    uniform_prob = 1 / max(node_count, 1)

    edge_transitions = edges.select(
        "source", "target", damping * col("weight") / col("degree")
    )
    teleport_prob = when(isnull("degree"), 1.0).otherwise(1 - damping) * uniform_prob
    node_transitions = edge_transitions.union(
        nodes.select("id", lit(_POOL), teleport_prob)
    )
    transitions = materialize(
        node_transitions.toDF("source", "target", "share")
        .withColumn("source", explode(array("source", lit(_POOL))))
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share")),
        "transitions",
    )

    pool = nodes.sparkSession.range(_POOL, _POOL + 1, numPartitions=1)
    scores = pool.select("id", lit(uniform_prob)).toDF("source", "score")
    for iteration in range(1, iterations + 1):
        scores = (
            spread_join(transitions, scores, ["source"])
            .groupBy("target")
            .agg(F.sum(col("score") * col("share")))
            .toDF("source", "score")
        )
        if iteration % _RANK_CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores, "scores")

    pool_row = scores.filter(col("source") == _POOL).first()
    score = coalesce("score", lit(0.0)) + (pool_row.score if pool_row else 0.0)
    node_scores = nodes.join(scores, col("id") == col("source"), "left")
    return node_scores.select("node", score.alias("score"))


def detect_communities(
    memberships: DataFrame,
    *,
    tolerance: float = 1e-4,
    replicated_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each ``node``'s ``community`` and ``degree``, based on shared ``group`` values.

    Every node starts in its own community, so the data determines the number of communities, and
    disconnected nodes never share one. Groups and nodes alternately move to the community where
    their edge count most exceeds the count expected for its size (Barber, "Modularity and
    community detection in bipartite networks", 2007). Once gains slow down, communities are also
    merged wherever that increases modularity. Iteration stops when a pass gains at most
    ``tolerance`` and no merge has a positive gain.

    Memberships are indexed and partitioned by group once, and that partitioning is reused; a group
    has at most one row per node. For up to ``replicated_nodes`` nodes, community assignments are
    broadcast and each pass shuffles only counts. Larger graphs use shuffle joins.
    """
    named_edges = memberships.selectExpr("node AS name", "`group`")
    named_edges = named_edges.filter(isnotnull("name") & isnotnull("group"))
    # These ids break ties. Order by hash so that ties along a path don't all resolve the same way.
    node_index = with_sequential_id(
        named_edges.select("name").distinct(), "node", [xxhash64("name"), "name"]
    )
    join = _broadcast_join if node_index.count() <= replicated_nodes else spread_join
    indexed_edges = materialize(
        _index_groups(spread_join(named_edges, node_index, ["name"])), "memberships"
    )
    edge_count = indexed_edges.count() or 1
    parallelism = indexed_edges.sparkSession.sparkContext.defaultParallelism
    partitioned = indexed_edges.repartition(
        max(parallelism, edge_count // _MEMBERSHIPS_PER_TASK), "group"
    )
    with cached(partitioned.sortWithinPartitions("group")) as edges:
        nodes = _optimize_modularity(edges, node_index, edge_count, tolerance, join)
    discard(indexed_edges)
    labelled = spread_join(nodes, node_index.toDF("community", "label"), ["community"])
    return labelled.join(node_index, "node").selectExpr(
        "name AS node", "label AS community", "degree"
    )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return rows.join(broadcast(lookup), list(keys))


def _index_groups(memberships: DataFrame) -> DataFrame:
    """Deduplicate memberships, replace ``group`` with a numeric id and add its ``degree``."""
    window = Window.partitionBy("group")
    edges = memberships.select("node", "group").repartition("group").distinct()
    return edges.withColumn("row", monotonically_increasing_id()).select(
        "node",
        F.min("row").over(window).alias("group"),
        F.count("*").over(window).alias("degree"),
    )


def _optimize_modularity(
    edges: DataFrame,
    node_index: DataFrame,
    edge_count: int,
    tolerance: float,
    join: _Join,
) -> DataFrame:
    singletons = (
        edges.groupBy("node")
        .count()
        .selectExpr("node", "count AS degree", "node AS community")
    )
    nodes = materialize(singletons, "nodes")

    modularity = -math.inf
    for iteration in count(1):
        votes = materialize(_count_group_votes(edges, nodes, edge_count, join), "pulls")
        candidates = join(votes, nodes.select("node", "degree"), ["node"])
        candidates = join(
            candidates, _community_shares(votes, "count", edge_count), ["community"]
        )
        nodes = replace_materialized(
            nodes, _best_communities(candidates, "node"), "nodes"
        )
        prev_modularity = modularity
        modularity = (nodes.agg(F.sum("gain")).first()[0] or 0) / edge_count
        logger.info("modularity is %.4f after %d passes", modularity, iteration)
        converged = modularity - prev_modularity <= tolerance
        if converged or modularity - prev_modularity <= _SLOW_PASS_GAIN:
            merges = materialize(
                _find_merge_candidates(votes, nodes, node_index, edge_count, join),
                "offers",
            )
            if not merges.isEmpty():
                nodes = replace_materialized(
                    nodes, _merge_communities(nodes, merges, edge_count), "nodes"
                )
                converged = False
            discard(merges)
        discard(votes)
        if converged:
            return nodes


def _max_by_gain(gain: Column, label_col: str, *extra_cols: str) -> Column:
    return F.max(struct(gain.alias("gain"), label_col, *extra_cols)).alias("best")


def _community_shares(rows: DataFrame, weight_col: str, edge_count: int) -> DataFrame:
    return rows.groupBy("community").agg(
        (F.sum(weight_col) / edge_count).alias("share")
    )


def _best_communities(candidates: DataFrame, id_col: str) -> DataFrame:
    """Select the candidate ``community`` with the highest modularity gain per ``id_col`` value."""
    return (
        candidates.groupBy(id_col, "degree")
        .agg(_max_by_gain(expr("count - degree * share"), "community"))
        .select(id_col, "degree", "best.gain", "best.community")
    )


def _count_group_votes(
    edges: DataFrame, nodes: DataFrame, edge_count: int, join: _Join
) -> DataFrame:
    """Assign each group to its best community and count groups per ``node`` and ``community``."""
    labels = join(nodes, _community_shares(nodes, "degree", edge_count), ["community"])
    candidates = (
        join(edges, labels.select("node", "community", "share"), ["node"])
        .groupBy("group", "degree", "community")
        .agg(F.count("*").alias("count"), F.max("share").alias("share"))
    )
    groups = _best_communities(candidates, "group").select("group", "community")
    return (
        edges.join(groups.hint("merge"), "group").groupBy("node", "community").count()
    )


def _find_merge_candidates(
    votes: DataFrame,
    nodes: DataFrame,
    node_index: DataFrame,
    edge_count: int,
    join: _Join,
) -> DataFrame:
    """Return each ``community`` whose highest-gain merge is into a larger ``target`` community.

    The best pair overall is always included, so the result is empty only if no merge increases
    modularity. ``of_nodes`` and ``of_groups`` are the total degrees of the community's nodes and
    groups, respectively.
    """
    volumes = (
        nodes.selectExpr("community", "double(degree) AS of_nodes", "0D AS of_groups")
        .union(votes.selectExpr("community", "0D", "double(count)"))
        .groupBy("community")
        .agg(F.sum("of_nodes").alias("of_nodes"), F.sum("of_groups").alias("of_groups"))
        .filter("of_nodes > 0")
        .join(node_index.toDF("community", "name"), "community")
    )
    community_edges = join(
        votes, nodes.selectExpr("node", "community AS own"), ["node"]
    )
    pairs = (
        community_edges.filter("own != community")
        .groupBy(
            expr("least(own, community) AS low"),
            expr("greatest(own, community) AS high"),
        )
        .agg(F.sum("count").alias("count"))
        .selectExpr("stack(2, low, high, high, low) AS (community, target)", "count")
    )
    target_volumes = volumes.toDF("target", "their_nodes", "their_groups", "their_name")
    pairs = join(join(pairs, volumes, ["community"]), target_volumes, ["target"])
    expected_count = (
        expr("of_nodes * their_groups + their_nodes * of_groups") / edge_count
    )
    is_smaller = (
        "(of_nodes + of_groups, name) < (their_nodes + their_groups, their_name)"
    )
    return (
        pairs.withColumns(
            {"gain": col("count") - expected_count, "smaller": expr(is_smaller)}
        )
        .filter("gain > 0")
        .groupBy("community", "of_nodes", "of_groups")
        .agg(_max_by_gain(col("gain"), "target", "smaller"))
        .filter("best.smaller")
        .select("community", "of_nodes", "of_groups", "best.gain", "best.target")
    )


def _merge_communities(
    nodes: DataFrame, candidates: DataFrame, edge_count: int
) -> DataFrame:
    """Relabel ``nodes`` using the merges that are guaranteed to increase modularity together.

    A target that is not itself a merge source accepts its best candidate, plus any other whose
    gain would stay positive even with no edges to the target's remaining candidates.
    """
    targets = candidates.groupBy("target").agg(
        F.sum("of_nodes").alias("all_nodes"),
        F.sum("of_groups").alias("all_groups"),
        _max_by_gain(col("gain"), "community"),
    )
    stable_targets = targets.join(
        candidates.selectExpr("community AS target"), "target", "left_anti"
    )
    penalty = expr(
        "of_nodes * (all_groups - of_groups) + of_groups * (all_nodes - of_nodes)"
    )
    accepted = spread_join(candidates, stable_targets, ["target"]).filter(
        expr("community = best.community") | (col("gain") > penalty / edge_count)
    )
    joined = spread_join(
        nodes, accepted.select("community", "target"), ["community"], "left"
    )
    return joined.selectExpr(
        "node", "degree", "coalesce(target, community) AS community"
    )
