"""Artist relationships based on shared sessions, in-session transitions and shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim

from playmart.discovery.sequences import session_steps
from playmart.functions.text import lower_case
from playmart.operators import graphs
from playmart.operators.constraints import where_not_null
from playmart.operators.joins import spread_join
from playmart.operators.set_similarity import find_nearest_sets
from playmart.schema import SESSION_KEY
from playmart.scratch import materialize


def find_similar_artists(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return each artist's top ``k`` artists by session overlap (at least two shared sessions)."""
    sessions = where_not_null(plays, "session_id").select(
        col("artist_id").alias("set_id"), struct(*SESSION_KEY).alias("element")
    )
    return find_nearest_sets(sessions.distinct(), k).toDF(
        "artist_id", "place", "other_artist_id", "shared_sessions", "similarity"
    )


def compute_artist_page_rank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute artist PageRank, treating each change of artist within a session as an edge."""
    transitions = materialize(
        session_steps(plays, "artist_id")
        .groupBy(
            col("artist_id").alias("source"), col("next.artist_id").alias("target")
        )
        .agg(count("*").alias("weight")),
        "artist-steps",
    )
    nodes = transitions.select(col("source").alias("node"))
    edges = transitions.filter(col("source") != col("target"))
    return graphs.page_rank(nodes, edges, iterations).toDF("artist_id", "score")


def detect_artist_communities(plays: DataFrame) -> DataFrame:
    """Assign each played artist to a community (scene), a proxy for the genres the catalog lacks.

    Artists in a community share sessions far more often than their popularity predicts, and the
    number of communities is inferred from the data. ``scene_id`` is the community's artist with the
    most ``sessions``; that count also shows how much data supports an artist's assignment. An
    artist with no sessions forms a singleton community.
    """
    artist_sessions = materialize(
        plays.select("artist_id", *SESSION_KEY).distinct(), "heard"
    )
    memberships = where_not_null(artist_sessions, "session_id").select(
        col("artist_id").alias("node"), struct(*SESSION_KEY).alias("group")
    )
    members = graphs.detect_communities(memberships)
    communities = members.groupBy("community").agg(
        F.max(struct("degree", "node"))["node"].alias("scene_id"),
        count("*").alias("scene_size"),
    )
    assignments = spread_join(members, communities, ["community"]).withColumnRenamed(
        "node", "artist_id"
    )
    all_artists = artist_sessions.select("artist_id").distinct()
    return all_artists.join(assignments, "artist_id", "left").selectExpr(
        "artist_id",
        "coalesce(scene_id, artist_id) AS scene_id",
        "coalesce(scene_size, 1) AS scene_size",
        "coalesce(degree, 0) AS sessions",
    )


def resolve_artist_identities(catalog: DataFrame) -> DataFrame:
    """Group artist ids that share a name, directly or transitively, ignoring case."""
    normalized_name = trim(lower_case(col("artist_name"))).alias("name")
    names = materialize(
        where_not_null(catalog, "artist_id")
        .select("artist_id", normalized_name)
        .distinct(),
        "artist-names",
    )
    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    anchors = (
        names.filter("name != ''")
        .groupBy("name")
        .agg(F.min("artist_id").alias("anchor"))
    )
    edges = spread_join(names, anchors, ["name"]).select("artist_id", "anchor")
    non_roots = graphs.connected_components(edges).toDF("artist_id", "group_id")

    assignments = (
        names.select("artist_id")
        .distinct()
        .join(non_roots, "artist_id", "left")
        .withColumn("group_id", coalesce("group_id", "artist_id"))
    )
    group_size = (coalesce("count", lit(0)) + 1).alias("group_size")
    return spread_join(
        assignments, non_roots.groupBy("group_id").count(), ["group_id"], "left"
    ).select("artist_id", "group_id", group_size)
