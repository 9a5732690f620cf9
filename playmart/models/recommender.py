"""Recommend artists from the scenes (artist communities) that a user listens to.

Scenes are learned from all sessions. An artist's score is the user's affinity for the scene times
the artist's share of its audience. The ranking within a scene is the same for all users, so the
exact top k can be found from each scene's top artists, and the cost scales with the number of
plays. Latent factor scoring would scale with users times artists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from playmart.discovery.artists import detect_artist_communities
from playmart.operators.joins import spread_join
from playmart.operators.ranking import top_per_group, with_sequential_id
from playmart.operators.timeline import with_position
from playmart.scratch import materialize, replace_materialized
from playmart.session import run_concurrently

# Pseudo-count added to each scene's listener total to avoid inflated shares in tiny scenes.
_PRIOR_LISTENERS = 5
_RANKS_PER_ROW = 1_000
# Number of top artists per scene tracked in a user's bitmask of played artists (one bigint).
_HEAD_SIZE = 62


@dataclass(frozen=True)
class ArtistRecommender:
    """A saved artist recommendation model.

    Attributes:
        members: Each ``artist_id`` with its ``scene_id`` and its ``rank`` and ``share`` within it.
        popular: Each known ``artist_id`` with its zero-based ``rank`` by listener count.
    """

    members: DataFrame
    popular: DataFrame

    @classmethod
    def train(cls, plays: DataFrame, path: str) -> ArtistRecommender:
        """Detect scenes, rank artists by listeners and save the model to the new folder ``path``."""
        user_count = count_distinct("user_id").alias("users")
        listener_counts = materialize(
            plays.groupBy("artist_id").agg(user_count), "audiences"
        )
        popularity_order = [desc("users"), "artist_id"]

        def save_members() -> None:
            members = detect_artist_communities(plays).join(
                listener_counts, "artist_id"
            )
            members = with_position(members, ["scene_id"], popularity_order, "place")
            totals = members.groupBy("scene_id").agg(F.sum("users").alias("total"))
            share_sql = f"users / (total + {_PRIOR_LISTENERS}) AS share"
            shares = spread_join(members, totals, ["scene_id"])
            shares = shares.selectExpr(
                "artist_id", "scene_id", "place - 1 AS rank", share_sql
            )
            shares.write.parquet(f"{path}/members")

        def save_popular() -> None:
            ranked = with_sequential_id(listener_counts, "rank", popularity_order)
            ranked.select("rank", "artist_id").write.parquet(f"{path}/popular")

        run_concurrently(plays.sparkSession, save_members, save_popular)
        return cls.load(plays.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ArtistRecommender:
        """Load the model that :meth:`train` saved to ``path``."""
        members = spark.read.schema(
            "artist_id string, scene_id string, rank bigint, share double"
        )
        popular = spark.read.schema("rank bigint, artist_id string")
        return cls(
            members.parquet(f"{path}/members"), popular.parquet(f"{path}/popular")
        )

    def recommend(self, plays: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` unplayed artists for each user in ``plays``, ranked by score.

        If a user's scenes have too few unplayed artists, fall back to the most popular artists,
        which get scores of 0 or below.
        """
        played = materialize(
            plays.groupBy("user_id", "artist_id").agg(F.sum("plays").alias("plays")),
            "heard",
        )
        # If a user has played n artists in a ranking, its top n + k include k unplayed ones.
        rank_limit = (count("*") + k).alias("ranks")
        bitmask = expr(
            f"bit_or(if(rank < {_HEAD_SIZE}, shiftleft(1L, int(rank)), 0)) AS head"
        )
        affinities = materialize(
            spread_join(played, self.members, ["artist_id"])
            .groupBy("user_id", "scene_id")
            .agg(F.sum(sqrt("plays")).alias("taste"), rank_limit, bitmask),
            "tastes",
        )
        candidate_ranks = _explode_ranks(self._within_reach(affinities, k))
        scores = spread_join(
            candidate_ranks, self.members, ["scene_id", "rank"]
        ).selectExpr("user_id", "artist_id", "taste * share AS score")
        scene_recs = replace_materialized(
            affinities, _top_k_unheard(scores, played, k), "recommended"
        )

        users_with_k_recs = scene_recs.filter(col("place") == k).select("user_id")
        remaining_played = spread_join(
            played, users_with_k_recs, ["user_id"], "left_anti"
        )
        fallback_limits = remaining_played.groupBy("user_id").agg(rank_limit)
        popular = spread_join(_explode_ranks(fallback_limits), self.popular, ["rank"])
        fallbacks = popular.join(
            remaining_played, ["user_id", "artist_id"], "left_anti"
        ).selectExpr("user_id", "artist_id", "1 / (rank + 1) - 1 AS score")
        candidates = (
            scene_recs.drop("place")
            .unionByName(fallbacks)
            .groupBy("user_id", "artist_id")
            .agg(F.max("score").alias("score"))
        )
        return _top_k_per_user(candidates, k).select(
            "user_id", "place", "artist_id", "score"
        )

    def _within_reach(self, affinities: DataFrame, k: int) -> DataFrame:
        """Prune ``affinities`` to the scenes and ``ranks`` that can make a user's top ``k``.

        A scene has one fewer slot to fill for each scene whose best unplayed artist scores higher.
        Scenes whose top ``_HEAD_SIZE`` artists have all been played are not pruned.
        """
        first_unplayed = affinities.withColumn(
            "rank", expr("bigint(bit_count(head & ~(head + 1)))")
        )
        in_head = col("rank") < _HEAD_SIZE
        candidates = spread_join(
            first_unplayed.filter(in_head), self.members, ["scene_id", "rank"]
        )
        top_k = _top_k_per_user(
            candidates.withColumn("score", expr("taste * share")), k
        )
        limit = bit_count("head") + k + 1 - col("place")
        top_k = top_k.withColumn(
            "ranks", coalesce(when(limit <= _HEAD_SIZE, limit), "ranks")
        )
        return top_k.select(*affinities.columns).union(
            first_unplayed.filter(~in_head).drop("rank")
        )


def _top_k_per_user(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["user_id"], [desc("score"), "artist_id"], k)


def _top_k_unheard(scores: DataFrame, played: DataFrame, k: int) -> DataFrame:
    exclusions = played.select(
        "user_id", "artist_id", lit(float("-inf")).alias("score")
    )
    grouped = scores.unionByName(exclusions).groupBy("user_id", "artist_id")
    return _top_k_per_user(
        grouped.agg(F.sum("score").alias("score")).filter(col("score") > 0), k
    )


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode to one row per ``rank`` below ``ranks``, in two steps to avoid large arrays."""
    rank_limit = col("ranks")
    chunk_starts = sequence(lit(0), rank_limit - 1, lit(_RANKS_PER_ROW))
    chunk = sequence("start", least(col("start") + _RANKS_PER_ROW, rank_limit) - 1)
    return df.withColumn("start", explode(chunk_starts)).withColumn(
        "rank", explode(chunk)
    )
