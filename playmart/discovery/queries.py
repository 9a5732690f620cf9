"""Entry points for the discovery jobs. Each runs on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.discovery import artists, listeners
from playmart.plans.star import StagedStar
from playmart.sources.dataset import Dataset


def _read_weighted_plays(spark: SparkSession, folder: str) -> DataFrame:
    return StagedStar.of(Dataset(spark, folder)).weighted_plays()


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Find each artist's five most similar artists by session overlap."""
    return artists.find_similar_artists(_read_weighted_plays(spark, folder))


def approx_twin_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of accounts whose song sets have a Jaccard similarity of at least 0.5."""
    return listeners.find_similar_listeners(Dataset(spark, folder).events())


def artist_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group artist ids linked by shared names, as candidates for merging."""
    return artists.resolve_artist_identities(Dataset(spark, folder).catalog())


def artist_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score artists by PageRank over in-session transitions."""
    return artists.compute_artist_page_rank(_read_weighted_plays(spark, folder))


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artists into communities by session co-occurrence."""
    return artists.detect_artist_communities(_read_weighted_plays(spark, folder))
