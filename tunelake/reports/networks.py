"""Graph reports on the catalogue: artists linked by shared tracks, and track ids linked by matching titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.text import distinct_items, has_text
from tunelake.operators.centrality import (
    deduplicate_groups,
    count_neighbours,
    page_rank,
)
from tunelake.operators.components import connected_components
from tunelake.operators.unions import union_all
from tunelake.plans.staging import SONG_KEY, read_catalog_columns, track_join_key
from tunelake.sources.lake import Lake

# Names of the track id, title and artist columns in each source table.
_LISTING_COLUMNS = {
    "catalog_tracks": ("id", "name", "artists"),
    "historical_tracks": ("id", "name", "artists"),
    "global_tracks": ("track_id", "track_name", "artist_name"),
}


def find_collaboration_groups(tracks: DataFrame) -> DataFrame:
    """Label each credited artist with the minimum artist key and size of their connected component."""
    # Artist sets with the same minimum key are connected through that artist, so they can share a group.
    artist_sets = _select_artist_sets(tracks).withColumn(
        "group", F.array_min("members")
    )
    memberships = artist_sets.select(F.explode("members").alias("node"), "group")
    return connected_components(memberships).toDF(
        "artist_key", "group_key", "group_size"
    )


def compute_artist_influence(
    tracks: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the collaborator count and PageRank of each artist with at least one collaboration."""
    artist_sets = deduplicate_groups(_select_artist_sets(tracks))
    centrality = count_neighbours(artist_sets).join(
        page_rank(artist_sets, iterations, damping), "node"
    )
    return centrality.toDF("artist_key", "collaborators", "influence")


def group_tracks_by_song(listings: DataFrame) -> DataFrame:
    """Label each track id with the minimum id and size of its connected component.

    Ids are linked by matching title and lead artist, and one id may be listed under several titles.
    A listing with no title or artist creates no links.
    """
    keyed_listings = listings.dropna(subset="track_id").withColumns(track_join_key())
    match_key = F.when(
        has_text("title_key") & has_text("artist_key"), F.struct(*SONG_KEY)
    )
    memberships = keyed_listings.select(
        F.col("track_id").alias("node"), match_key.alias("group")
    )
    return connected_components(memberships).toDF("track_id", "song_id", "group_size")


def artist_collaboration_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find groups of artists connected by direct or indirect collaborations."""
    return find_collaboration_groups(
        read_catalog_columns(Lake(spark, source_dir, warehouse_dir), "artists")
    )


def artist_influence_rank(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score artists by PageRank on the collaboration graph, with edges weighted by shared tracks."""
    return compute_artist_influence(
        read_catalog_columns(Lake(spark, source_dir, warehouse_dir), "artists"),
        iterations,
        damping,
    )


def recording_identity_groups(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve track ids from all sources to a canonical song id shared by reissues and retitled copies."""
    lake = Lake(spark, source_dir, warehouse_dir)
    sources = [
        lake.raw(table).select(*columns) for table, columns in _LISTING_COLUMNS.items()
    ]
    return group_tracks_by_song(
        union_all(
            source.toDF("track_id", "track_name", "artists") for source in sources
        )
    )


def _select_artist_sets(tracks: DataFrame) -> DataFrame:
    return tracks.dropna(subset="track_id").select(
        distinct_items(F.lower("artists")).alias("members")
    )
