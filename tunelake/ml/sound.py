"""Track similarity search and clustering on standardised audio feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.numbers import all_finite
from tunelake.ml.recipes import SEED
from tunelake.operators.neighbours import find_nearest_neighbours
from tunelake.operators.vectors import standardise, with_cluster
from tunelake.plans.staging import read_catalog_columns
from tunelake.schemas import AUDIO_FEATURES
from tunelake.sources.files import checkpoint
from tunelake.sources.lake import Lake


def load_scaled_audio_features(lake: Lake) -> DataFrame:
    """Load standardised audio features for catalogue tracks that have finite values for all nine features."""
    tracks = read_catalog_columns(lake, *AUDIO_FEATURES).filter(
        F.isnotnull("track_id") & all_finite(AUDIO_FEATURES)
    )
    return standardise(checkpoint(tracks), AUDIO_FEATURES)


def cluster_audio_features(audio_features: DataFrame, clusters: int) -> DataFrame:
    """Return each track's k-means cluster and its squared distance to the cluster centroid."""
    tracks = with_cluster(audio_features, AUDIO_FEATURES, clusters, "cluster_id", SEED)
    # The model's centres lag the final assignment by one iteration, so recompute the centroids (one row per cluster).
    centroids = tracks.groupBy("cluster_id").agg(
        *[F.avg(name).alias(f"mean_{name}") for name in AUDIO_FEATURES]
    )
    squared_distance = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in AUDIO_FEATURES
    )
    tracks_with_centroids = tracks.join(F.broadcast(centroids), "cluster_id")
    return tracks_with_centroids.select(
        "track_id", "cluster_id", squared_distance.alias("squared_distance")
    )


def similar_tracks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 5,
) -> DataFrame:
    """Find each track's nearest neighbours by audio features. The search is approximate, but distances are exact."""
    audio_features = load_scaled_audio_features(Lake(spark, source_dir, warehouse_dir))
    vectors = audio_features.select(
        F.col("track_id").alias("id"), F.array(*AUDIO_FEATURES).alias("vector")
    )
    return find_nearest_neighbours(vectors, count, seed=SEED).toDF(
        "track_id", "place", "similar_track_id", "distance"
    )


def audio_mood_clusters(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    clusters: int = 8,
) -> DataFrame:
    """Cluster the catalogue into moods by audio features, with each track's squared distance to its centroid."""
    return cluster_audio_features(
        load_scaled_audio_features(Lake(spark, source_dir, warehouse_dir)), clusters
    )
