"""Track recommendations based on clusters of listeners with similar taste.

A listener's taste profile is the affinity-weighted mean of their tracks' audio features. Listeners are
clustered by profile, the catalogue is ranked for each cluster, and each listener is recommended the
top unseen tracks in their cluster's ranking. The cost is linear in the number of events: listeners are
never compared pairwise or scored against the whole catalogue.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.events import is_event_type
from tunelake.functions.numbers import total
from tunelake.functions.times import timestamp_literal
from tunelake.ml.recipes import SEED
from tunelake.ml.sound import load_scaled_audio_features
from tunelake.operators.ordered import with_preceding_sum
from tunelake.operators.ranking import top_n_per_group
from tunelake.operators.skew import lookup_join
from tunelake.operators.unions import union_all
from tunelake.operators.vectors import with_cluster
from tunelake.schemas import AUDIO_FEATURES
from tunelake.session import run_concurrently, get_shuffle_partitions
from tunelake.sources.files import checkpoint, materialize
from tunelake.sources.lake import Lake

# Implicit feedback weight of each event type.
EVENT_WEIGHTS = {"play": 1.0, "like": 3.0, "share": 3.0, "skip": -0.5}

# Cluster scores are smoothed with a prior equivalent to this many average listeners.
PRIOR_LISTENERS = 20

# More clusters fit tastes more closely but leave less data in each; 100 listeners per cluster is enough.
NUM_TASTE_CLUSTERS = 16

# Cluster ID for cold-start listeners with no positive feedback, and for the global ranking that backfills short lists.
_GLOBAL_CLUSTER_ID = -1
_RANKS_PER_ROW = 10_000
_RANKS_PER_TASK = 500_000


def compute_track_affinities(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return an ``affinity`` between 0 and 1 for each listener and catalogue track they interacted with.

    Affinity saturates at 1 so that a listener who plays a track on repeat cannot dominate its score.
    """
    feedback = sum(
        F.count_if(is_event_type(event_type)) * weight
        for event_type, weight in EVENT_WEIGHTS.items()
    )
    by_user_track = events.dropna(subset=["user_id", "track_id"]).groupBy(
        "user_id", "track_id"
    )
    affinities = by_user_track.agg(
        (1 - 1 / (1 + F.greatest(feedback, F.lit(0.0)))).alias("affinity")
    )
    return lookup_join(affinities, catalog, ["track_id"], "left_semi", keys_like=events)


def assign_taste_clusters(
    events: DataFrame, affinities: DataFrame, audio_features: DataFrame, groups: int
) -> DataFrame:
    """Assign each listener in ``events`` to one of ``groups`` clusters, or to the global cluster if they have no profile.

    Returns ``user_id``, the number of tracks seen (``tracks_met``) and the cluster ID (``taste``).
    """
    has_features = F.isnotnull(AUDIO_FEATURES[0])
    weight = F.when(has_features, F.col("affinity"))
    weighted_means = [
        F.try_divide(F.sum(weight * F.col(name)), F.sum(weight)).alias(name)
        for name in AUDIO_FEATURES
    ]
    profiles = (
        lookup_join(affinities, audio_features, ["track_id"])
        .groupBy("user_id")
        .agg(F.count("*").alias("tracks_met"), *weighted_means)
    )
    all_listeners = events.select("user_id").dropna().distinct()
    profiles = checkpoint(
        all_listeners.join(profiles, "user_id", "left").fillna(0, "tracks_met")
    )

    clustered = with_cluster(
        profiles.filter(has_features), AUDIO_FEATURES, groups, "taste", SEED
    )
    listeners = clustered.unionByName(
        profiles.filter(~has_features).withColumn("taste", F.lit(_GLOBAL_CLUSTER_ID))
    )
    return materialize(listeners.select("user_id", "tracks_met", "taste"))


def recommend_unseen_tracks(
    listeners: DataFrame, affinities: DataFrame, catalog: DataFrame, count: int
) -> DataFrame:
    """Return each listener's top ``count`` unseen catalogue tracks, ranked by ``score`` in their taste cluster."""
    raw_candidates = _lookup_candidates(
        listeners, _score_tracks(listeners, affinities, catalog), count
    )
    candidates = raw_candidates.groupBy("user_id", "track_id").agg(
        F.max("score").alias("score")
    )
    unseen = candidates.join(affinities, ["user_id", "track_id"], "left_anti")
    top_tracks = top_n_per_group(
        unseen, ["user_id"], count, [F.desc("score"), "track_id"]
    )
    return top_tracks.select("user_id", "place", "track_id", "score")


def compute_hit_rates(recommendations: DataFrame, discoveries: DataFrame) -> DataFrame:
    """Return one row with the recall and hit rate of ``recommendations`` against listeners' later ``discoveries``."""
    joined = discoveries.join(recommendations, ["user_id", "track_id"], "left")
    listener_counts = joined.groupBy("user_id").agg(
        F.count("*").alias("found"), F.count("place").alias("foreseen")
    )
    return listener_counts.agg(
        F.count("*").alias("listeners"),
        total("found").alias("discoveries"),
        total("foreseen").alias("hits"),
        (F.sum("foreseen") / F.sum("found")).alias("recall"),
        F.avg((F.col("foreseen") > 0).cast("int")).alias("listener_hit_rate"),
    )


def recommend_tracks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 10,
    groups: int = NUM_TASTE_CLUSTERS,
) -> DataFrame:
    """Recommend unseen catalogue tracks to each listener, based on what is popular in their taste cluster.

    ``groups`` sets the number of clusters, which does not scale with the number of listeners.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    events = lake.events()
    catalog = _read_catalog_ids(lake)
    affinities = materialize(compute_track_affinities(events, catalog))
    return recommend_unseen_tracks(
        assign_taste_clusters(
            events, affinities, load_scaled_audio_features(lake), groups
        ),
        affinities,
        catalog,
        count,
    )


def recommendation_backtest(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 10,
    groups: int = NUM_TASTE_CLUSTERS,
    days: int = 7,
) -> DataFrame:
    """Backtest the recommender on held-out events and compare it with a global popularity baseline.

    Both methods are trained on all but the last ``days`` days. A discovery is a previously unseen track for which
    a known listener has positive affinity in the holdout period. Use this to tune the number of clusters, ``groups``.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    events = lake.events()
    catalog = _read_catalog_ids(lake)
    (max_ts,) = events.agg(F.max("ts")).first()
    is_held_out = (
        F.lit(False)
        if max_ts is None
        else F.col("ts") > timestamp_literal(max_ts - timedelta(days=days))
    )
    train_events = events.filter(~is_held_out)

    affinities = materialize(compute_track_affinities(train_events, catalog))
    listeners = assign_taste_clusters(
        train_events, affinities, load_scaled_audio_features(lake), groups
    )
    test_positives = compute_track_affinities(
        events.filter(is_held_out), catalog
    ).filter(F.col("affinity") > 0)
    known_listener_positives = lookup_join(
        test_positives, listeners, ["user_id"], "left_semi", keys_like=events
    )
    discoveries = materialize(
        known_listener_positives.join(affinities, ["user_id", "track_id"], "left_anti")
    )

    listeners_by_method = {
        "taste_groups": listeners,
        "overall_chart": listeners.withColumn("taste", F.lit(_GLOBAL_CLUSTER_ID)),
    }

    def evaluate_method(method: str) -> DataFrame:
        recommendations = recommend_unseen_tracks(
            listeners_by_method[method], affinities, catalog, count
        )
        return compute_hit_rates(recommendations, discoveries).select(
            F.lit(method).alias("method"), "*"
        )

    return union_all(run_concurrently(spark, evaluate_method, listeners_by_method))


def _read_catalog_ids(lake: Lake) -> DataFrame:
    return (
        lake.raw("catalog_tracks")
        .select(F.col("id").alias("track_id"))
        .dropna()
        .distinct()
    )


def _score_tracks(
    listeners: DataFrame, affinities: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute a ``score`` for each cluster's positive-affinity tracks, and for all tracks in the global ranking."""
    positives = lookup_join(
        affinities.filter(F.col("affinity") > 0),
        listeners.select("user_id", "taste"),
        ["user_id"],
    )
    cluster_votes = positives.groupBy("taste", "track_id").agg(
        F.sum("affinity").alias("votes")
    )
    total_votes = cluster_votes.groupBy("track_id").agg(
        F.sum("votes").alias("all_votes")
    )
    prior = (
        PRIOR_LISTENERS
        * F.coalesce("all_votes", F.lit(0.0))
        / max(listeners.count(), 1)
    )

    global_entries = catalog.select(
        F.lit(_GLOBAL_CLUSTER_ID).alias("taste"), "track_id", F.lit(0.0).alias("votes")
    )
    entries = (
        cluster_votes.filter(F.col("taste") != _GLOBAL_CLUSTER_ID)
        .unionByName(global_entries)
        .join(total_votes, "track_id", "left")
    )
    return materialize(
        entries.select(
            "taste", "track_id", F.round(F.col("votes") + prior, 9).alias("score")
        )
    )


def _lookup_candidates(
    listeners: DataFrame, scores: DataFrame, count: int
) -> DataFrame:
    """Look up the tracks at each listener's candidate ranks, scaling the partition count with the number of lookups.

    Every listener needs the top ranks, which makes them hot join keys. Those ranking rows are replicated to the
    listeners' partitions, because shuffling listeners by rank would send them all to a single task.
    """
    depth = F.col("tracks_met") + count
    max_depth, num_lookups = (
        value or 0 for value in listeners.agg(F.max(depth), F.sum(depth)).first()
    )
    rankings = with_preceding_sum(
        scores, ["taste"], [F.desc("score"), "track_id"], F.lit(1), "rank"
    )
    top_rankings = materialize(rankings.filter(F.col("rank") < max_depth))
    num_partitions = max(
        get_shuffle_partitions(listeners.sparkSession),
        num_lookups // _RANKS_PER_TASK + 1,
    )
    # Spark estimates the exploded row count as the listener count, and would broadcast this side without the hint.
    candidate_ranks = _build_candidate_ranks(
        listeners, scores, count, num_partitions
    ).hint("merge")
    return lookup_join(candidate_ranks, top_rankings, ["taste", "rank"], "inner")


def _build_candidate_ranks(
    listeners: DataFrame, scores: DataFrame, count: int, num_partitions: int
) -> DataFrame:
    """Generate the ranks to look up per listener in their cluster's ranking, plus the global one if that is too short.

    A depth of ``tracks_met + count`` is always enough, even if every seen track ranks at the top. Rank ranges
    are split into chunks so that a listener with millions of seen tracks is spread across several tasks.
    """
    # Safe to broadcast: one row per taste cluster.
    ranking_lengths = F.broadcast(
        scores.groupBy("taste").agg(F.count("*").alias("length"))
    )
    listener_depths = listeners.withColumn("depth", F.col("tracks_met") + count).join(
        ranking_lengths, "taste", "left"
    )
    fallback = F.when(F.col("length") >= F.col("depth"), F.col("taste")).otherwise(
        _GLOBAL_CLUSTER_ID
    )
    listener_clusters = listener_depths.withColumn(
        "taste", F.explode(F.array_distinct(F.array("taste", fallback)))
    )
    chunks = listener_clusters.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("depth") - 1, F.lit(_RANKS_PER_ROW))),
    )
    ranks = F.sequence("start", F.least(F.col("start") + _RANKS_PER_ROW, "depth") - 1)
    return chunks.repartition(num_partitions, "user_id", "start").select(
        "user_id", "taste", F.explode(ranks).alias("rank")
    )
