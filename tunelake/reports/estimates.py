"""Approximate metrics using mergeable sketches, which shuffle fixed-size state per group instead of raw rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.events import is_event_type
from tunelake.functions.numbers import is_finite
from tunelake.operators.calendar import trailing_days
from tunelake.plans.features import RECENT_DAYS
from tunelake.plans.staging import ENRICHED_TRACKS
from tunelake.schemas import AUDIO_FEATURES
from tunelake.sources.lake import Lake

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
_LISTENER_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
_SKETCH_MERGE_GROUPS = 256


def estimate_distinct_listeners(events: DataFrame) -> DataFrame:
    """Count events and estimate daily and trailing 30-day distinct listeners per day and country."""
    daily_groups = events.dropna(subset=["user_id", "ts"]).groupBy(
        F.to_date("ts").alias("play_date"), "country"
    )
    # Hash the ids because the sketch ignores empty strings.
    daily_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _LISTENER_SKETCH_BITS)
    trailing_sketch = F.hll_union_agg("users").over(
        trailing_days(["country"], "play_date", RECENT_DAYS)
    )
    return daily_groups.agg(
        F.count("*").alias("event_count"), daily_sketch.alias("users")
    ).select(
        "play_date",
        "country",
        "event_count",
        F.hll_sketch_estimate("users").alias("listeners"),
        F.hll_sketch_estimate(trailing_sketch).alias("listeners_30d"),
    )


def compute_box_plot_stats(tracks: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of finite values per decade and audio feature."""

    def build_stats_struct(feature: str) -> Column:
        value = F.when(is_finite(feature), F.col(feature))
        quartiles = F.percentile_approx(
            value, list(_QUARTILES.values()), _QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            *[
                F.get(quartiles, index).alias(name)
                for index, name in enumerate(_QUARTILES)
            ],
            F.max(value).alias("max_value"),
        )

    # Aggregate in wide format: one group per decade is few enough for Spark to build the sketches without a sort.
    decade_stats = tracks.groupBy("decade").agg(
        F.array(*map(build_stats_struct, AUDIO_FEATURES)).alias("boxes")
    )
    return decade_stats.select("decade", F.inline("boxes")).filter(
        F.col("value_count") > 0
    )


def find_heavy_hitter_tracks(events: DataFrame, min_share: float) -> DataFrame:
    """Return every track with at least ``min_share`` of all plays, and none with less than half that share.

    A frequent-items sketch with m counters overcounts by at most 3.5 / m of all plays and never
    undercounts. The sketch is sized to keep this error below half of ``min_share``.
    """
    plays = events.filter(is_event_type("play")).dropna(subset="track_id")
    num_counters = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    # Merge in two stages so that no single task receives the sketches of all input partitions.
    partial_sketches = (
        plays.select(
            "track_id", (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(track_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("plays"),
        )
    )
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
        ).alias("top"),
        F.sum("plays").alias("total_plays"),
    )
    candidates = merged.select(
        F.inline("top").alias("track_id", "estimated_plays"), "total_plays"
    )
    return candidates.filter(
        F.col("estimated_plays") / F.col("total_plays") >= min_share
    )


def approx_daily_listeners(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate daily and monthly active listeners per country, to within 5%."""
    return estimate_distinct_listeners(Lake(spark, source_dir, warehouse_dir).events())


def approx_audio_quantiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the quartiles of every audio feature by decade; count, min and max are exact."""
    return compute_box_plot_stats(
        ENRICHED_TRACKS.read(Lake(spark, source_dir, warehouse_dir))
    )


def approx_heavy_tracks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_share: float = 0.001,
) -> DataFrame:
    """Find heavy-hitter tracks by play count in a single pass, without shuffling by track."""
    return find_heavy_hitter_tracks(
        Lake(spark, source_dir, warehouse_dir).events(), min_share
    )
