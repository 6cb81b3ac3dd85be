"""Reports on model performance and feature importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.numbers import all_finite
from tunelake.ml.recipes import BOOSTING, GENRE, INPUTS, POPULARITY
from tunelake.ml.registry import ModelRegistry
from tunelake.ml.scoring import SCORING_RECIPES
from tunelake.ml.training import split_train_test, train, train_concurrently
from tunelake.operators.ranking import top_n, top_n_per_group
from tunelake.sources.lake import Lake
from tunelake.sources.tables import create_small_df


def compute_gain_importances(spark: SparkSession, model_path: str) -> dict[str, float]:
    """Return each feature's total split gain (reduction in squared training error) for a saved GBT model.

    MLlib's built-in importances weight all trees equally. However, every tree after the first is fitted to
    twice the residual and scaled by the step size s, so it contributes only s * (1 - s) of its gain.
    """
    step_size = BOOSTING["stepSize"]
    nodes = spark.read.parquet(f"{model_path}/stages/*_GBTRegressor_*/data").select(
        "treeID", "nodeData.*"
    )
    tree_weight = F.when(F.col("treeID") == 0, 1.0).otherwise(
        step_size * (1 - step_size)
    )
    splits_by_feature = nodes.filter(F.col("leftChild") >= 0).groupBy(
        "split.featureIndex"
    )
    gains = dict(
        splits_by_feature.agg(
            F.sum(tree_weight * F.col("gain") * F.col("rawCount"))
        ).collect()
    )
    return {name: gains.get(index, 0.0) for index, name in enumerate(INPUTS)}


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count tracks by true and predicted genre, with each count's share of the true genre's total."""
    counts = predictions.groupBy("genre", "predicted_genre").agg(
        F.count("*").alias("track_count")
    )
    genre_total = F.sum("track_count").over(Window.partitionBy("genre"))
    return counts.withColumn("genre_share", F.col("track_count") / genre_total)


def model_run_log(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    retrain: bool = True,
) -> DataFrame:
    """Optionally retrain the popularity and genre models, then return the test metrics of each one's latest run."""
    lake = Lake(spark, source_dir, warehouse_dir)
    if retrain:
        train_concurrently(lake, SCORING_RECIPES)
    runs = (
        ModelRegistry(lake)
        .runs()
        .filter(F.col("model").isin([recipe.name for recipe in SCORING_RECIPES]))
    )
    return top_n_per_group(runs, ["model"], 1, [F.desc("version")]).select(
        "model",
        F.explode("metrics").alias("metric", "metric_value"),
        (F.col("train_rows") + F.col("test_rows")).alias("usable_rows"),
        "train_rows",
        "test_rows",
    )


def popularity_feature_importance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return normalised feature importances for the latest popularity model, training one if none exists."""
    lake = Lake(spark, source_dir, warehouse_dir)
    registry = ModelRegistry(lake)
    if not registry.versions(POPULARITY.name):
        train(lake, POPULARITY)
    versions = registry.versions(POPULARITY.name)
    gains = (
        compute_gain_importances(spark, registry.path(POPULARITY.name, versions[-1]))
        if versions
        else {}
    )
    total_gain = sum(gains.values()) or 1.0
    importances = [(name, gain / total_gain) for name, gain in gains.items()]
    return top_n(
        create_small_df(spark, importances, "feature string, weight double"),
        len(INPUTS),
        [F.desc("weight"), "feature"],
    )


def genre_confusion_matrix(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the test set confusion matrix for the latest genre model, training one if none exists."""
    lake = Lake(spark, source_dir, warehouse_dir)
    model = ModelRegistry(lake).load(GENRE.name)
    if model is None:
        predictions = train(lake, GENRE)
    else:
        predictions = model.transform(
            split_train_test(lake, GENRE).filter(all_finite(INPUTS))
        )
    return confusion_matrix(predictions.filter("is_test"))
