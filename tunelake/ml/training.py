"""Train, evaluate and register models defined by a ``Recipe``."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.numbers import all_finite
from tunelake.ml.recipes import (
    GENRE,
    GENRE_FIT_ROWS,
    INPUTS,
    POPULARITY,
    POPULARITY_SCORE,
    SEED,
    Recipe,
)
from tunelake.ml.registry import ModelRegistry, TrainingRun
from tunelake.operators.ranking import sample_distinct_rows
from tunelake.plans.features import FEATURE_STORE, publish_features
from tunelake.session import run_concurrently
from tunelake.sources.files import checkpoint
from tunelake.sources.lake import Lake

log = logging.getLogger(__name__)

TEST_FRACTION = 0.2

# Each partition adds a full set of split statistics to every pass, so large partitions train fastest.
# The partition count also sets the parallelism of the best-split search, hence the minimum.
_ROWS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 4


def split_train_test(lake: Lake, recipe: Recipe) -> DataFrame:
    """Return the recipe's dataset with an ``is_test`` flag marking the held-out rows.

    The split is based on a hash of ``track_id``, so it is stable across runs and independent of partitioning.
    A track in the current test set was therefore also held out from every earlier version of the model.
    """
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64("track_id", F.lit(SEED)), 11) / 2.0**53
    )
    return recipe.rows(lake).select(
        "track_id",
        *INPUTS,
        recipe.label,
        (hash_fraction < TEST_FRACTION).alias("is_test"),
    )


def train(lake: Lake, recipe: Recipe) -> DataFrame:
    """Train a model, evaluate it on the test set and register it as a new version.

    Returns the label, ``is_test`` flag and prediction for every row whose features are all finite. If there
    are too few labelled rows, training is skipped and the result is empty.
    """
    dataset = checkpoint(split_train_test(lake, recipe))
    is_labelled = F.isnotnull(recipe.label)
    has_finite_features = all_finite(INPUTS)
    is_train = is_labelled & ~F.col("is_test")
    is_test = is_labelled & F.col("is_test")
    labelled_count, train_count, test_count = dataset.agg(
        F.count_if(is_labelled),
        F.count_if(has_finite_features & is_train),
        F.count_if(has_finite_features & is_test),
    ).first()
    output_columns = ["track_id", recipe.label, "is_test"]
    if labelled_count < recipe.min_labelled or train_count == 0:
        log.warning(
            "%s is not trained: %d labelled rows, %d for training.",
            recipe.name,
            labelled_count,
            train_count,
        )
        return dataset.limit(0).select(
            *output_columns,
            F.lit(None).cast(recipe.prediction_type).alias(recipe.prediction),
        )

    valid_df = dataset.filter(has_finite_features)
    train_df = valid_df.filter(is_train)
    fit_count = min(train_count, recipe.max_fit_rows or train_count)
    if fit_count < train_count:
        train_df = sample_distinct_rows(train_df, fit_count)
    # MLlib's sampling depends on partitioning and row order, so pin both to make training reproducible.
    num_partitions = max(_MIN_PARTITIONS, math.ceil(fit_count / _ROWS_PER_PARTITION))
    model = recipe.fit(
        train_df.repartition(num_partitions, "track_id").sortWithinPartitions(
            "track_id"
        )
    )
    predictions = checkpoint(
        model.transform(valid_df).select(*output_columns, recipe.prediction)
    )
    metrics = recipe.measure(
        predictions.filter(is_test), recipe.label, recipe.prediction
    )

    parameters = {
        **recipe.parameters,
        "label": recipe.label,
        "test_share": TEST_FRACTION,
        "fit_rows": fit_count,
    }
    run = TrainingRun(
        {key: str(value) for key, value in parameters.items()},
        INPUTS,
        train_count,
        test_count,
        metrics,
    )
    version = ModelRegistry(lake).register(recipe.name, model, run)
    log.info("Registered %s version %d: %s", recipe.name, version, run)
    return predictions


def train_concurrently(lake: Lake, recipes: Sequence[Recipe]) -> None:
    """Train models concurrently, first publishing their shared feature table if it is missing from the warehouse."""
    if recipes and not FEATURE_STORE.is_stored_in(lake):
        publish_features(lake)
    run_concurrently(lake.spark, lambda recipe: train(lake, recipe), recipes)


def train_popularity_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a new version of the model that predicts whether a track is popular from audio features and recent plays."""
    return train(Lake(spark, source_dir, warehouse_dir), POPULARITY)


def train_genre_classifier(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_fit_rows: int = GENRE_FIT_ROWS,
) -> DataFrame:
    """Train a new version of the model that predicts a track's genre from audio features and recent plays.

    The model is fitted on a hash-based sample of at most ``max_fit_rows`` training rows, with one class per genre
    in the sample. Every track with finite features gets a prediction.
    """
    return train(
        Lake(spark, source_dir, warehouse_dir),
        replace(GENRE, max_fit_rows=max_fit_rows),
    )


def train_popularity_score(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train a new version of the model that predicts the 0-100 popularity score. Unlabelled tracks are scored too."""
    predictions = train(Lake(spark, source_dir, warehouse_dir), POPULARITY_SCORE)
    split_name = (
        F.when(F.isnull("popularity"), "unlabelled")
        .when(F.col("is_test"), "test")
        .otherwise("train")
    )
    return predictions.select(
        "track_id", "popularity", split_name.alias("split_name"), "prediction"
    )
