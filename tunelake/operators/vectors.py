"""Feature standardisation and k-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale finite ``columns`` to mean 0 and population standard deviation 1. Constant columns become 0."""
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in columns
    ]
    scaled = {
        name: (F.col(name) - mean) / stddev if has_variance and stddev else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(columns, df.agg(*stats).first())
    }
    return df.withColumns(scaled)


def with_cluster(
    df: DataFrame, columns: Sequence[str], num_clusters: int, output_col: str, seed: int
) -> DataFrame:
    """Add ``output_col`` with a zero-based k-means cluster ID, using at most ``num_clusters`` clusters.

    Scans ``df`` multiple times.
    """
    if num_clusters < 2 or df.isEmpty():
        return df.withColumn(output_col, F.lit(0))
    points = VectorAssembler(inputCols=list(columns), outputCol="_point").transform(df)
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(
        featuresCol="_point",
        predictionCol=output_col,
        k=num_clusters,
        seed=seed,
        solver="row",
    ).fit(points)
    return model.transform(points).drop("_point")
