"""Top-N selection, ranking and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.ordered import with_preceding_sum
from tunelake.operators.skew import lookup_join


def top_n(
    df: DataFrame, count: int, order_by: Sequence[Column | str], rank_col: str = "place"
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, numbered from 1. Each task emits only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    count: int,
    order_by: Sequence[Column | str],
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle (for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives all rows of a hot key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= count)


def with_rank(df: DataFrame, score_col: str, rank_col: str = "place") -> DataFrame:
    """Rank all rows by a non-null ``score_col``, descending, with ties sharing a rank. Scans ``df`` twice."""
    preceding_counts = with_preceding_sum(
        df.groupBy(score_col).count(), [], [F.desc(score_col)], F.col("count"), rank_col
    )
    ranks = preceding_counts.select(score_col, (F.col(rank_col) + 1).alias(rank_col))
    return lookup_join(df, ranks, [score_col]).select(*df.columns, rank_col)


def sample_deterministically(
    df: DataFrame, key: str, count: int, seed: int, rank_col: str = "place"
) -> DataFrame:
    """Sample ``count`` rows uniformly by hashing their unique ``key``, regardless of input order.

    Any prefix of the result, ordered by ``rank_col``, is also a uniform sample.
    """
    return top_n(df, count, [F.xxhash64(key, F.lit(seed)), key], rank_col)


def hash_to_unit_interval(*columns: str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)


def sample_distinct_rows(df: DataFrame, count: int) -> DataFrame:
    """Sample at most ``count`` distinct rows by hashing their values. Scans ``df`` twice.

    Rows are filtered before any shuffle, so the cost does not grow with the number of tasks.
    """
    row_hash = hash_to_unit_interval(*df.columns)
    fraction = 2 * count / max(df.count(), 1)
    return (
        df.filter(row_hash < fraction)
        .distinct()
        .orderBy(row_hash, *df.columns)
        .limit(count)
    )
