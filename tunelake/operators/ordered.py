"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. These operators instead split the whole table,
or a hot key's rows, into range partitions of similar size. Each partition is scanned independently,
seeded with a carry-over row that holds the aggregate of all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunelake.operators.skew import build_hot_key_predicate
from tunelake.session import get_shuffle_partitions
from tunelake.sources.files import checkpoint

Aggregate = Callable[[str], Column]


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    summed = _aggregate_preceding(
        df.withColumn(output_col, value), keys, order_by, F.sum, output_col
    )
    return summed.withColumn(output_col, F.coalesce(output_col, F.lit(0)))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the maximum ``value`` over the group's preceding rows, or null if there is none."""
    return _aggregate_preceding(
        df.withColumn(output_col, value), keys, order_by, F.max, output_col
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add struct ``output_col`` with the previous row's ``order_by`` and ``columns`` values, like ``lag``."""
    return with_preceding_max(
        df, keys, order_by, F.struct(*order_by, *columns), output_col
    )


def with_as_of_time(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: timedelta,
    output_col: str,
    row_ids: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the latest ``time_col`` in ``reference_df`` at or before each row's, matched on ``keys``.

    The result is null if the match is more than ``tolerance`` earlier. Both inputs are unioned and
    scanned in order, which avoids a pairwise join. ``row_ids`` must exist in both inputs and allows
    rows with the same timestamp to be split across partitions.
    """
    markers = reference_df.select(
        *keys, time_col, *row_ids, F.col(time_col).alias("_mark")
    )
    merged = df.unionByName(markers, allowMissingColumns=True)
    scanned = with_preceding_max(
        merged,
        keys,
        [time_col, F.asc_nulls_last("_mark"), *row_ids],
        F.col("_mark"),
        output_col,
    )
    as_of_time = F.when(
        F.col(time_col) - F.col(output_col) <= tolerance, F.col(output_col)
    )
    return (
        scanned.filter(F.isnull("_mark"))
        .withColumn(output_col, as_of_time)
        .drop("_mark")
    )


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Aggregate,
    column: str,
) -> DataFrame:
    if not keys:
        return _aggregate_by_range(df, keys, order_by, agg_func, column)
    running_agg = agg_func(column).over(_preceding_window(keys, order_by))
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return df.withColumn(column, running_agg)
    hot_df = _aggregate_by_range(df.filter(is_hot), keys, order_by, agg_func, column)
    return df.filter(~is_hot).withColumn(column, running_agg).unionByName(hot_df)


def _aggregate_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Aggregate,
    column: str,
) -> DataFrame:
    # Range boundaries are sampled; checkpoint to keep them stable across both uses below and task retries.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(*keys, "_range").agg(agg_func(column).alias(column))
    carry_over = totals.withColumns(
        {
            column: agg_func(column).over(_preceding_window(keys, ["_range"])),
            "_carried": F.lit(True),
        }
    )
    range_window = _preceding_window(
        [*keys, "_range"], [F.asc_nulls_last("_carried"), *order_by]
    )
    return (
        partitioned.unionByName(carry_over, allowMissingColumns=True)
        # One task per range; hash partitioning would give some tasks several ranges and others none.
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
        .withColumn(column, agg_func(column).over(range_window))
        .filter(F.isnull("_carried"))
        .drop("_range", "_carried")
    )
