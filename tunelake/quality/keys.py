"""Tests for primary and foreign key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.numbers import total


def count_key_violations(
    df: DataFrame, key: str | None, required: Sequence[str] = ()
) -> DataFrame:
    """Check in a single pass that ``key`` is unique and that ``key`` and the ``required`` columns are not null.

    Returns one row per ``column_name`` and ``test``. ``failures`` is the number of null rows for
    ``not_null`` tests, and the number of duplicated values for ``unique`` tests.
    """
    key_columns = [key] if key else []
    not_null_columns = [*key_columns, *required]
    key_counts = df.groupBy(*key_columns).agg(
        F.count("*").alias("copies"),
        *[
            F.count_if(F.isnull(name)).alias(f"null_{name}")
            for name in not_null_columns
        ],
    )
    tests = [
        *[
            _test_result_struct(
                name, "unique", F.count_if(F.isnotnull(name) & (F.col("copies") > 1))
            )
            for name in key_columns
        ],
        *[
            _test_result_struct(name, "not_null", total(f"null_{name}"))
            for name in not_null_columns
        ],
    ]
    return key_counts.agg(F.array(*tests).alias("tests")).select(F.inline("tests"))


def count_orphans(
    label: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return a one-row summary of the ``child`` rows whose ``key`` is null or missing from ``parent``.

    ``key`` must be unique in ``parent``. The child is aggregated by key first, so hot keys do not skew the join.
    """
    parent_keys = parent.select(key, F.lit(True).alias("known"))
    key_counts = child.groupBy(key).count().join(parent_keys, key, "left")
    is_orphan = F.isnotnull(key) & F.isnull("known")
    return key_counts.agg(
        F.lit(label).alias("child_column"),
        total("count").alias("child_rows"),
        total(F.when(F.isnull(key), F.col("count"))).alias("null_keys"),
        total(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def _test_result_struct(column: str, test: str, failures: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        failures.alias("failures"),
    )
