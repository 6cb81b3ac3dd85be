"""Union helpers that combine several queries so Spark runs them in parallel."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``name`` and ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias("name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
