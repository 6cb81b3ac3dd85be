"""Projections that need more than a plain ``select``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the requested order."""
    existing_cols = set(df.columns)
    return df.select(*[name for name in columns if name in existing_cols])


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive ``columns`` in a generator so they are evaluated once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it. The
    optimizer cannot do this with the output of a generator, even one that emits a single row.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def convert_columns(
    df: DataFrame, columns: Sequence[str], *transforms: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transforms`` in order to each of ``columns``, which must have the same type.

    The columns are transformed as a single array. Repeating a long conversion for dozens of columns
    makes Spark generate a method too large for the JVM to JIT-compile, so it would run interpreted.
    """
    converted = reduce(F.transform, transforms, F.array(*columns))
    unpacked = {
        name: F.expr(f"_converted[{index}]") for index, name in enumerate(columns)
    }
    return (
        df.withColumn("_converted", converted).withColumns(unpacked).drop("_converted")
    )
