"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions.text import quoted

# Sort expressions compared from left to right; the row that sorts first is kept.
SortKey = list[Column]


def prefer_lowest(column: str) -> SortKey:
    """Return an ascending sort key with nulls last."""
    return [F.isnull(column), F.col(column)]


def prefer_highest(column: Column | str, nulls_first: bool = False) -> SortKey:
    """Return a descending sort key for an integer column."""
    # Bitwise NOT reverses the order and, unlike negation, cannot overflow.
    inverted = F.bitwise_not(column)
    return [inverted] if nulls_first else [F.isnull(column), inverted]


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[SortKey] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key, treating null as a regular key value.

    Rows are ranked by ``prefer`` (see ``prefer_lowest`` and ``prefer_highest``). Ties are broken by
    the non-key columns from left to right, ascending with nulls last, so the result does not depend
    on input order. ``keep`` lists the non-key columns to return; columns to the right of the last
    one cannot affect the result and are pruned.

    Uses an aggregation rather than a window, so duplicates are combined before the shuffle and the
    optimizer knows that the keys are unique.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if keep is None:
        output_cols = df.columns
    else:
        output_cols = [*keys, *keep]
        value_cols = value_cols[: max(map(value_cols.index, keep)) + 1]

    candidate = F.struct(*chain(*prefer), _nulls_last_struct(value_cols).alias("row"))
    deduped = df.groupBy(*keys).agg(F.min(candidate).alias("_best"))
    return deduped.selectExpr(
        *[
            quoted(name) if name in keys else f"_best.row.{quoted(name)}"
            for name in output_cols
        ]
    )


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of ``columns``, for grouping wide rows without shuffling their values."""
    return [
        F.xxhash64(F.lit(seed), _nulls_last_struct(columns)).alias(
            f"_fingerprint_{seed}"
        )
        for seed in (0, 1)
    ]


def _nulls_last_struct(columns: Sequence[str]) -> Column:
    """Build a struct of ``columns``, each preceded by a null flag.

    Without the flags, Spark sorts null fields first and skips them when hashing.
    """
    return F.expr(
        "struct({})".format(
            ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
        )
    )
