"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.sizing import is_broadcastable
from tunelake.session import get_shuffle_partitions
from tunelake.settings import get_setting

# A key is hot if it has at least this many rows (setting ``skew.min_rows``) and fills a quarter of an average partition.
MIN_HOT_KEY_ROWS = 10_000
_HOT_KEYS_PER_TASK = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or None if there are none.

    Key hashes are counted on a sample, and at most four keys per shuffle partition can be hot. The
    result only selects a plan: a misclassified key affects performance, not correctness.
    """
    if is_broadcastable(df):
        return None
    min_rows = int(get_setting(df.sparkSession, "skew.min_rows", str(MIN_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    max_hot_keys = _HOT_KEYS_PER_TASK * get_shuffle_partitions(df.sparkSession)

    key_hash = F.xxhash64(*keys)
    # The rollup adds a grand total row with a null key, which gives the sample size.
    counts = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).rollup("key").count()
    )
    frequent_keys = counts.filter(F.col("count") >= min_rows * fraction)
    top_counts = dict(
        frequent_keys.orderBy(F.desc("count"), "key").limit(max_hot_keys + 1).collect()
    )
    sample_size = top_counts.pop(None, 0)
    hot_hashes = [
        key for key, count in top_counts.items() if count * max_hot_keys >= sample_size
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column | None,
) -> DataFrame:
    """Join on ``keys``, salting the rows that match ``is_hot`` to spread them across all tasks.

    Only the lookup rows of hot keys are replicated. The salt is derived from the input partition ID,
    which spreads even identical rows and is stable across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies of hot lookup rows.")
    if is_hot is None:
        return df.join(lookup, list(keys), how)
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup`` that has few rows per key.

    The lookup is broadcast if it is within the broadcast threshold; otherwise hot keys are salted.
    ``keys_like`` is a cheaper DataFrame with a similar key distribution, scanned instead of ``df``
    to detect hot keys.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(
        df,
        lookup,
        keys,
        how,
        build_hot_key_predicate(df if keys_like is None else keys_like, keys),
    )
