"""Skew-tolerant pairwise comparison of the members of each bucket.

Each bucket is split into shards of bounded size, one row per shard, and each pair of shards is joined into its own
row. Any two members can therefore be compared without a task having to hold an entire bucket.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.components import label_components, find_component_roots
from tunelake.operators.sizing import is_broadcastable
from tunelake.operators.skew import lookup_join
from tunelake.session import get_shuffle_partitions
from tunelake.sources.files import materialize, materialized

# Above this many shards, it is worth trying to split a bucket before comparing its members.
MAX_SHARDS_PER_BUCKET = 2


def shard_buckets(
    df: DataFrame, shard_size: int, weight: Column | None = None
) -> DataFrame:
    """Group (``bucket``, ``member``) rows into ``bucket``, ``shard``, ``shards`` and a sorted ``members`` array.

    Members are hash-partitioned so that each shard has about ``shard_size`` members, or that much total ``weight``.
    Reads ``df`` twice.
    """
    bucket_size = F.count("*") if weight is None else F.sum(weight)
    large_buckets_df = (
        df.groupBy("bucket")
        .agg(F.ceil(bucket_size / shard_size).alias("shards"))
        .filter(F.col("shards") > 1)
    )
    with_shard_count_df = lookup_join(
        df, materialize(large_buckets_df), ["bucket"]
    ).fillna(1, "shards")
    grouped_by_shard = with_shard_count_df.groupBy(
        "bucket", F.pmod(F.xxhash64("member"), "shards").alias("shard"), "shards"
    )
    return grouped_by_shard.agg(F.sort_array(F.collect_set("member")).alias("members"))


def has_multiple_members() -> Column:
    """Return a predicate that is false for a shard holding the only member of its bucket."""
    return (F.size("members") > 1) | (F.col("shards") > 1)


def join_shard_pairs(shards: DataFrame, probe_shards: DataFrame) -> DataFrame:
    """Join the materialized ``shards`` to all ``probe_shards`` in the same bucket, adding their members as ``probes``.

    Uses a broadcast join if ``shards`` passes the session's size check, and a shuffle join otherwise.
    """

    def replicate_per_shard(
        df: DataFrame, other_df: DataFrame, shard_col: str
    ) -> DataFrame:
        max_shard_df = other_df.groupBy("bucket").agg(F.max("shard").alias("last"))
        return df.join(materialize(max_shard_df), "bucket").withColumn(
            shard_col, F.explode(F.sequence(F.lit(0), "last"))
        )

    join_keys = ["bucket", "shard", "guest"]
    probes_df = replicate_per_shard(
        probe_shards.selectExpr("bucket", "shard AS guest", "members AS probes"),
        shards,
        "shard",
    )
    probes_df = probes_df.repartition(
        get_shuffle_partitions(shards.sparkSession), *join_keys
    )
    if is_broadcastable(shards):
        joined_df = probes_df.join(F.broadcast(shards), ["bucket", "shard"])
    else:
        joined_df = probes_df.join(
            replicate_per_shard(shards, probe_shards, "guest"), join_keys
        )
    return joined_df.select(*shards.columns, "probes")


@materialized
def cluster_members(
    shards: DataFrame,
    link: Callable[[DataFrame], DataFrame],
    shard_size: int,
    weight: Column | None = None,
) -> DataFrame:
    """Return the component ``leader`` of each linked ``node``, matching an all-pairs comparison within each bucket.

    ``shards`` must be materialized, and its members must be structs with a ``node`` field. ``link`` maps shards with
    ``probes`` to (``one``, ``other``) edges. The first pass compares each shard only with itself and its bucket's
    first shard, which already connects most of a large group of near-duplicates. Comparisons within a component are
    redundant, so the second pass compares only members outside a bucket's largest component against all its shards.
    """
    self_pairs_df = shards.withColumn("probes", F.col("members"))
    multi_shard_df = materialize(shards.filter(F.col("shards") > 1).hint("rebalance"))
    if multi_shard_df.isEmpty():
        return label_components(link(self_pairs_df))
    components_df = materialize(
        label_components(
            link(self_pairs_df.unionByName(_join_with_first_shard(multi_shard_df)))
        )
    )

    unlinked_df = materialize(
        _find_unlinked_members(
            multi_shard_df.filter(F.col("shards") > 2), components_df
        )
    )
    if unlinked_df.isEmpty():
        return components_df
    extra_edges_df = link(
        join_shard_pairs(
            multi_shard_df, materialize(shard_buckets(unlinked_df, shard_size, weight))
        )
    )
    return label_components(extra_edges_df.union(components_df))


def build_spanning_forest(
    node_ids: np.ndarray, src_indices: np.ndarray, dst_indices: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges, given as indices into ``node_ids``, to at most one per node while preserving connectivity."""
    nodes, inverse = np.unique(node_ids, return_inverse=True)
    roots = nodes[
        find_component_roots(inverse[src_indices], inverse[dst_indices], len(nodes))
    ]
    return pa.record_batch(
        {"one": nodes[nodes != roots], "other": roots[nodes != roots]}
    )


def _join_with_first_shard(shards: DataFrame) -> DataFrame:
    """Join each bucket's first shard to its others, like ``join_shard_pairs`` but reusing the known shard count."""
    join_keys = ["bucket", "guest"]
    first_shards_df = shards.filter(F.col("shard") == 0)
    probes_df = shards.filter(F.col("shard") > 0).selectExpr(
        "bucket", "shard AS guest", "members AS probes"
    )
    probes_df = probes_df.repartition(
        get_shuffle_partitions(shards.sparkSession), *join_keys
    )
    if is_broadcastable(first_shards_df):
        joined_df = probes_df.join(F.broadcast(first_shards_df), "bucket")
    else:
        joined_df = probes_df.join(
            first_shards_df.withColumn(
                "guest", F.explode(F.sequence(F.lit(1), F.col("shards") - 1))
            ),
            join_keys,
        )
    return joined_df.select(*shards.columns, "probes")


def _find_unlinked_members(shards: DataFrame, components_df: DataFrame) -> DataFrame:
    members_df = shards.select(
        "bucket", F.explode("members").alias("member")
    ).withColumn("node", F.col("member.node"))
    labelled_df = members_df.join(components_df, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    component_sizes_df = labelled_df.groupBy("bucket", "leader").count()
    largest_component_df = component_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("count", "leader"))["leader"].alias("leader")
    )
    unlinked_df = lookup_join(
        materialize(labelled_df),
        materialize(largest_component_df),
        ["bucket", "leader"],
        "left_anti",
    )
    return unlinked_df.select("bucket", "member")
