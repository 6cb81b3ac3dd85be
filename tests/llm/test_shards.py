"""Tests for sharding skewed buckets: no lost pairs, bounded row size, and no all-pairs comparison in large clusters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, session_conf
from tunelake.llm.shards import cluster_members, shard_buckets, join_shard_pairs
from tunelake.sources.files import materialize


def make_single_bucket_shards(spark, bucket_size, shard_size):
    members_df = spark.range(bucket_size).selectExpr(
        "0 AS bucket", "struct(id AS node) AS member"
    )
    return materialize(shard_buckets(members_df, shard_size))


def explode_pairs(shard_pairs_df):
    return shard_pairs_df.select(
        F.explode("members.node").alias("one"), F.explode("probes.node").alias("other")
    )


@pytest.mark.parametrize(("threshold", "is_broadcast"), [("10m", True), ("-1", False)])
def test_broadcast_and_shuffle_joins_emit_each_pair_once(
    spark, threshold, is_broadcast
):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        shards_df = make_single_bucket_shards(spark, 100, shard_size=10)
        shard_pairs_df = join_shard_pairs(shards_df, shards_df)
        assert (
            "SortMergeJoin" not in get_physical_plan(shard_pairs_df)
        ) == is_broadcast
        assert_same_rows(
            explode_pairs(shard_pairs_df),
            [(left, right) for left in range(100) for right in range(100)],
        )
    assert shards_df.filter(F.size("members") > 25).isEmpty()


def test_only_outliers_are_compared_with_entire_large_cluster(spark):
    bucket_size, comparison_counts = 4000, []

    def find_edges(shard_pairs_df):
        """Link all nodes >= 10 into one cluster, node 1 to a single member of that cluster, and node 2 to node 3."""
        comparison_counts.append(explode_pairs(shard_pairs_df).count())
        pair_key = F.sort_array(F.array("one", "other")).cast("string")
        return explode_pairs(shard_pairs_df).filter(
            (F.least("one", "other") >= 10) | pair_key.isin("[1, 3989]", "[2, 3]")
        )

    leaders_df = cluster_members(
        make_single_bucket_shards(spark, bucket_size, shard_size=20),
        find_edges,
        shard_size=20,
    )
    components_df = (
        leaders_df.groupBy("leader").agg(F.min("node"), F.count("*")).drop("leader")
    )
    assert_same_rows(components_df, [(1, bucket_size - 9), (2, 2)])
    assert sum(comparison_counts) < 70 * bucket_size
