"""Centrality measures for co-occurrence graphs, where two nodes are linked by every group they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.skew import build_hot_key_predicate, lookup_join, salted_join
from tunelake.session import get_shuffle_partitions
from tunelake.sources.files import materialize

# Iterations between checkpoints to shared storage, which bound plan size and recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 4
_MAX_SMALL_GROUP_SIZE = 32


def deduplicate_groups(member_lists: DataFrame) -> DataFrame:
    """Deduplicate ``members`` arrays and materialize them as rows of ``node``, ``group``, ``size`` and ``weight``.

    Identical member sets are merged into one group, weighted by the number of occurrences. Sets with fewer
    than two members produce no edges and are dropped.
    """
    member_sets = member_lists.select(
        F.sort_array(F.array_distinct("members")).alias("members")
    )
    groups = (
        member_sets.filter(F.size("members") > 1)
        .groupBy("members")
        .agg(F.count("*").alias("weight"))
    )
    # Assign IDs in the same tasks that write the rows, so that a task retry cannot mix two different ID assignments.
    groups_with_ids = groups.withColumns(
        {"group": F.monotonically_increasing_id(), "size": F.size("members")}
    )
    return materialize(
        groups_with_ids.select(
            F.explode("members").alias("node"), "group", "size", "weight"
        )
    )


def count_neighbours(groups: DataFrame) -> DataFrame:
    """Return the exact number of distinct ``neighbours`` of each ``node`` in the output of ``deduplicate_groups``.

    Nodes in exactly the same large groups form an equivalence class, and neighbours through large groups are
    counted per class. Only small groups are exploded into node pairs, to find neighbours that share no large group.
    """
    is_large = F.col("size") > _MAX_SMALL_GROUP_SIZE
    # Identify a node's class by two order-independent hashes of its large groups, which avoids collecting them.
    signature = F.struct(
        *[
            F.bit_xor(F.xxhash64("group", F.lit(salt))).alias(f"half_{salt}")
            for salt in (0, 1)
        ]
    )
    node_classes = materialize(
        groups.filter(is_large).groupBy("node").agg(signature.alias("class"))
    )
    memberships = lookup_join(groups, node_classes, ["node"])
    adjacent_classes = materialize(_find_adjacent_classes(memberships.filter(is_large)))

    small_groups = (
        memberships.filter(~is_large)
        .groupBy("group")
        .agg(F.collect_list(F.struct("node", "class")).alias("roster"))
    )
    pairs = small_groups.select(
        F.inline("roster"), F.inline("roster").alias("other", "other_class")
    )
    edges = pairs.filter(F.col("node") != F.col("other")).distinct()
    both_in_large_groups = F.isnotnull("class") & F.isnotnull("other_class")
    uncounted_edges = lookup_join(
        edges.filter(both_in_large_groups),
        adjacent_classes,
        ["class", "other_class"],
        "left_anti",
    )
    small_group_counts = (
        edges.filter(~both_in_large_groups)
        .unionByName(uncounted_edges)
        .select("node", F.lit(1).alias("found"))
    )

    class_degrees = adjacent_classes.groupBy("class").agg(
        (F.sum("nodes") - 1).alias("found")
    )
    large_group_counts = lookup_join(
        node_classes, class_degrees, ["class"], "inner"
    ).select("node", "found")
    return (
        large_group_counts.unionByName(small_group_counts)
        .groupBy("node")
        .agg(F.sum("found").alias("neighbours"))
    )


def page_rank(groups: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the weighted PageRank ``score`` of each ``node`` in the output of ``deduplicate_groups``.

    Scores sum to 1. The edge weight between two nodes is the total weight of the groups they share. Each
    member receives its group's total contribution minus its own, so an iteration is linear in the number of
    memberships. Each group came from a single array value and therefore fits in one task; hot nodes are salted.
    """
    strengths = groups.groupBy("node").agg(
        F.sum(F.col("weight") * (F.col("size") - 1)).alias("strength")
    )
    nodes = materialize(strengths.withColumn("id", F.monotonically_increasing_id()))
    # Each iteration shuffles only three numeric columns per membership.
    share = (F.col("weight") / F.col("strength")).alias("share")
    memberships = materialize(
        lookup_join(groups, nodes, ["node"], "inner").select("id", "group", share)
    )
    is_hot = build_hot_key_predicate(memberships, ["id"])

    uniform_score = 1 / max(nodes.count(), 1)
    contribution = (F.col("score") * F.col("share")).alias("paid")
    incoming_contribution = F.sum("paid").over(Window.partitionBy("group")) - F.col(
        "paid"
    )
    updated_score = ((1 - damping) * uniform_score + damping * F.sum("received")).alias(
        "score"
    )
    scores = nodes.select("id", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = salted_join(
            memberships, scores, ["id"], "inner", is_hot
        ).select("id", "group", contribution)
        scores = (
            contributions.withColumn("received", incoming_contribution)
            .groupBy("id")
            .agg(updated_score)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "score")


def _find_adjacent_classes(memberships: DataFrame) -> DataFrame:
    """Pair each ``class`` with every ``other_class`` it shares a group with, including itself.

    ``nodes`` is the size of ``other_class``. Groups with many classes are split into slices, so that pair
    generation is spread across tasks.
    """
    class_sizes = memberships.groupBy("group", "class").agg(F.count("*").alias("nodes"))
    group_classes = class_sizes.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("class", "nodes"))).alias("roster")
    )
    slices = group_classes.withColumn(
        "first",
        F.explode(F.sequence(F.lit(1), F.size("roster"), F.lit(_MAX_SMALL_GROUP_SIZE))),
    )
    repartitioned = slices.repartition(
        get_shuffle_partitions(memberships.sparkSession), "group", "first"
    )
    source_class = F.explode(
        F.slice("roster.class", "first", _MAX_SMALL_GROUP_SIZE)
    ).alias("class")
    return repartitioned.select(
        source_class, F.inline("roster").alias("other_class", "nodes")
    ).distinct()
