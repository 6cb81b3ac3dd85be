"""Connected components of nodes linked by shared group membership.

Each group is expanded into a star rather than a clique. The graph is then contracted until no edges remain:
each task merges its local edges, and only nodes assigned conflicting roots produce edges for the next iteration.
Leaders are chosen at random, so even long chains converge in a logarithmic number of shrinking iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each iteration is materialized
to shared storage.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.operators.skew import lookup_join
from tunelake.sources.files import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds task memory: one million edges at a time with the default Arrow batch size.
_BATCHES_PER_MERGE = 100
# Contraction is more effective with more edges per task, so the task count decreases as the graph shrinks.
_MIN_EDGES_PER_TASK = 100_000


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its ``component`` (the smallest connected node) and the component ``size``.

    ``memberships`` has columns ``node`` and ``group``. A row with a null group adds its node without any edges.
    """
    memberships = materialize(memberships.select("node", "group").distinct())
    nodes = memberships.select("node").distinct().withColumn("leader", F.col("node"))
    labeled = materialize(
        _resolve_leaders(nodes, label_components(_build_star_edges(memberships)))
    )
    components = labeled.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    joined = lookup_join(labeled, components.filter(F.col("size") > 1), ["leader"])
    return joined.select(
        "node", F.coalesce("component", "node").alias("component"), "size"
    ).fillna(1, "size")


def _build_star_edges(memberships: DataFrame) -> DataFrame:
    """Build an edge from each group member to the smallest node in its group."""
    members = memberships.dropna(subset="group")
    groups = members.groupBy("group").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    hubs = groups.filter(F.col("size") > 1).drop("size")
    return _edges(lookup_join(members, hubs, ["group"], "inner"), "node", "hub")


def _edges(df: DataFrame, one: str, other: str) -> DataFrame:
    return df.filter(F.col(one) != F.col(other)).select(
        F.col(one).alias("one"), F.col(other).alias("other")
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``leader`` that uniquely identifies its connected component.

    ``edges`` has columns ``one`` and ``other`` and is evaluated only once.
    """
    edges, mappings = materialize(edges), []
    while (num_edges := edges.count()) or not mappings:
        merged = materialize(
            _contract_edges(
                edges, seed=len(mappings), tasks=1 + num_edges // _MIN_EDGES_PER_TASK
            )
        )
        mappings.append(merged.filter("is_first").select("node", "leader"))
        edges = _edges(merged, "root", "leader")

    # Compose the mappings in reverse, starting from the smallest, so each is joined only once.
    leaders = mappings.pop()
    while mappings:
        leaders = _resolve_leaders(mappings.pop(), leaders)
    return leaders


def _contract_edges(edges: DataFrame, seed: int, tasks: int) -> DataFrame:
    """Return one row per ``node`` and local merge, with its ``root`` in that merge and its ``leader``.

    The leader is the node's root with the lowest hash. Edges are partitioned by both endpoints, so
    high-degree nodes do not cause skew.
    """
    node_type = edges.schema["one"].dataType.simpleString()
    hash_cols = {
        f"{side}_lot": F.xxhash64(side, F.lit(seed)) for side in ("one", "other")
    }
    # Sort so that a retried task splits its edges into the same merge chunks.
    hashed_edges = (
        edges.distinct()
        .coalesce(tasks)
        .sortWithinPartitions("other", "one")
        .withColumns(hash_cols)
    )
    roots = hashed_edges.mapInArrow(
        _merge_edges, f"node {node_type}, root {node_type}, lot bigint"
    )
    node_window = Window.partitionBy("node").orderBy("lot", "root")
    return roots.select(
        "node",
        "root",
        F.first("root").over(node_window).alias("leader"),
        (F.row_number().over(node_window) == 1).alias("is_first"),
    )


def _resolve_leaders(df: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each row's ``leader`` with that node's own leader in ``leaders``, if it has one."""
    next_leaders = leaders.select(
        F.col("node").alias("leader"), F.col("leader").alias("next")
    )
    return lookup_join(df, next_leaders, ["leader"]).select(
        "node", F.coalesce("next", "leader").alias("leader")
    )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the connected node with the lowest hash (``lot``) within each chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_tables(
            pa.table({"node": edges[side], "lot": edges[f"{side}_lot"]})
            for side in ("one", "other")
        )
        nodes = (
            endpoints.group_by(["lot", "node"])
            .aggregate([])
            .sort_by([("lot", "ascending"), ("node", "ascending")])
        )
        src, dst = (
            pc.index_in(edges[side], nodes["node"]).to_numpy()
            for side in ("one", "other")
        )
        roots = nodes.take(find_component_roots(src, dst, len(nodes)))
        yield from pa.table(
            {"node": nodes["node"], "root": roots["node"], "lot": roots["lot"]}
        ).to_batches()


def find_component_roots(one: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest connected node for each node from 0 to ``size`` - 1."""
    roots = np.arange(size, dtype=one.dtype)
    while (unmerged := one != other).any():
        one, other = one[unmerged], other[unmerged]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        one, other = roots[one], roots[other]
    return roots
