"""Near-duplicate document detection using SimHash fingerprints and BK-tree search.

A single tree over all fingerprints would be too large for one task and would prune poorly. Instead, distinct
fingerprints are bucketed with block tables, which guarantee that close fingerprints share a bucket, and one tree is
built per bucket shard. Each tree is probed with its own shard and joined to probes from other shards, by broadcast
when it is small enough. Tasks emit only a spanning forest of the edges they find, so a large cluster of
near-duplicates never expands into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import bk_trees
from tunelake.llm.arrays import lengths_to_offsets, slice_by_size
from tunelake.llm.block_tables import (
    refine_buckets,
    assign_buckets,
    compute_table_masks,
)
from tunelake.llm.fingerprints import simhash
from tunelake.llm.rows import ROW_KEY, row_key
from tunelake.llm.shards import (
    MAX_SHARDS_PER_BUCKET,
    cluster_members,
    shard_buckets,
    has_multiple_members,
    build_spanning_forest,
)
from tunelake.operators.ranking import top_n_per_group
from tunelake.operators.skew import lookup_join
from tunelake.sources.files import materialize, materialized

# Bounds search memory, even in the worst case where every probe visits every node of its tree.
_VISITS_PER_BATCH = 1 << 21


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    shard_size: int = 1024,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are computed from shingles of ``shingle_words`` words and are connected when their Hamming distance
    is at most ``radius``. ``shard_size`` limits the size of each tree and does not affect the result.

    Every shingle contributes to the fingerprint regardless of text length, and tied bits resolve to 0. Null and blank
    texts have fingerprint 0 and are matched like any other. Rows with the same id and text are deduplicated. A row
    with a null id joins its group but never supplies the ``component_id``, which is null if all ids in the group are
    null. Empty input returns no rows. Other columns are neither read nor returned, regardless of their names.
    """
    members = _with_component_leaders(documents, shingle_words, radius, shard_size)
    groups = members.groupBy("leader").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("size")
    )
    labeled = lookup_join(
        members, materialize(groups.filter(F.col("size") > 1)), ["leader"]
    )
    return labeled.select(
        "doc_id", "fingerprint", F.coalesce("least_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    shard_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by hashing the row values.
    """
    members = _with_component_leaders(documents, shingle_words, radius, shard_size)
    retained_keys = (
        members.groupBy("leader")
        .agg(F.min(F.struct(*ROW_KEY)).alias("first"))
        .select("first.*")
    )
    keyed = documents.select(*row_key(), F.struct("*").alias("row"))
    deduplicated = top_n_per_group(
        keyed, ROW_KEY, 1, [F.xxhash64(F.col("row").dropFields("text").cast("string"))]
    )
    return deduplicated.join(retained_keys, ROW_KEY).select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return each ``fingerprint`` that has a neighbor within ``radius`` bits, with its component's ``leader``."""
    nodes = materialize(
        fingerprints.select(F.col("fingerprint").alias("node")).distinct()
    )
    buckets = assign_buckets(F.col("node"), compute_table_masks(radius, nodes.count()))
    bucketed = nodes.select(buckets, F.struct("node").alias("member"))
    refined = refine_buckets(
        bucketed, F.col("member.node"), radius, MAX_SHARDS_PER_BUCKET * shard_size
    )
    shards = shard_buckets(refined, shard_size)
    trees = shards.filter(has_multiple_members()).withColumn(
        "slots", F.arrow_udf(_build_trees, "array<int>")("members.node")
    )

    def find_edges(shard_pairs: DataFrame) -> DataFrame:
        searches = shard_pairs.selectExpr(
            "members.node AS members", "slots", "probes.node AS probes"
        )
        return searches.mapInArrow(
            partial(_search_trees, radius=radius), "one bigint, other bigint"
        )

    return cluster_members(
        materialize(trees), find_edges, shard_size
    ).withColumnRenamed("node", "fingerprint")


@materialized
def _with_component_leaders(
    documents: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    fingerprints = materialize(simhash(documents, shingle_words))
    with_leaders = lookup_join(
        fingerprints,
        cluster_fingerprints(fingerprints, radius, shard_size),
        ["fingerprint"],
    )
    return with_leaders.withColumn("leader", F.coalesce("leader", "fingerprint"))


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy().view(
        np.uint64
    ), lists.value_lengths().to_numpy().astype(np.int64)


def _build_trees(members: pa.Array) -> pa.Array:
    fingerprints, tree_sizes = _flatten_lists(members)
    slots = bk_trees.build_bk_trees(fingerprints, tree_sizes)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(tree_sizes).astype(np.int32), slots.astype(np.int32)
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            _flatten_lists(batch["members"])[1] * _flatten_lists(batch["probes"])[1],
            _VISITS_PER_BATCH,
        ):
            searches = batch[row_slice]
            (nodes, tree_sizes), (probes, probe_counts) = _flatten_lists(
                searches["members"]
            ), _flatten_lists(searches["probes"])
            forest = bk_trees.BKForest(
                nodes, searches["slots"].flatten().to_numpy(), tree_sizes
            )
            roots = np.repeat(lengths_to_offsets(tree_sizes)[:-1], probe_counts)
            probe_indices, match_indices = map(
                np.concatenate, zip(*forest.search(probes, roots, radius))
            )
            yield build_spanning_forest(
                np.concatenate([nodes, probes]).view(np.int64),
                match_indices,
                len(nodes) + probe_indices,
            )
