"""Split oversized MinHash buckets with prefix filtering, without separating similar paragraphs.

Paragraphs that quote the same popular passage often share a band without being similar, and comparing all pairs
would be quadratic. However, two similar sets must share a shingle in their prefixes, the few rarest shingles of each
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Shared prefix shingles connect
paragraphs into candidate clusters, and only paragraphs in the same cluster need to be compared.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.minhash import ShingleSets
from tunelake.llm.rows import add_arrow_columns
from tunelake.operators.components import label_components
from tunelake.operators.skew import lookup_join
from tunelake.sources.files import materialize, materialized


def split_by_rare_shingles(
    bucketed: DataFrame, shingle_words: int, threshold: float, max_members: int
) -> DataFrame:
    """Split every ``bucket`` with more than ``max_members`` rows into one sub-bucket per candidate cluster.

    ``member`` is a struct of ``node`` and ``text``. Members of a bucket whose similarity is at least ``threshold``
    still share a bucket afterwards. Members that cannot be similar to any other are dropped from oversized buckets.
    """
    oversized_buckets = materialize(
        bucketed.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_members)
        .select("bucket")
    )
    if oversized_buckets.isEmpty():
        return bucketed
    rows_to_split = lookup_join(bucketed, oversized_buckets, ["bucket"], "left_semi")
    clusters = _cluster_candidates(
        rows_to_split.select("member.*").dropDuplicates(["node"]),
        shingle_words,
        threshold,
    )
    clustered = lookup_join(
        rows_to_split.withColumn("node", F.col("member.node")),
        clusters,
        ["node"],
        "inner",
    )
    rebucketed = clustered.select(
        F.xxhash64("bucket", "leader").alias("bucket"), "member"
    )
    return lookup_join(
        bucketed, oversized_buckets, ["bucket"], "left_anti"
    ).unionByName(rebucketed)


@materialized
def _cluster_candidates(
    paragraphs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the candidate cluster ``leader`` for each ``node`` that may be similar to another."""
    prefixes = _extract_prefix_shingles(paragraphs, shingle_words, threshold)
    smallest_sets = prefixes.groupBy("shingle").agg(
        F.min(F.struct("size", "node")).alias("smallest")
    )
    similarity_upper_bound = F.col("overlap") / (
        F.col("size") + F.col("smallest.size") - F.col("overlap")
    )
    candidates = lookup_join(prefixes, materialize(smallest_sets), ["shingle"]).filter(
        similarity_upper_bound >= threshold
    )
    edges = candidates.selectExpr("node AS one", "smallest.node AS other")
    return label_components(edges.filter(F.col("one") != F.col("other")))


@materialized
def _extract_prefix_shingles(
    paragraphs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a ``node`` shares with a similar node.

    ``size`` is the node's number of distinct shingles. ``overlap`` is an upper bound on the intersection size when
    this is the rarest shared shingle: it counts this shingle and the node's more frequent ones.
    """

    def hash_shingles(texts: pa.Array) -> dict[str, object]:
        return {"shingles": ShingleSets(texts, shingle_words).as_lists()}

    hashed = add_arrow_columns(paragraphs, hash_shingles, "shingles array<bigint>")
    deduplicated = hashed.select("node", F.array_distinct("shingles").alias("shingles"))
    shingle_sets = materialize(deduplicated.withColumn("size", F.size("shingles")))
    node_shingles = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        node_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    ranked = lookup_join(
        node_shingles, shared_shingles, ["shingle"], "inner"
    ).withColumn("overlap", max_overlap)
    return ranked.filter(F.col("overlap") / F.col("size") >= threshold).drop("count")
