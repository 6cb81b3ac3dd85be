"""Permuted block tables, which bucket fingerprints so that any two within a Hamming radius share a bucket.

The bits are split into more blocks than the radius, so near-duplicates match on whole blocks (Manku, Jain and Das
Sarma, "Detecting near-duplicates for web crawling", 2007). The same holds within a bucket, so oversized buckets are
split recursively with their own tables. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.operators.skew import lookup_join
from tunelake.operators.unions import union_all
from tunelake.sources.files import materialize

FINGERPRINT_BITS = 64

# Table keys are sized so that a fingerprint is expected to collide with at most this many unrelated ones.
_CHANCE_BUCKET_SIZE = 64


def compute_table_masks(radius: int, count: int) -> list[int]:
    """Return each block table's key bitmask, as a signed long, for a search over ``count`` fingerprints.

    The bits are split into blocks, and ``radius`` differing bits affect at most ``radius`` of them. There is one
    table per combination of the remaining number of blocks, so near-duplicates share a key in at least one table.
    A larger ``count`` produces more tables with longer keys but does not change the search results.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"The radius must be between 0 and {FINGERPRINT_BITS - 1}.")
    key_blocks = 1
    while (
        key_blocks < 4
        and count >> (FINGERPRINT_BITS * key_blocks // (radius + key_blocks))
        > _CHANCE_BUCKET_SIZE
    ):
        key_blocks += 1
    boundaries = [
        FINGERPRINT_BITS * block // (radius + key_blocks)
        for block in range(radius + key_blocks + 1)
    ]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    return [
        (sum(selected) + (1 << 63)) % (1 << 64) - (1 << 63)
        for selected in combinations(block_masks, key_blocks)
    ]


def assign_buckets(fingerprint: Column, masks: list[int]) -> Column:
    """Explode to one ``bucket`` per table. Masking the key blocks is equivalent to permuting them to the front."""
    buckets = [
        _bucket_struct(
            F.lit(table),
            fingerprint.bitwiseAND(F.lit(mask).cast("bigint")),
            F.array().cast("array<bigint>"),
        )
        for table, mask in enumerate(masks)
    ]
    return F.explode(F.array(*buckets)).alias("bucket")


def refine_buckets(
    bucketed_df: DataFrame, fingerprint: Column, radius: int, max_members: int
) -> DataFrame:
    """Repeatedly split buckets with more than ``max_members`` rows, given ``bucket`` and ``member`` columns.

    The bits that vary within a bucket are distributed over ``radius`` + 1 blocks. Each block extends the key in one
    table, so near-duplicates still share a bucket. A bucket is split only if that at least halves its candidate
    pairs, which separates unrelated fingerprints without needlessly replicating clusters of near-duplicates.
    """
    finalized_dfs = []
    while not (
        parents := _find_buckets_to_refine(
            bucketed_df, fingerprint, radius, max_members
        )
    ).isEmpty():
        finalized_dfs.append(lookup_join(bucketed_df, parents, ["bucket"], "left_anti"))
        bucketed_df = materialize(
            _assign_child_buckets(bucketed_df, parents, fingerprint).selectExpr(
                "child AS bucket", "member"
            )
        )
    return union_all([*finalized_dfs, bucketed_df])


def shares_earlier_bucket(bucket: Column, xor_bits: Column, masks: list[int]) -> Column:
    """Return true if two members whose XOR is ``xor_bits`` also share an earlier bucket.

    This is false only in a pair's first shared bucket, so it can be used to deduplicate candidate pairs.
    """
    earlier_masks = F.concat(
        F.slice(F.lit(masks).cast("array<bigint>"), 1, bucket["table"]),
        bucket["earlier_blocks"],
    )
    return F.exists(earlier_masks, lambda mask: xor_bits.bitwiseAND(mask) == 0)


def _bucket_struct(table: Column, key: Column, earlier_blocks: Column) -> Column:
    return F.struct(
        table.alias("table"), key.alias("key"), earlier_blocks.alias("earlier_blocks")
    )


def _find_buckets_to_refine(
    bucketed_df: DataFrame, fingerprint: Column, radius: int, max_members: int
) -> DataFrame:
    """Return each oversized ``bucket`` with its ``blocks``, if splitting at least halves its candidate pairs."""
    varying_bits = F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint))
    bucket_stats_df = bucketed_df.groupBy("bucket").agg(
        F.count("*").alias("size"), varying_bits.alias("varying")
    )
    blocks = _split_bits_round_robin(F.col("varying"), radius + 1).alias("blocks")
    oversized_df = materialize(
        bucket_stats_df.filter(F.col("size") > max_members).select(
            "bucket", "size", blocks
        )
    )
    if oversized_df.isEmpty():
        return oversized_df
    child_sizes_df = (
        _assign_child_buckets(bucketed_df, oversized_df, fingerprint)
        .groupBy(*oversized_df.columns, "child")
        .count()
    )
    pair_counts_df = child_sizes_df.groupBy(*oversized_df.columns).agg(
        F.sum(F.pow("count", 2)).alias("pairs")
    )
    return materialize(
        pair_counts_df.filter(2 * F.col("pairs") <= F.pow("size", 2)).select(
            "bucket", "blocks"
        )
    )


def _assign_child_buckets(
    bucketed_df: DataFrame, parents: DataFrame, fingerprint: Column
) -> DataFrame:
    """Explode the members of the ``parents`` buckets to one row per block and add their ``child`` bucket."""
    exploded_df = lookup_join(bucketed_df, parents, ["bucket"], "inner").select(
        "*", F.posexplode("blocks").alias("place", "block")
    )
    key = F.col("bucket.key").bitwiseOR(fingerprint.bitwiseAND(F.col("block")))
    earlier_blocks = F.concat(
        "bucket.earlier_blocks", F.slice("blocks", 1, F.col("place"))
    )
    return exploded_df.withColumn(
        "child", _bucket_struct(F.col("bucket.table"), key, earlier_blocks)
    )


def _split_bits_round_robin(bits: Column, count: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin over an array of ``count`` masks."""
    single_bit_masks = F.expr(
        f"transform(sequence(0, {FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % count == mask_index)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), build_mask)
