"""SimHash document fingerprints and near-duplicate search in pure Spark SQL.

Each fingerprint bit is a weighted majority vote over the corresponding bit of the text's term hashes
(Charikar, 2002), so similar texts have a small Hamming distance. Permuted block tables find all fingerprints within a
Hamming radius.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.block_tables import (
    FINGERPRINT_BITS,
    shares_earlier_bucket,
    refine_buckets,
    assign_buckets,
    compute_table_masks,
)
from tunelake.llm.rows import ROW_KEY, row_key, repartition_if_small, whole_text
from tunelake.llm.shards import (
    MAX_SHARDS_PER_BUCKET,
    shard_buckets,
    has_multiple_members,
    join_shard_pairs,
)
from tunelake.sources.files import materialize, materialized

MAX_TERM_WEIGHT = 24

_LANE_BITS = 32


def fingerprint_documents(documents: DataFrame, ngram_size: int = 2) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` of the full text for each ``doc_id``.

    Terms are n-grams of ``ngram_size`` words. Each occurrence is weighted by the term's length in bytes, capped at
    ``MAX_TERM_WEIGHT``. Length is a proxy for rarity and, unlike corpus frequencies, keeps the fingerprint
    independent of the corpus.

    Texts are never truncated. Tied bits are 0, so a null or blank text has fingerprint 0. Rows with the same id and
    text are deduplicated, a null id is treated like any other id, and empty input returns no rows. Other columns,
    regardless of name, are neither read nor returned.
    """
    fingerprints = simhash(
        documents,
        ngram_size,
        lambda term: F.least(F.octet_length(term), F.lit(MAX_TERM_WEIGHT)),
    )
    return fingerprints.select("doc_id", "fingerprint")


def simhash(
    documents: DataFrame,
    ngram_size: int,
    weight_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` per ``ROW_KEY``, setting each bit that has a strict weighted majority.

    Text is split on ASCII whitespace and only A-Z is lowercased. A term is ``ngram_size`` words joined by spaces, or
    all words of a shorter text, and is hashed with XXH64 (seed 42). Votes are aggregated map-side, so only one row
    per document is shuffled.
    """
    term = F.concat_ws(" ", *[F.col("term")[str(i)] for i in range(ngram_size)])
    weight = (
        F.when(F.isnull("term"), 0)
        .otherwise(weight_fn(term) if weight_fn else 1)
        .cast("bigint")
    )
    # Include the partition id in the grouping key so that duplicates across partitions cannot overflow the sums.
    keys = ["doc_id", *ROW_KEY, "task"]
    votes = (
        repartition_if_small(documents)
        .select(
            "doc_id",
            *row_key(),
            F.spark_partition_id().alias("task"),
            _words(whole_text()).alias("words"),
        )
        .select(
            *keys,
            F.explode_outer(_word_ngrams(F.col("words"), ngram_size)).alias("term"),
        )
        .select(*keys, F.xxhash64(term).alias("hash"), weight.alias("weight"))
    )
    # Each sum packs the counters for two bits into the lower and upper halves of a long.
    lanes = [
        F.expr(
            f"sum((shiftrightunsigned(hash, {bit}) & {1 << _LANE_BITS | 1}) * weight)"
        )
        for bit in range(_LANE_BITS)
    ]
    vote_sums = votes.groupBy(*keys).agg(
        F.array(*lanes).alias("lanes"), F.sum("weight").alias("total")
    )
    return vote_sums.select(
        "doc_id",
        *ROW_KEY,
        _majority_vote_bits(F.col("lanes"), F.col("total")).alias("fingerprint"),
    ).distinct()


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int = 3, shard_size: int = 1024
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``radius`` once: ``fingerprint`` < ``other``, and ``distance``.

    Identical fingerprints are grouped first, so exact duplicates are not expanded into pairs. Nulls are ignored.
    """
    neighbors = _find_neighbors(_count_by_fingerprint(fingerprints), radius, shard_size)
    pairs = neighbors.select(
        "fingerprint", F.explode("neighbours.fingerprint").alias("other")
    )
    unique_pairs = pairs.filter(F.col("fingerprint") < F.col("other"))
    return unique_pairs.withColumn(
        "distance", distance(F.col("fingerprint"), F.col("other"))
    )


@materialized
def neighbour_counts(
    fingerprints: DataFrame, radius: int = 3, shard_size: int = 1024
) -> DataFrame:
    """For each distinct ``fingerprint``, count the rows within ``radius`` bits, excluding the row itself."""
    fingerprint_counts = _count_by_fingerprint(fingerprints)
    neighbor_count = F.aggregate(
        "neighbours.copies", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    near_matches = _find_neighbors(fingerprint_counts, radius, shard_size).select(
        "fingerprint", neighbor_count.alias("found")
    )
    exact_matches = fingerprint_counts.select(
        "fingerprint", (F.col("copies") - 1).alias("found")
    )
    return (
        exact_matches.unionByName(near_matches)
        .groupBy("fingerprint")
        .agg(F.sum("found").alias("n_neighbours"))
    )


def _words(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.array_remove(F.split(lowercased, r"[\x20\x09-\x0D]"), "")


def _word_ngrams(words: Column, ngram_size: int) -> Column:
    num_ngrams = F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
    return F.arrays_zip(*[F.slice(words, i + 1, num_ngrams) for i in range(ngram_size)])


def _majority_vote_bits(lanes: Column, total_weight: Column) -> Column:
    def append_lane_bits(acc: Column, lane: Column) -> Column:
        lower = lane.bitwiseAND((1 << _LANE_BITS) - 1)
        upper = F.shiftrightunsigned(lane, _LANE_BITS)
        majority_bits = F.shiftleft(
            (2 * upper > total_weight).cast("bigint"), _LANE_BITS
        ) + (2 * lower > total_weight).cast("bigint")
        return F.shiftleft(acc, 1).bitwiseOR(majority_bits)

    return F.aggregate(F.reverse(lanes), F.lit(0).cast("bigint"), append_lane_bits)


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null = fingerprints.select("fingerprint").dropna()
    return materialize(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )


def _find_neighbors(
    fingerprint_counts: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return ``neighbours`` per ``fingerprint``, possibly split across rows, with each neighbor listed exactly once."""
    masks = compute_table_masks(radius, fingerprint_counts.count())
    member = F.struct("fingerprint", "copies").alias("member")
    bucketed = fingerprint_counts.select(
        assign_buckets(F.col("fingerprint"), masks), member
    )
    refined = refine_buckets(
        bucketed,
        F.col("member.fingerprint"),
        radius,
        MAX_SHARDS_PER_BUCKET * shard_size,
    )
    shards = materialize(
        shard_buckets(refined, shard_size).filter(has_multiple_members())
    )
    single_shard = shards.filter(F.col("shards") == 1)
    multi_shard = shards.filter(F.col("shards") > 1)
    shard_pairs = single_shard.withColumn("probes", F.col("members")).unionByName(
        join_shard_pairs(multi_shard, multi_shard)
    )

    def is_new_neighbor(member: Column) -> Column:
        diff_bits = member["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        return F.bit_count(diff_bits).between(1, radius) & ~shares_earlier_bucket(
            F.col("bucket"), diff_bits, masks
        )

    candidates = shard_pairs.select(
        "bucket", "members", F.explode("probes.fingerprint").alias("fingerprint")
    )
    neighbors = candidates.select(
        "fingerprint", F.filter("members", is_new_neighbor).alias("neighbours")
    )
    return neighbors.filter(F.size("neighbours") > 0)
