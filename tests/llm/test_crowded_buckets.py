"""Tests that splitting oversized buckets avoids comparing unrelated members without losing near-duplicate pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, replace_random_words
from tests.llm.plain_simhash import to_signed_int64
from tests.llm.test_passages import jaccard, make_shingles
from tests.support import assert_same_rows
from tunelake.llm.block_tables import (
    refine_buckets,
    assign_buckets,
    compute_table_masks,
)
from tunelake.llm.fingerprints import find_near_duplicate_pairs
from tunelake.llm.prefix_filter import split_by_rare_shingles
from tunelake.sources.tables import create_small_df


def generate_colliding_fingerprints(count):
    """Generate unrelated fingerprints that share one bucket, plus a near duplicate of every tenth fingerprint."""
    rng = Random(0)
    values = [rng.getrandbits(40) << 24 for _ in range(count)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(24, 64), rng.randint(1, 4)))
        for _ in values
    )
    return sorted(
        {
            to_signed_int64(value)
            for value in (
                *values,
                *(base ^ mask for base, mask in zip(values[::10], flip_masks)),
            )
        }
    )


def get_refined_bucket_sizes(spark, values, max_members):
    members_df = create_small_df(spark, zip(values), "member bigint")
    bucketed_df = members_df.select(
        assign_buckets(F.col("member"), compute_table_masks(3, len(values))), "member"
    )
    buckets = refine_buckets(bucketed_df, F.col("member"), 3, max_members).groupBy(
        "bucket"
    )
    return [size for _, size in buckets.count().collect()]


def get_buckets_by_text(spark, texts, threshold=0.8):
    """Put all texts in one bucket, split it, and return the resulting buckets for each text index."""
    paragraphs_df = create_small_df(spark, enumerate(texts), "node bigint, text string")
    bucketed_df = paragraphs_df.select(
        F.lit(0).cast("bigint").alias("bucket"),
        F.struct("node", "text").alias("member"),
    )
    buckets_by_text = defaultdict(set)
    for bucket, member in split_by_rare_shingles(
        bucketed_df, 5, threshold, max_members=1
    ).collect():
        buckets_by_text[member.node].add(bucket)
    return buckets_by_text


def test_splits_bucket_of_unrelated_fingerprints(spark):
    assert (
        max(
            get_refined_bucket_sizes(
                spark, generate_colliding_fingerprints(20_000), max_members=100
            )
        )
        <= 100
    )


def test_refinement_does_not_replicate_dense_cluster(spark):
    values = [1 << bit for bit in range(48)]
    assert sum(get_refined_bucket_sizes(spark, values, max_members=4)) == 4 * len(
        values
    )


def test_finds_each_pair_once_after_two_refinement_rounds(spark):
    values = np.array(generate_colliding_fingerprints(5000))
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    left, right = np.nonzero(np.triu(distances <= 3, 1))
    expected = list(
        zip(
            values[left].tolist(),
            values[right].tolist(),
            distances[left, right].tolist(),
        )
    )
    assert len(expected) > 300
    assert_same_rows(
        find_near_duplicate_pairs(
            create_small_df(spark, zip(values.tolist()), "fingerprint bigint"), 3, 4
        ),
        expected,
    )


def test_separates_paragraphs_that_share_only_a_quoted_passage(spark):
    texts = [
        f"{generate_text(i, 30)} {generate_text('popular', 80)} {generate_text(-1 - i, 10)}"
        for i in range(300)
    ]
    buckets_by_text = get_buckets_by_text(
        spark, [*texts, *(f"{text} too" for text in texts[:50])]
    )
    assert all(buckets_by_text[i] & buckets_by_text[300 + i] for i in range(50))
    assert set(
        Counter(
            bucket for buckets in buckets_by_text.values() for bucket in buckets
        ).values()
    ) == {2}


@pytest.mark.usefixtures("large_scale_plans")
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_paragraphs_always_share_a_bucket(spark, threshold):
    rng, texts = Random(0), []
    for seed in range(60):
        words = generate_text(seed, 104).split()
        # Add a pair with a Jaccard similarity of exactly 0.8, by either overlap or containment.
        texts += [
            " ".join(part)
            for part in ([words[:94], words[10:]] if seed % 2 else [words, words[:84]])
        ]
        texts.append(
            replace_random_words(
                " ".join(words[: rng.randint(60, 104)]), seed, rng.randint(0, 4)
            )
        )
    buckets_by_text = get_buckets_by_text(spark, texts, threshold)
    shingle_sets = [make_shingles(text.split()) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (left, right)
        for left, right in pairs
        if jaccard(shingle_sets[left], shingle_sets[right]) >= threshold
    ]
    assert len(similar_pairs) >= 60 and all(
        buckets_by_text[left] & buckets_by_text[right] for left, right in similar_pairs
    )
