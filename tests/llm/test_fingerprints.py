"""Tests for SimHash fingerprints and block-table search against brute-force references."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)
from tests.llm.plain_simhash import (
    hamming_distance,
    generate_fingerprint_clusters,
    reference_simhash,
)
from tests.support import assert_same_rows, get_physical_plan, to_sorted_rows
from tunelake.llm import block_tables, fingerprints
from tunelake.llm.block_tables import compute_table_masks
from tunelake.llm.fingerprints import (
    fingerprint_documents,
    find_near_duplicate_pairs,
    neighbour_counts,
)
from tunelake.sources.tables import create_small_df


def table(spark, values):
    return create_small_df(spark, [(value,) for value in values], "fingerprint bigint")


def test_fingerprints_match_weighted_simhash_on_edge_cases(spark):
    def get_term_weight(term):
        return min(len(term), fingerprints.MAX_TERM_WEIGHT)

    result_df = fingerprint_documents(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS)).repartition(
            3
        )
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, reference_simhash(text, 2, get_term_weight))
            for doc_id, text in set(EDGE_CASE_ROWS)
        ],
    )


def test_hamming_distance_grows_with_edit_count(spark):
    text = generate_text(0, 1000)
    versions_df = make_documents_df(
        spark,
        enumerate(
            [
                text,
                replace_random_words(text, 1, 5),
                replace_random_words(text, 2, 200),
                generate_text(1, 1000),
            ]
        ),
    )
    (_, original), *other_rows = to_sorted_rows(fingerprint_documents(versions_df))
    light_edit_distance, heavy_edit_distance, unrelated_distance = (
        hamming_distance(original, fingerprint) for _, fingerprint in other_rows
    )
    assert (
        light_edit_distance <= 6
        and light_edit_distance < heavy_edit_distance < unrelated_distance
        and unrelated_distance >= 20
    )


@pytest.mark.parametrize("count", [10, 10**7, 10**10, 10**13])
@pytest.mark.parametrize("radius", [0, 3, 4])
def test_fingerprints_within_radius_collide_in_at_least_one_table(radius, count):
    rng = Random(0)
    masks = compute_table_masks(radius, count)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("shard_size", "chance_bucket_size", "plans"),
    [(1024, 64, None), (7, -1, "large_scale_plans")],
)
def test_finds_each_near_duplicate_pair_once(
    spark, request, monkeypatch, shard_size, chance_bucket_size, plans
):
    monkeypatch.setattr(block_tables, "_CHANCE_BUCKET_SIZE", chance_bucket_size)
    if plans:
        request.getfixturevalue(plans)
    values = [*generate_fingerprint_clusters(count=3, size=60, flips=5), 0, -1, -2]
    input_df = table(spark, [*values, None])
    expected_pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
        if hamming_distance(*pair) <= 3
    ]
    assert_same_rows(find_near_duplicate_pairs(input_df, 3, shard_size), expected_pairs)
    expected_counts = [
        (value, sum(hamming_distance(value, other) <= 3 for other in values) - 1)
        for value in set(values)
    ]
    assert_same_rows(neighbour_counts(input_df, 3, shard_size), expected_counts)


def test_empty_input_returns_no_fingerprints_or_pairs(spark):
    fingerprints_df = fingerprint_documents(make_documents_df(spark, []))
    assert (
        fingerprints_df.isEmpty()
        and find_near_duplicate_pairs(fingerprints_df).isEmpty()
        and neighbour_counts(fingerprints_df).isEmpty()
    )


def test_plans_have_no_python_udfs_or_cross_joins(spark):
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_ROWS[:5])
    )
    for df in (fingerprints_df, find_near_duplicate_pairs(fingerprints_df)):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
        )
