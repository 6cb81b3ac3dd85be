"""Tests for near-duplicate grouping and BK-tree search against brute-force references."""

from __future__ import annotations

import numpy as np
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
    reference_connected_components,
    reference_simhash,
)
from tests.support import assert_same_rows, read_table, to_sorted_rows, session_conf
from tunelake.llm import bk_trees
from tunelake.llm.near_duplicates import (
    cluster_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tunelake.sources.tables import create_small_df


def is_close(one, other):
    return hamming_distance(one, other) <= 4


def reference_duplicate_groups(rows):
    hashed_rows = [(doc_id, reference_simhash(text, 4)) for doc_id, text in set(rows)]
    roots = reference_connected_components(
        [fingerprint for _, fingerprint in hashed_rows], is_close
    )
    rows_with_id = sorted(
        (
            (doc_id, fingerprint)
            for doc_id, fingerprint in hashed_rows
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_root = {
        roots[fingerprint]: doc_id for doc_id, fingerprint in rows_with_id
    }
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    ]


@pytest.mark.usefixtures("large_scale_plans")
def test_groups_match_reference_on_edge_cases_and_near_duplicates(spark):
    near_duplicate_rows = [
        (100 + i, replace_random_words(generate_text("crowd", 400), i, i % 4))
        for i in range(120)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicate_rows,
        (None, generate_text("nameless", 30)),
    ]
    result_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, rows)), shard_size=8
    )
    assert_same_rows(result_df, reference_duplicate_groups(rows))


def test_keeps_exactly_one_row_per_group(spark):
    input_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, None)},
    )


def test_empty_input_returns_no_groups(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        near_duplicate_groups(empty_df).isEmpty()
        and drop_near_duplicates(empty_df).isEmpty()
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_small_shards_preserve_connectivity_of_sparse_clusters(
    spark, broadcast_threshold
):
    values = generate_fingerprint_clusters(count=4, size=100, flips=7)
    with session_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        input_df = create_small_df(spark, zip(values), "fingerprint bigint")
        leaders = dict(
            to_sorted_rows(cluster_fingerprints(input_df, radius=4, shard_size=5))
        )
    components = reference_connected_components(
        values, lambda one, other: leaders.get(one, one) == leaders.get(other, other)
    )
    assert components == reference_connected_components(values, is_close)


def test_bk_tree_search_finds_all_within_radius_and_prunes_most_nodes(monkeypatch):
    values = np.unique(generate_fingerprint_clusters(count=300, size=8, flips=5)).view(
        np.uint64
    )
    sizes = np.array([1, 500])
    sizes = np.append(sizes, len(values) - sizes.sum())
    forest = bk_trees.BKForest(values, bk_trees.build_bk_trees(values, sizes), sizes)
    roots = np.repeat([0, 1, 501], sizes)
    expected = np.argwhere(
        (np.bitwise_count(values[:, None] ^ values) <= 4) & (roots[:, None] == roots)
    )

    visit_counts = []
    original_bitwise_count = np.bitwise_count
    monkeypatch.setattr(
        np,
        "bitwise_count",
        lambda bits: visit_counts.append(len(bits)) or original_bitwise_count(bits),
    )
    actual = np.concatenate(
        [np.column_stack(level) for level in forest.search(values, roots, 4)]
    )
    assert sorted(actual.tolist()) == expected.tolist()
    assert sum(visit_counts) < 0.3 * (sizes**2).sum()
