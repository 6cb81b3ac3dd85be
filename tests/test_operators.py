"""Test operators against brute-force implementations on skewed data, where one key has at least a third of the rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_timestamp,
    largest_task_share,
    to_sorted_rows,
    session_conf,
)
from tunelake.functions.times import timestamp_literal
from tunelake.operators import centrality, components
from tunelake.operators.dedup import (
    deduplicate_by_key,
    prefer_highest,
    prefer_lowest,
    row_fingerprint,
)
from tunelake.operators.neighbours import find_nearest_neighbours
from tunelake.operators.ordered import with_as_of_time, with_preceding_sum, with_lag
from tunelake.operators.projection import select_existing_columns
from tunelake.operators.ranking import sample_deterministically, with_rank
from tunelake.operators.skew import build_hot_key_predicate, lookup_join, salted_join
from tunelake.operators.vectors import standardise
from tunelake.sources.tables import create_small_df


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0, a tenth have a null key and the rest have unique keys."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(4000, numPartitions=16).select(
        key.alias("key"), F.col("id").alias("step")
    )


class TestBestRowPerKey:
    SCHEMA = "key string, text string, number bigint"

    def test_keeps_smallest_row_by_code_point_with_nulls_last(self, spark):
        rows = [
            ("a", None, 1),
            ("a", "😀", 2),
            ("a", "～", None),
            ("a", "～", 9),
            (None, "y", 1),
            (None, "Z", 2),
        ]
        for input_rows in (rows, rows[::-1]):
            deduplicated_df = deduplicate_by_key(
                create_small_df(spark, input_rows, self.SCHEMA), ["key"]
            )
            assert_same_rows(deduplicated_df, [("a", "～", 9), (None, "Z", 2)])

    def test_nan_sorts_after_numbers_and_before_null(self, spark):
        df = create_small_df(
            spark,
            [(1, None), (1, math.nan), (2, math.nan), (2, math.inf)],
            "key int, value double",
        )
        assert_same_rows(
            deduplicate_by_key(df, ["key"]), [(1, math.nan), (2, math.inf)]
        )

    def test_preferences_take_precedence_over_default_order(self, spark):
        rows = [("a", "n", None), ("a", "y", 9), ("a", "x", 9), ("a", "z", -(2**63))]
        df = create_small_df(spark, rows, self.SCHEMA)
        cases = {
            "x": prefer_highest("number"),
            "n": prefer_highest("number", nulls_first=True),
            "z": prefer_lowest("number"),
        }
        for expected_text, preference in cases.items():
            assert_same_rows(
                deduplicate_by_key(df, ["key"], [preference], keep=["text"]),
                [("a", expected_text)],
            )


@pytest.mark.usefixtures("large_scale_plans")
class TestSkew:
    def test_only_frequent_keys_are_hot(self, spark, skewed):
        assert_same_rows(
            skewed.where(build_hot_key_predicate(skewed, ["key"]))
            .select("key")
            .distinct(),
            [(0,), (None,)],
        )
        assert build_hot_key_predicate(skewed, ["step"]) is None

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, spark, skewed, how):
        lookup_df = create_small_df(
            spark,
            [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (-1, "e")],
            "key bigint, value string",
        )
        assert_same_rows(
            lookup_join(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )

    def test_duplicate_rows_are_distributed_across_tasks(self, spark, skewed):
        lookup_df = spark.range(4000).select(
            F.col("id").alias("key"), F.col("id").alias("value")
        )
        duplicates_df = skewed.select("key")
        assert largest_task_share(duplicates_df.join(lookup_df, "key", "left")) > 0.5
        assert largest_task_share(lookup_join(duplicates_df, lookup_df, ["key"])) < 0.3

    def test_rejects_join_types_that_would_emit_replicated_rows(self, skewed):
        with pytest.raises(ValueError, match="full"):
            salted_join(skewed, skewed, ["key"], "full", None)


@pytest.mark.usefixtures("large_scale_plans")
class TestOrderedScans:
    @pytest.mark.parametrize("keys", [[], ["key"]])
    def test_running_sums_are_exact_and_distributed_across_tasks(self, skewed, keys):
        expected, running_sums = [], Counter()
        for key, step in sorted(to_sorted_rows(skewed), key=lambda row: -row[1]):
            group = key if keys else "all"
            expected.append((key, step, running_sums[group]))
            running_sums[group] += step
        summed_df = with_preceding_sum(
            skewed, keys, [F.desc("step")], F.col("step"), "before"
        )
        assert_same_rows(summed_df, expected)
        assert largest_task_share(summed_df) < 0.4

    def test_lag_crosses_range_partition_boundaries(self, skewed):
        expected, last_step_by_key = [], {}
        for key, step in sorted(to_sorted_rows(skewed), key=lambda row: row[1]):
            expected.append((step, last_step_by_key.get(key)))
            last_step_by_key[key] = step
        lagged_df = with_lag(skewed, ["key"], ["step"], [], "previous")
        assert_same_rows(
            lagged_df.select("step", F.col("previous.step").alias("earlier")), expected
        )

    def test_as_of_join_distributes_identical_timestamps_across_tasks(self, spark):
        def make_hot_key_df(time_str):
            return spark.range(2000).select(
                "id",
                F.lit("hot").alias("key"),
                timestamp_literal(make_timestamp(time_str)).alias("time"),
            )

        joined_df = with_as_of_time(
            make_hot_key_df("10:05"),
            make_hot_key_df("10:00"),
            ["key"],
            "time",
            timedelta(minutes=5),
            "found",
            ["id"],
        )
        assert_same_rows(
            joined_df.select("id", "found"),
            [(row_id, make_timestamp("10:00")) for row_id in range(2000)],
        )
        assert largest_task_share(joined_df) < 0.4

    def test_ties_share_a_rank(self, spark):
        scores = [5, 1, 1, 1, 9, 5, 1, 0]
        ranked_df = with_rank(
            create_small_df(spark, [(score,) for score in scores], "score int"), "score"
        )
        assert_same_rows(
            ranked_df,
            [(score, 1 + sum(other > score for other in scores)) for score in scores],
        )


class TestGraphs:
    @pytest.fixture(params=["one merge", "many merges"])
    def merges(self, spark, request, monkeypatch):
        if request.param == "one merge":
            yield
            return
        request.getfixturevalue("large_scale_plans")
        monkeypatch.setattr(components, "_BATCHES_PER_MERGE", 2)
        with session_conf(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
        ):
            yield

    @pytest.mark.usefixtures("merges")
    def test_connected_components_of_chain_clique_and_star(self, spark):
        nodes = random.Random(1).sample(range(5000), 1500)
        chain = nodes[:500]
        clique = nodes[500:1000]
        star = nodes[1000:]
        rows = [
            (node, position + offset)
            for position, node in enumerate(chain)
            for offset in (0, 1)
        ]
        rows += [(node, -1) for node in clique] * 2 + [
            (-7, None),
            (-8, None),
            (chain[0], None),
        ]
        rows += [(node, 1000 + spoke) for spoke in star for node in (spoke, star[0])]
        components_df = components.connected_components(
            create_small_df(spark, rows, "node int, group int")
        )
        expected_components = [chain, clique, star, [-7], [-8]]
        assert_same_rows(
            components_df,
            [
                (node, min(members), len(members))
                for members in expected_components
                for node in members
            ],
        )

    @pytest.mark.usefixtures("large_scale_plans")
    def test_page_rank_and_neighbour_counts_match_pairwise_reference(self, spark):
        rng = random.Random(2)
        member_lists = [
            [0, *rng.choices(range(40), k=rng.randrange(4))] for _ in range(40)
        ]
        member_lists += [list(range(20, 80))] * 3 + [
            list(range(60, 110)),
            [200],
            [],
            None,
            [300, 301],
        ]
        adjacency = defaultdict(Counter)
        for members in member_lists:
            for src, dst in permutations(set(members or []), 2):
                adjacency[src][dst] += 1
        scores = dict.fromkeys(adjacency, 1 / len(adjacency))
        for _ in range(7):
            scores = {
                node: 0.2 / len(adjacency)
                + 0.8
                * sum(
                    scores[src] * weight / adjacency[src].total()
                    for src, weight in adjacency[node].items()
                )
                for node in adjacency
            }
        groups_df = centrality.deduplicate_groups(
            create_small_df(spark, zip(member_lists), "members array<int>")
        )
        assert_same_rows(centrality.page_rank(groups_df, 7, 0.8), scores.items())
        assert_same_rows(
            centrality.count_neighbours(groups_df),
            [(node, len(neighbours)) for node, neighbours in adjacency.items()],
        )

    @pytest.mark.usefixtures("large_scale_plans")
    def test_large_overlapping_groups_are_not_exploded_into_pairs(
        self, spark, monkeypatch
    ):
        size = 40_000
        materialized_dfs = []
        original_materialize = centrality.materialize
        monkeypatch.setattr(
            centrality,
            "materialize",
            lambda df: materialized_dfs.append(original_materialize(df))
            or materialized_dfs[-1],
        )
        pairs = [[node, -1 - node] for node in range(size + 1)]
        member_lists = [
            list(range(size)),
            list(range(1, size + 1)),
            [1, 2],
            [0, 1],
            *pairs,
        ]
        groups_df = centrality.deduplicate_groups(
            create_small_df(spark, zip(member_lists), "members array<int>")
        )
        counts_df = centrality.count_neighbours(groups_df)
        # In the two large groups, only the first and last nodes are not adjacent. Each node also has one leaf neighbour.
        assert_same_rows(
            counts_df.groupBy("neighbours").count(),
            [(size, 2), (size + 1, size - 1), (1, size + 1)],
        )
        assert materialized_dfs[-1].count() == 7


class TestNearestNeighbours:
    @staticmethod
    def recall(spark, vectors, **options) -> float:
        points_df = create_small_df(
            spark, enumerate(vectors.tolist()), "id int, vector array<double>"
        )
        knn_pdf = (
            find_nearest_neighbours(points_df, 5, **options)
            .toPandas()
            .sort_values(["id", "place"])
        )
        assert (
            not knn_pdf.duplicated(["id", "neighbour"]).any()
            and (knn_pdf.id != knn_pdf.neighbour).all()
        )
        assert knn_pdf.equals(knn_pdf.sort_values(["id", "distance", "neighbour"]))
        assert np.allclose(
            knn_pdf.distance,
            np.linalg.norm(vectors[knn_pdf.id] - vectors[knn_pdf.neighbour], axis=1),
        )
        k = min(5, len(vectors) - 1)
        kth_distances = np.array(
            [np.sort(np.linalg.norm(vectors - vector, axis=1))[k] for vector in vectors]
        )
        return (knn_pdf.distance <= kth_distances[knn_pdf.id] + 1e-12).sum() / (
            len(vectors) * k
        )

    def test_recall_is_high_on_random_vectors(self, spark):
        assert (
            self.recall(spark, np.random.default_rng(3).normal(size=(6000, 9))) > 0.95
        )

    def test_recall_is_robust_to_duplicates_and_outliers(self, spark):
        vectors = np.random.default_rng(4).normal(size=(3000, 9)) * 1e-3
        vectors[:1000], vectors[-1] = vectors[0], 50
        assert self.recall(spark, vectors, block_size=256) > 0.95

    def test_wide_rows_use_more_partitions(self, spark):
        vectors = np.random.default_rng(6).normal(size=(1000, 9)).tolist()

        def count_partitions(id_length, k):
            rows = [
                (str(index).zfill(id_length), vector)
                for index, vector in enumerate(vectors)
            ]
            knn_df = find_nearest_neighbours(
                create_small_df(spark, rows, "id string, vector array<double>"), k
            )
            partition_sizes = [
                size
                for _, size in knn_df.groupBy(F.spark_partition_id()).count().collect()
            ]
            assert sum(partition_sizes) == k * len(vectors)
            return len(partition_sizes)

        assert count_partitions(id_length=4, k=5) == 1
        # These neighbour lists total about 80 MB.
        assert count_partitions(id_length=1000, k=9) == 2

    @pytest.mark.parametrize("size", [2, 4, 40])
    def test_search_is_exact_for_small_inputs(self, spark, size):
        assert self.recall(spark, np.random.default_rng(5).normal(size=(size, 3))) == 1


def test_samples_are_order_independent_and_nested(spark):
    df = spark.range(1000)
    sample = to_sorted_rows(sample_deterministically(df, "id", 100, seed=1))
    assert sample == to_sorted_rows(
        sample_deterministically(df.repartition(7), "id", 100, seed=1)
    )
    assert sample != to_sorted_rows(sample_deterministically(df, "id", 100, seed=2))
    assert set(to_sorted_rows(sample_deterministically(df, "id", 10, seed=1))) < set(
        sample
    )


def test_standardise_maps_constant_column_to_zero(spark):
    df = create_small_df(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 3, "varied double, constant double"
    )
    assert_same_rows(standardise(df, df.columns), [(-1.0, 0.0), (1.0, 0.0)] * 3)


def test_select_existing_columns_skips_missing_columns(spark):
    assert select_existing_columns(
        create_small_df(spark, [], "a int, b int, c int"), ["c", "x", "a"]
    ).columns == ["c", "a"]


def test_row_fingerprint_distinguishes_null_positions(spark):
    rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        ("a", None, math.nan),
    ] * 2
    df = create_small_df(spark, rows, "one string, other string, number double")
    assert_same_rows(
        df.groupBy(*row_fingerprint(df.columns)).count().select("count"), [(2,)] * 5
    )
