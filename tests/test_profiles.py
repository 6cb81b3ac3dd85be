"""Test column profiling and feature drift against Python reference implementations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.support import assert_same_rows, make_delivery, read_table, write_tables
from tunelake.quality import profiles
from tunelake.schemas import RAW_SCHEMAS
from tunelake.sources.tables import create_small_df


@pytest.mark.parametrize("source", ["typical", "awkward"])
def test_column_profiles_match_reference_statistics(spark, request, source):
    source = request.getfixturevalue(source)
    profiles_by_column = {
        (row.source_table, row.column_name): row
        for row in profiles.column_profile(spark, source).collect()
    }
    for table in profiles.PROFILED_TABLES:
        rows = read_table(source, table)
        for column in RAW_SCHEMAS[table].names:
            values = [row[column] for row in rows if row[column] is not None]
            numbers = [
                value
                for value in values
                if type(value) in (int, float) and math.isfinite(value)
            ]
            lengths = [len(value) for value in values if isinstance(value, str)]
            profile = profiles_by_column.pop((table, column))
            assert (profile.row_count, profile.null_count) == (
                len(rows),
                len(rows) - len(values),
            )
            assert profile.blank_count == sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            assert (profile.min_value, profile.max_value) == (
                min(numbers, default=None),
                max(numbers, default=None),
            )
            assert (profile.min_length, profile.max_length) == (
                min(lengths, default=None),
                max(lengths, default=None),
            )
            assert profile.distinct_estimate == pytest.approx(
                len(set(map(repr, values))), rel=0.06, abs=1
            )
    assert not profiles_by_column


def test_population_stability_index_matches_formula(spark):
    baseline = np.arange(1.0, 101)
    current = np.random.default_rng(0).uniform(25, 160, 300)
    invalid_values = [None, math.nan, math.inf]
    dfs = [
        create_small_df(
            spark,
            [(value, None) for value in (*values, *invalid_values)],
            "tempo double, energy double",
        )
        for values in (baseline, current)
    ]
    p, q = (
        np.bincount(np.searchsorted(baseline[9:90:10], sample), minlength=10).clip(0.5)
        / len(sample)
        for sample in (baseline, current)
    )
    expected = [("tempo", 100, 300, float(((q - p) * np.log(q / p)).sum()))]
    assert_same_rows(
        profiles.compute_population_stability(*dfs, ["tempo", "energy"]), expected
    )


def test_drift_is_detected_only_for_shifted_feature(spark, tmp_path):
    rng = random.Random(0)
    catalog = [
        {"id": f"t{number}", "energy": rng.random(), "tempo": rng.gauss(120, 20)}
        for number in range(1000)
    ]
    lines = [f"n{number},{rng.random()},{rng.gauss(150, 20)}" for number in range(1000)]
    files = [
        make_delivery(
            1,
            "catalog_tracks",
            "\n".join(["id,energy,tempo", *lines, *lines[:1] * 500, ",1,1", "x,n/a,1"]),
        )
    ]
    drift_df = profiles.delivery_feature_drift(
        spark, write_tables(tmp_path, catalog_tracks=catalog, landing_files=files)
    )
    assert_same_rows(
        drift_df.select("feature", "new_rows", "drift"),
        [("energy", 1000, "none"), ("tempo", 1000, "major")],
    )


@pytest.mark.parametrize(
    "job", [profiles.column_profile, profiles.delivery_feature_drift]
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()
