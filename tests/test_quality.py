"""Tests for data quality rule boundary conditions and suite error handling."""

from __future__ import annotations

import math

from tests.support import assert_same_rows, make_message, write_tables
from tunelake.quality import checks
from tunelake.quality.rules import Rule, evaluate_rules
from tunelake.sources.lake import Lake
from tunelake.sources.tables import create_small_df
from tunelake.streaming.landing import stream_land_events


def test_thresholds_and_bounds_are_inclusive(spark):
    values = [None, 0.0, 1.0, 1.0, 0.2, 0.3, 0.4, 0.5, 1.5, math.nan]
    cases = [
        (Rule(1, "not_null", "a.b", mostly=0.9), 10, 1, "pass"),
        (Rule(2, "not_null", "a.b"), 10, 1, "fail"),
        (Rule(3, "between", "a.b", 0, 1, mostly=7 / 9), 9, 2, "pass"),
        (Rule(4, "between", "a.b", min_value=0), 9, 1, "fail"),
        (Rule(5, "unique", "a.b"), 9, 2, "fail"),
        (Rule(6, "row_count", min_value=10, max_value=10), 10, None, "pass"),
        (Rule(7, "row_count", max_value=9), 10, None, "fail"),
        (Rule(8, "column_exists", "A.B"), None, None, "fail"),
        (Rule(9, "not_null", "A.B"), None, None, "error"),
    ]
    results_df = evaluate_rules(
        create_small_df(spark, [(value,) for value in values], "`a.b` double"),
        [case[0] for case in cases],
    )
    assert_same_rows(
        results_df.drop("rule_type", "column_name"),
        [(rule.rule_id, *expected) for rule, *expected in cases],
    )


def test_missing_column_fails_only_its_own_rules(spark, tmp_path):
    schema = (
        "id string, name string, danceability double, energy double, loudness double"
    )
    create_small_df(spark, [("a", "", 0.5, 0.5, -5.0)], schema).write.parquet(
        str(tmp_path / "catalog_tracks.parquet")
    )
    failed_df = checks.quality_raw_suite(spark, str(tmp_path)).filter("NOT passed")
    assert_same_rows(failed_df.select("rule_no"), [(5,), (10,), (12,)])


def test_suite_error_does_not_abort_quality_gate(spark, tmp_path, warehouse):
    create_small_df(spark, [("a",)], "id string").write.parquet(
        str(tmp_path / "catalog_tracks.parquet")
    )
    summary_df = checks.quality_gate(spark, str(tmp_path), warehouse)
    expected = [("raw", 12, 2), ("staging", 8, 0), ("marts", 4, 0)]
    assert_same_rows(summary_df.select("suite", "rules", "rules_passed"), expected)
    assert (
        Lake(spark, str(tmp_path), warehouse)
        .table("ops", "quality_verdicts")
        .read()
        .count()
        == 24
    )


def test_rule_results_are_independent_of_batch_size(spark, awkward, monkeypatch):
    expected_df = checks.quality_rule_runner(spark, awkward)
    monkeypatch.setattr(checks, "RULES_PER_PLAN", 17)
    assert_same_rows(checks.quality_rule_runner(spark, awkward), expected_df)


def test_large_rule_set_returns_result_for_every_rule(spark, tmp_path):
    tables = [
        "artist_profiles" if rule_id % 500 == 0 else "unknown"
        for rule_id in range(10_001)
    ]
    rules = [
        dict(rule_id=rule_id, target_table=table, rule_type="row_count")
        for rule_id, table in enumerate(tables)
    ]
    results_df = checks.quality_rule_runner(
        spark, write_tables(tmp_path, quality_rules=rules)
    )
    assert_same_rows(
        results_df.groupBy("status").count(), [("pass", 21), ("error", 9980)]
    )


def test_event_rules_include_streamed_events(spark, tmp_path, warehouse):
    rule = {
        "rule_id": 1,
        "target_table": "play_events",
        "rule_type": "not_null",
        "target_column": "country",
    }
    tables = {
        "play_events": [{"event_id": "old", "country": "NO"}],
        "play_messages": [make_message(1, "10:00", "10:00")],
    }
    source = write_tables(tmp_path / "source", quality_rules=[rule], **tables)
    stream_land_events(spark, source, warehouse)
    assert_same_rows(
        checks.quality_rule_runner(spark, source, warehouse), [(1, 2, 1, "fail")]
    )
