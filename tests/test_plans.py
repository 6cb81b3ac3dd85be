"""Tests for physical plan properties that determine job performance on large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, session_conf
from tunelake.jobs import JOBS
from tunelake.operators.skew import lookup_join
from tunelake.plans import incremental, marts, staging
from tunelake.plans.ingest import read_accepted_records
from tunelake.sources.lake import Lake
from tunelake.streaming.landing import EventLanding


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "500",
    }
    with session_conf(spark, conf):
        yield


def get_scanned_columns(plan: str, table: str) -> list[str]:
    (schema,) = re.findall(rf"{table}\.parquet.*ReadSchema: struct<(.*)>", plan)
    return re.findall(r"(\w+):", schema)


def test_deduplication_prunes_unused_columns(spark, typical):
    enriched_plan = get_physical_plan(
        staging.ENRICHED_TRACKS.build(Lake(spark, typical))
    )
    assert get_scanned_columns(enriched_plan, "historical_tracks") == [
        "id",
        "name",
        "popularity",
    ]
    credits_plan = get_physical_plan(JOBS["track_artist_credits"](spark, typical))
    assert get_scanned_columns(credits_plan, "catalog_tracks") == [
        "id",
        "name",
        "album",
        "album_id",
        "artists",
    ]
    assert credits_plan.count("Exchange") == 1


def test_unused_joins_are_eliminated_from_reports(spark, typical):
    plan = get_physical_plan(JOBS["top_genres"](spark, typical))
    assert get_scanned_columns(plan, "catalog_tracks") == ["id"]
    assert "historical_tracks" not in plan and "chart_songs" not in plan
    assert "TakeOrderedAndProject" in plan


def test_messages_and_records_are_parsed_once_without_shuffle(spark, typical):
    messages_plan = get_physical_plan(JOBS["parse_play_messages"](spark, typical))
    assert messages_plan.count("from_json") == 1 and "Exchange" not in messages_plan
    records_plan = get_physical_plan(
        read_accepted_records(Lake(spark, typical), "catalog_tracks").filter(
            "id IS NOT NULL"
        )
    )
    assert (
        len(re.findall(r"regexp_extract_all\(concat\(,, record#", records_plan)) == 1
        and "Exchange" not in records_plan
    )
    assert "EqualTo(dataset,catalog_tracks)" in records_plan


def test_top_n_limit_is_applied_before_shuffle(spark, typical):
    plan = get_physical_plan(JOBS["country_weekly_chart"](spark, typical))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert "EqualTo(event_type,play)" in plan


def test_live_feed_scans_only_latest_windows(spark, typical):
    assert "GreaterThanOrEqual(window_start" in get_physical_plan(
        JOBS["live_feed_volume"](spark, typical)
    )


def test_quality_suite_scans_table_once(spark, typical):
    assert (
        get_physical_plan(JOBS["quality_raw_suite"](spark, typical)).count("FileScan")
        == 1
    )


def test_incremental_run_prunes_merged_batch_partitions(spark, typical, warehouse):
    incremental.daily_plays_increment(spark, typical, warehouse)
    lake = Lake(spark, typical, warehouse)
    stored_df = lake.table("marts", "daily_track_counts").read()
    unmerged_df = incremental.filter_unmerged_batches(
        EventLanding(lake).journal.read(), stored_df
    )
    assert (
        re.search(
            r"DataFilters: \[\].*PartitionFilters: \[.*batch_id",
            get_physical_plan(unmerged_df),
        )
        and unmerged_df.isEmpty()
    )


def test_lookup_is_broadcast_only_below_threshold(spark):
    df = spark.range(100)
    lookup_df = spark.range(10_000).withColumn("value", F.lit(1))
    for threshold, join_strategy in {
        "1m": "BroadcastHashJoin",
        "1k": "SortMergeJoin",
    }.items():
        with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert join_strategy in get_physical_plan(
                lookup_join(df, lookup_df, ["id"])
            )
