"""Tests for jobs that incrementally update stored tables."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.plain_csv import parse_delivery
from tests.support import (
    assert_same_rows,
    make_timestamp,
    data_files,
    make_delivery,
    make_message,
    read_table,
    write_table,
    write_tables,
)
from tunelake.plans import incremental
from tunelake.sources.lake import Lake


@pytest.fixture(params=["typical", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def nulls_last_sort_key(*values) -> list:
    """Return a sort key that orders NaN after all numbers and nulls last."""
    return [
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in values
    ]


def list_files_by_delivery_time(source, dataset):
    files = parse_delivery(source, dataset)
    return sorted(
        files, key=lambda file: (file.details["delivered_at"], file.details["file_id"])
    )


def test_catalog_upsert_matches_sequential_upserts(spark, source, warehouse):
    def deduplicate_by_id(records):
        return {
            row["id"]: row
            for row in sorted(
                records,
                key=lambda row: nulls_last_sort_key(*row.values()),
                reverse=True,
            )
        }

    before = deduplicate_by_id(read_table(source, "catalog_tracks"))
    after = dict(before)
    for file in list_files_by_delivery_time(source, "catalog_tracks"):
        after |= deduplicate_by_id(file.accepted)
    after.pop(None, None)

    def get_change_type(row):
        if row["id"] not in before:
            return "inserted"
        return (
            "unchanged"
            if nulls_last_sort_key(*row.values())
            == nulls_last_sort_key(*before[row["id"]].values())
            else "updated"
        )

    merged_df = incremental.upsert_catalog_delivery(spark, source, warehouse)
    assert_same_rows(
        merged_df, [(*row.values(), get_change_type(row)) for row in after.values()]
    )
    files_before = data_files(warehouse)
    rerun_df = incremental.upsert_catalog_delivery(spark, source, warehouse)
    assert_same_rows(rerun_df, [(*row.values(), "unchanged") for row in after.values()])
    assert data_files(warehouse) == files_before


def test_catalog_upsert_does_not_rewrite_base_until_compaction(
    spark, tmp_path, warehouse
):
    def upsert_and_count(folder, ids, name):
        content = "\n".join(["id,name", *(f"t{number},{name}" for number in ids)])
        source = write_tables(
            tmp_path / folder,
            landing_files=[make_delivery(1, "catalog_tracks", content)],
        )
        merged_df = incremental.upsert_catalog_delivery(
            spark, source, warehouse, compact_every=3
        )
        return {
            row[:2]: row[2]
            for row in merged_df.groupBy("name", "change_type").count().collect()
        }

    tracks = [{"id": f"t{number}", "name": "old"} for number in range(300)]
    incremental.upsert_catalog_delivery(
        spark, write_tables(tmp_path / "first", catalog_tracks=tracks), warehouse
    )
    base_files = data_files(f"{warehouse}/staging/catalog_base")
    assert upsert_and_count("a", range(100), "") == {
        (None, "updated"): 100,
        ("old", "unchanged"): 200,
    }
    restored_counts = {
        (None, "unchanged"): 90,
        ("old", "updated"): 10,
        ("old", "unchanged"): 200,
    }
    assert upsert_and_count("b", range(90, 110), "old") == restored_counts
    assert data_files(f"{warehouse}/staging/catalog_base") == base_files

    compacted_counts = {(None, "unchanged"): 90, ("old", "unchanged"): 210}
    assert upsert_and_count("c", [300], "new") == compacted_counts | {
        ("new", "inserted"): 1
    }
    assert (
        Lake(spark, tmp_path, warehouse)
        .table("staging", "catalog_deltas")
        .read()
        .isEmpty()
    )
    assert upsert_and_count("d", [300], "newer") == compacted_counts | {
        ("newer", "updated"): 1
    }


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path, warehouse):
    def make_events(event_type, days):
        return [
            {
                "event_id": f"e{day}",
                "event_type": event_type,
                "ts": make_timestamp(f"2024-04-0{day}T23:59:59"),
            }
            for day in days
        ]

    original_source = write_tables(
        tmp_path / "a", play_events=make_events("play", [1, 2, 3])
    )
    incremental.window_counts_backfill(spark, original_source, warehouse)
    untouched_files = {name for name in data_files(warehouse) if "2024-04-02" in name}
    corrected_source = write_tables(
        tmp_path / "b", play_events=make_events("skip", [1, 2])
    )
    counts_df = incremental.window_counts_backfill(
        spark, corrected_source, warehouse, days=[date(2024, 4, 1), date(2024, 4, 3)]
    )
    assert_same_rows(
        counts_df.select("window_start", "play_count", "skip_count"),
        [
            (make_timestamp("2024-04-01T23:55"), 0, 1),
            (make_timestamp("2024-04-02T23:55"), 1, 0),
        ],
    )
    assert untouched_files and untouched_files <= data_files(warehouse)


def test_daily_counts_deduplicate_events_across_runs(spark, tmp_path, warehouse):
    source = tmp_path / "source"
    historical_events = [
        {
            "event_id": "old",
            "track_id": "t",
            "event_type": "play",
            "ts": make_timestamp("2024-04-01T10:00"),
        },
        {
            "event_id": "e1",
            "track_id": "t",
            "event_type": "play",
            "ts": make_timestamp("10:00"),
        },
    ]
    write_table(source / "play_events.parquet", "play_events", historical_events)

    def run_increment(run_number, *messages):
        write_table(
            source / "play_messages.parquet" / f"{run_number}.parquet",
            "play_messages",
            messages,
        )
        counts_df = incremental.daily_plays_increment(spark, str(source), warehouse)
        return {
            (row.play_date.day, row.track_id): (row.play_count, row.change_type)
            for row in counts_df.collect()
        }

    expected = {(1, "t"): (1, "unchanged"), (22, "t"): (2, "updated")}
    assert (
        run_increment(
            0, make_message(1, "10:00", "10:00"), make_message(2, "10:01", "10:01")
        )
        == expected
    )
    marts_path = Path(warehouse, "marts")
    files_before = data_files(marts_path)
    assert run_increment(1) == expected
    assert data_files(marts_path) == files_before

    new_messages = [
        make_message(3, "11:00", "10:01", event_id="e2"),
        make_message(4, "11:00", "11:00", track_id="new"),
    ]
    expected |= {(22, "t"): (3, "updated"), (22, "new"): (1, "inserted")}
    assert (
        run_increment(2, *new_messages, make_message(5, "11:01", "00:00")) == expected
    )
    assert {name for name in files_before if "2024-04-01" in name} <= data_files(
        marts_path
    )
