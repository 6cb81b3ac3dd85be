"""Tests for publishing warehouse tables and views under persistent names."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import assert_same_rows, data_files, read_table
from tunelake.plans.publishing import open_warehouse, publish_warehouse


@pytest.fixture(scope="module")
def published(spark, typical, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("published") / "the label's")
    return warehouse, publish_warehouse(spark, typical, warehouse)


def test_publish_is_idempotent(spark, typical, published):
    warehouse, report_df = published
    assert_same_rows(publish_warehouse(spark, typical, warehouse), report_df)


def test_separate_process_can_query_with_only_warehouse_path(
    spark, published, tmp_path
):
    warehouse, report_df = published
    files_before = data_files(warehouse)
    query = "SELECT count(*) AS tracks, (SELECT count(*) FROM marts.dim_date) AS days FROM staging.enrich_tracks"
    cli_args = [
        "sql",
        query,
        "--local",
        "--source",
        "nowhere",
        "--warehouse",
        warehouse,
        "--output",
        "answer",
    ]
    launch_script = f"import sys; sys.path.insert(0, {str(Path(__file__).parents[1])!r}); from tunelake import cli; cli.main()"
    subprocess.run(
        [sys.executable, "-c", launch_script, *cli_args],
        cwd=tmp_path,
        check=True,
        timeout=300,
        capture_output=True,
    )
    track_count = report_df.filter("relation_name = 'dim_track'").first().rows_now
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), [(track_count, 38_350)])
    assert data_files(warehouse) == files_before


def test_managed_table_with_conflicting_name_is_not_dropped(spark, published):
    warehouse, _ = published
    spark.sql("DROP SCHEMA ml CASCADE")
    spark.sql("CREATE SCHEMA ml")
    spark.range(3).write.saveAsTable("ml.feature_store")
    try:
        with pytest.raises(RuntimeError, match="is taken"):
            open_warehouse(spark, warehouse)
        assert spark.table("ml.feature_store").count() == 3
    finally:
        spark.sql("DROP TABLE ml.feature_store")
