"""Tests for the warehouse tables that jobs write and for their temporary storage."""

from __future__ import annotations

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    data_files,
    read_table,
    session_conf,
    write_tables,
)
from tunelake.jobs import JOBS
from tunelake.plans import marts, staging
from tunelake.quality.audits import quarantine_catalog_rows
from tunelake.sources import files
from tunelake.sources.lake import Lake
from tunelake.sources.tables import Table


@pytest.fixture(scope="module")
def built(spark, awkward, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("built"))
    marts.build_star_schema(spark, awkward, warehouse)
    return warehouse


def test_builds_single_layer(spark, awkward, warehouse):
    summary_df = marts.build_star_schema(
        spark, awkward, warehouse, layers=["intermediate"]
    )
    assert_same_rows(
        summary_df.select("model", "materialized_as"), [("tracks_with_chart", "view")]
    )
    assert not data_files(warehouse)
    with pytest.raises(ValueError, match="Choose layers"):
        marts.build_star_schema(spark, awkward, layers=["gold"])


def test_dim_date_end_is_configurable(spark, empty):
    with session_conf(spark, {"spark.tunelake.calendar.end": "2031-01-01"}):
        dim_date_df = marts.DIM_DATE.read(Lake(spark, empty))
    assert_same_rows(dim_date_df.agg(F.max("date_id")), [(date(2030, 12, 31),)])


def test_enrich_tracks_overwrites_table_sets_loaded_at_and_logs_counts(
    spark, awkward, tmp_path, warehouse, caplog
):
    staging.enrich_tracks(spark, awkward, warehouse)
    source = write_tables(
        tmp_path / "source",
        catalog_tracks=[{"id": "a"}] * 3,
        historical_tracks=[{"id": None}] * 2,
    )
    with caplog.at_level(logging.INFO, "tunelake"):
        staging.enrich_tracks(spark, source, warehouse)
    stored_df = Lake(spark, source, warehouse).table("staging", "enrich_tracks").read()
    assert_same_rows(
        stored_df.select("track_id", F.isnotnull("loaded_at")), [("a", True)]
    )
    assert (
        "3 read, 1 after cleaning; historical_tracks: 2 read, 1 after cleaning; 1 written"
        in caplog.text
    )


def test_quarantined_and_accepted_rows_reconcile_with_catalog(
    spark, awkward, warehouse
):
    report_df = quarantine_catalog_rows(spark, awkward, warehouse)
    lake = Lake(spark, awkward, warehouse)
    table = lake.table("quarantine", "catalog_tracks")
    accepted_df, quarantined_df = (
        table.partition(verdict=status).read() for status in ("accepted", "quarantined")
    )
    assert quarantined_df.count() == report_df.count()
    assert_same_rows(
        accepted_df.union(quarantined_df).drop("broken_columns"),
        lake.raw("catalog_tracks"),
    )


def test_reading_partially_loaded_raw_table_raises(spark, awkward, tmp_path):
    (tmp_path / "raw" / "catalog_tracks").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="did not finish"):
        Lake(spark, awkward, str(tmp_path)).raw("catalog_tracks")


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"))
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
        with pytest.raises(Exception, match="made-up failure"):
            table.replace(
                spark.range(100).filter(
                    F.isnull(F.assert_true(F.col("id") < 99, "made-up failure"))
                )
            )
        assert table.is_complete() and table.read().count() == row_count


def test_table_is_readable_during_replace_and_retains_at_most_two_versions(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(1))
    for version in range(11):
        previous_df = table.read()
        table.replace(previous_df.withColumn("id", F.col("id") + 1))
        assert (previous_df.first().id, table.read().first().id) == (
            version,
            version + 1,
        )
    assert len(list((tmp_path / "numbers").iterdir())) == 2


def test_materialized_deletes_intermediate_tables_and_preserves_inputs(spark):
    input_df = files.materialize(spark.range(3))
    intermediate_dfs = []

    @files.materialized
    def double_rows(df, times):
        intermediate_dfs.append(
            double_rows(df, times - 1) if times > 1 else files.materialize(df)
        )
        return intermediate_dfs[-1].union(intermediate_dfs[-1])

    assert (double_rows(input_df, 3).count(), input_df.count()) == (24, 3)
    assert len(intermediate_dfs) == 3 and not any(
        files.exists(spark, path) for df in intermediate_dfs for path in df.inputFiles()
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_model_key_tests_compute_shared_models_once(spark, typical):
    input_file_names = {
        path.rpartition("/")[2]
        for path in JOBS["model_key_tests"](spark, typical).inputFiles()
    }
    assert not input_file_names & {
        "catalog_tracks.parquet",
        "chart_songs.parquet",
        "play_windows.parquet",
    }


class FakeSession:
    """Minimal SparkSession and SparkContext stub for testing shared directory resolution."""

    def __init__(self, master, **conf):
        self.master, self.conf, self.sparkContext, self.checkpoint_dir = (
            master,
            conf,
            self,
            None,
        )

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, folder):
        self.checkpoint_dir = folder


def test_shared_dir_must_be_configured_on_cluster():
    assert (
        files.get_shared_dir(
            FakeSession("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            files.get_shared_dir(FakeSession(master))
    local_session = FakeSession("local[2]")
    assert files.get_shared_dir(local_session) == local_session.checkpoint_dir
