"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_same_rows, make_message, write_table, write_tables
from tunelake import cli
from tunelake.jobs import FAILURE_CONDITIONS, JOBS, STREAM_JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
    assert set(FAILURE_CONDITIONS) <= set(JOBS) and len(STREAM_JOBS) == 9


def test_options_are_derived_from_job_parameters():
    def parse_command(command):
        return cli.build_parser().parse_args([*command.split(), "--source", "anywhere"])

    assert parse_command(
        "window_counts_backfill --days 2024-04-01 2024-04-03"
    ).days == [date(2024, 4, 1), date(2024, 4, 3)]
    assert parse_command('load_raw_files --row-caps {"catalog_tracks":5}').row_caps == {
        "catalog_tracks": 5
    }
    assert parse_command("hourly_batch_run --strict --run-id a").strict
    assert not parse_command("score_tracks --no-train-missing").train_missing


def test_writes_result_to_output_path(spark, typical, tmp_path):
    output_dir = str(tmp_path / "trending")
    assert (
        cli.main(
            [
                "trending_tracks",
                "--source",
                typical,
                "--count",
                "3",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 3


@pytest.mark.parametrize(
    ("line", "status"),
    [
        ("quality_gate", 1),
        ("quality_gate --suites marts", 0),
        ("model_key_tests", 1),
        ("stream_health_monitor", 1),
        ("stream_health_monitor --as-of 2024-04-22T02:00+02:00", 0),
        ("hourly_batch_run --strict", 1),
    ],
)
def test_quality_checks_set_exit_status(typical, line, status):
    assert cli.main([*line.split(), "--source", typical]) == status


def test_follow_command_streams_from_directory(spark, empty, tmp_path, warehouse):
    write_table(
        tmp_path / "topic" / "1.parquet",
        "play_messages",
        [make_message(1, "10:00", "10:00")],
    )
    args = [
        "follow",
        "trending_tracks",
        "--folder",
        f"{tmp_path}/topic",
        "--checkpoint",
        f"{tmp_path}/progress",
    ]
    assert cli.main([*args, "--once", "--source", empty, "--warehouse", warehouse]) == 0
    assert spark.read.parquet(f"{warehouse}/live/trending_tracks").count() == 4


def test_sql_command_queries_raw_tables_and_models(spark, tmp_path):
    events = [
        {"event_id": str(i), "track_id": track_id}
        for i, track_id in enumerate(["a", "a", "b", None])
    ]
    source_dir = write_tables(
        tmp_path / "source",
        catalog_tracks=[{"id": "a", "release_year": 1999}],
        play_events=events,
    )
    query = "SELECT decade, count(*) AS n FROM raw_play_events JOIN MARTS_DIM_TRACK USING (track_id) GROUP BY 1"
    assert (
        cli.main(
            ["sql", query, "--source", source_dir, "--output", f"{tmp_path}/answer"]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), [(1990, 2)])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
