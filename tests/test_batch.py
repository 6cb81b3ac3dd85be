"""Tests for the hourly batch pipeline: stage statuses, retries, failure handling and resuming."""

from __future__ import annotations

import math
from collections import Counter
from types import SimpleNamespace

import pytest
from tests.support import assert_same_rows, make_timestamp, read_table
from tunelake.plans import batch
from tunelake.plans.ingest import ENCODINGS
from tunelake.sources.lake import Lake
from tunelake.sources.tables import create_small_df


class StubPipeline:
    """Three-stage stub pipeline whose middle stage is a quality check that can be configured to raise or fail."""

    def __init__(self, lake):
        self.lake = lake
        self.calls = Counter()
        self.crashes = 0
        self.passes = True

    def stage(self, name):
        def run_stage(lake):
            self.calls[name] += 1
            if name == "check" and self.calls[name] <= self.crashes:
                raise OSError("made-up outage")
            return create_small_df(
                lake.spark, [(self.passes or name != "check",)], "passed boolean"
            )

        return batch.Stage(name, run_stage)

    def run(self, strict=False, run_id="trial"):
        stages = [self.stage(name) for name in ("load", "check", "publish")]
        run_id = run_id or batch.resolve_run_id(self.lake, stages, strict)
        summary_df = batch.run_stages(
            self.lake, stages, run_id, strict, retry_seconds=0
        )
        return [row.status for row in summary_df.orderBy("stage_no").collect()]


@pytest.fixture
def chain(spark, empty, warehouse):
    return StubPipeline(Lake(spark, empty, warehouse))


def test_crashed_stage_is_retried_twice(chain):
    chain.crashes = 2
    assert chain.run() == ["ok"] * 3
    assert chain.calls == {"load": 1, "check": 3, "publish": 1}


def test_restart_resumes_from_incomplete_stage(chain):
    chain.crashes = 3
    with pytest.raises(OSError):
        chain.run()
    assert chain.run() == ["ok"] * 3
    assert chain.calls == {"load": 1, "check": 4, "publish": 1}


@pytest.fixture
def set_clock(monkeypatch):
    return lambda time_str: monkeypatch.setattr(
        batch, "datetime", SimpleNamespace(now=lambda tz: make_timestamp(time_str))
    )


def test_restart_in_next_hour_resumes_interrupted_run(chain, set_clock):
    chain.crashes = 3
    set_clock("10:59")
    with pytest.raises(OSError):
        chain.run(run_id=None)
    set_clock("11:01")
    assert chain.run(run_id=None) == ["ok"] * 3
    assert chain.calls == {"load": 1, "check": 4, "publish": 1}
    for _ in range(2):
        chain.run(run_id=None)
    assert chain.calls == {"load": 2, "check": 5, "publish": 2}


def test_next_hour_reloads_after_failed_quality_check(chain, set_clock):
    chain.passes = False
    for time_str in ("10:00", "11:00"):
        set_clock(time_str)
        with pytest.raises(batch.QualityCheckError):
            chain.run(strict=True, run_id=None)
    assert chain.calls == {"load": 2, "check": 2}


def test_strict_run_fails_until_quality_check_passes(chain):
    chain.passes = False
    for _ in range(2):
        with pytest.raises(batch.QualityCheckError):
            chain.run(strict=True)
    assert chain.calls == {"load": 1, "check": 2}
    chain.passes = True
    assert chain.run(strict=True) == ["ok"] * 3


def test_non_strict_run_records_failure_and_continues(chain):
    chain.passes = False
    assert chain.run() == ["ok", "failed", "ok"]


def test_rejects_path_traversal_in_run_id(chain):
    with pytest.raises(ValueError, match="run id"):
        chain.run(run_id="x/../../marts")
