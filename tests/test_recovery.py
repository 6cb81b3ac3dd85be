"""Test that jobs return the same rows when all executor state is lost between steps."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import assert_same_rows, run_sql
from tunelake.jobs import JOBS
from tunelake.specs import build_spec_query


@pytest.mark.usefixtures("forgetful_executors")
def test_executor_state_loss_forces_recomputation(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("1\n2\n")
    numbers_df = (
        spark.read.csv(str(path), "number int", mode="FAILFAST")
        .repartition(2)
        .persist()
    )
    assert numbers_df.count() == 2
    # Deliberately corrupt the file. The next count fails only if Spark recomputes from the source.
    path.write_text("x\ny\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        numbers_df.count()
    numbers_df.unpersist()


@pytest.mark.usefixtures("forgetful_executors", "large_scale_plans")
@pytest.mark.parametrize(
    "name",
    [
        "daily_plays_increment",
        "stream_window_upsert",
        "late_event_audit",
        "next_track_transitions",
        "recording_identity_groups",
        "artist_influence_rank",
    ],
)
def test_results_match_spec_after_executor_state_loss(spark, awkward, name):
    assert_same_rows(
        JOBS[name](spark, awkward), run_sql(awkward, build_spec_query(name))
    )
