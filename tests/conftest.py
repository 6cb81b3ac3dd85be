"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward_tables
from tests.support import session_conf, write_tables
from tunelake.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has a fractional UTC offset and observes DST, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session("tunelake-tests", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def large_scale_plans(spark):
    """Force large-scale query plans on small tables: no broadcast joins, salted hot keys and many range partitions."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.tunelake.skew.min_rows": "2",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture
def forgetful_executors(spark, monkeypatch):
    """Simulate losing all executors by dropping all shuffle output and cached blocks before every action."""
    jsc = spark.sparkContext._jsc

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            spark_env = jsc.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return action(*args, **kwargs)

        return wrapper

    df_class = type(spark.range(1))
    for name in ("collect", "count", "isEmpty", "checkpoint", "toArrow"):
        monkeypatch.setattr(df_class, name, with_executor_loss(getattr(df_class, name)))
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )
