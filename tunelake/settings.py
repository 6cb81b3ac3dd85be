"""Deployment settings, read from the Spark session or the environment."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def get_setting(
    spark: SparkSession, name: str, default: str | None = None
) -> str | None:
    """Look up a dotted setting such as ``jdbc.url``.

    The Spark config key ``spark.tunelake.jdbc.url`` takes precedence, followed by the environment
    variable ``TUNELAKE_JDBC_URL``, then ``default``.
    """
    conf_value = spark.conf.get(f"spark.tunelake.{name}", None)
    if conf_value is not None:
        return conf_value
    return os.environ.get("TUNELAKE_" + name.replace(".", "_").upper(), default)
