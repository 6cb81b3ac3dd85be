"""Ad hoc Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelake.plans.publishing import open_warehouse
from tunelake.plans.warehouse import MODELS
from tunelake.schemas import RAW_SCHEMAS
from tunelake.sources.lake import Lake


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run a SQL statement with raw tables and models available as ``<layer>_<name>``, e.g. ``marts_dim_track``.

    Only tables referenced in the statement are registered, so the others need not exist. In a published
    warehouse, persistent names such as ``marts.dim_track`` also work.
    """
    if lake.holds("ops", "relations"):
        open_warehouse(lake.spark, lake.warehouse_dir)
    live_table_readers = {"play_events": lake.events, "play_windows": lake.window_log}
    for name in RAW_SCHEMAS:
        if f"raw_{name}" in statement.lower():
            df = (
                live_table_readers[name]()
                if name in live_table_readers
                else lake.raw(name)
            )
            df.createOrReplaceTempView(f"raw_{name}")
    for model in MODELS.values():
        if model.view_name in statement.lower():
            model.register(lake)
    return lake.spark.sql(statement)
