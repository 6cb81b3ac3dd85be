"""Register warehouse tables and views under persistent names such as ``marts.dim_track``.

Relations are registered in the session catalog, and their definitions are stored in the ``ops/relations`` table.
A shared metastore makes them visible to every session; without one, call ``open_warehouse`` to register them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.functions.text import sql_string_literal
from tunelake.operators.unions import count_table_rows
from tunelake.plans.features import FEATURE_STORE, publish_features
from tunelake.plans.marts import STAR_SCHEMA, publish_layers
from tunelake.plans.views import build_staging_views
from tunelake.plans.windows import count_events_by_track_window
from tunelake.schemas import RAW_SCHEMAS, to_ddl
from tunelake.session import run_concurrently
from tunelake.sources.files import qualify_path
from tunelake.sources.lake import Lake
from tunelake.sources.tables import create_small_df

PUBLISHED_SOURCES = (
    "catalog_tracks",
    "historical_tracks",
    "chart_songs",
    "global_tracks",
    "artist_profiles",
    "play_events",
    "play_windows",
)

# The definition column holds the column DDL for a table and the SQL query for a view.
_RELATIONS_SCHEMA = "place int, schema_name string, relation_name string, kind string, definition string"
_RELATION_KINDS = {"EXTERNAL": "table", "VIEW": "view"}
_REPORT_SCHEMA = "schema_name string, relation_name string, kind string, rows_published bigint, rows_now bigint"


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Register the warehouse's published relations in the session catalog and return their names.

    No table data is read or rebuilt. Each table points to its current version, so call this again after a job
    replaces it. Raises ``RuntimeError`` if a name belongs to a managed table, since dropping it would delete its data.
    """
    lake = Lake(spark, warehouse_dir, warehouse_dir)
    names = []
    relations = sorted(
        lake.table("ops", "relations").read_or_empty(_RELATIONS_SCHEMA).collect()
    )
    for schema in {relation.schema_name for relation in relations}:
        # Use a separate location so that dropping the schema cannot delete the layer's directory and its tables.
        location = sql_string_literal(
            qualify_path(spark, lake.table("schemas", schema).path)
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
    for _, schema, relation, kind, definition in relations:
        names.append(name := f"{schema}.{relation}")
        if kind == "view":
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {definition}")
            continue
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise RuntimeError(
                    f"The name {name} is taken by something that the warehouse did not publish."
                )
            spark.sql(f"DROP TABLE {name}")
        location = sql_string_literal(
            qualify_path(spark, lake.table(schema, relation).location())
        )
        spark.sql(
            f"CREATE TABLE {name} ({definition}) USING parquet LOCATION {location}"
        )
    return names


def publish_relations(lake: Lake) -> list[str]:
    """Copy the sources to the raw layer, build marts and features, and register all relations in the catalog."""
    run_concurrently(
        lake.spark,
        lambda name: lake.table("raw", name).replace(
            lake.source(name).read(RAW_SCHEMAS[name])
        ),
        PUBLISHED_SOURCES,
    )
    publish_layers(lake)
    publish_features(lake)

    model_tables = [
        (model.layer, model.name)
        for model in (*STAR_SCHEMA, FEATURE_STORE)
        if model.layer in ("marts", "ml")
    ]
    tables = [*(("raw", name) for name in PUBLISHED_SOURCES), *model_tables]
    relations = [
        *(
            (*table, "table", to_ddl(lake.table(*table).read().schema))
            for table in tables
        ),
        *(
            ("staging", name, "view", query)
            for name, query in build_staging_views().items()
        ),
    ]
    indexed_relations = [(index, *relation) for index, relation in enumerate(relations)]
    lake.table("ops", "relations").replace(
        create_small_df(lake.spark, indexed_relations, _RELATIONS_SCHEMA)
    )
    return open_warehouse(lake.spark, lake.warehouse_dir)


def publish_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    append_counts: bool = True,
) -> DataFrame:
    """Publish the raw, staging, mart and feature layers to the catalog and count their rows from a new session.

    Staging models are views that reflect changes to the raw tables, while marts and features are snapshots. With
    ``append_counts``, window counts from the event table are then appended to ``raw.play_windows`` to simulate live
    data arriving between builds. The report lists each relation's row count before and after the append.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    published_counts = _count_relation_rows(spark, publish_relations(lake))
    if append_counts:
        window_counts = count_events_by_track_window(lake.raw("play_events"), "ts")
        window_counts.select(*RAW_SCHEMAS["play_windows"].names).write.insertInto(
            "raw.play_windows"
        )

    new_session = spark.newSession()
    report = [
        (
            *name.split("."),
            _RELATION_KINDS[new_session.catalog.getTable(name).tableType],
            published_counts[name],
            row_count,
        )
        for name, row_count in _count_relation_rows(
            new_session, open_warehouse(new_session, lake.warehouse_dir)
        ).items()
    ]
    return create_small_df(spark, report, _REPORT_SCHEMA)


def _count_relation_rows(spark: SparkSession, names: list[str]) -> dict[str, int]:
    return dict(count_table_rows({name: spark.table(name) for name in names}).collect())
