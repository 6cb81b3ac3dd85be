"""Ingest CSV deliveries and exports into the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tunelake.functions.text import column_name
from tunelake.operators.ordered import with_preceding_sum
from tunelake.operators.skew import lookup_join
from tunelake.operators.unions import union_all
from tunelake.schemas import LONG, RAW_SCHEMAS
from tunelake.session import cached, run_concurrently
from tunelake.sources import csv_files
from tunelake.sources.csv_blocks import read_file_blocks
from tunelake.sources.csv_files import LATIN_1, UTF_8, is_accepted, is_file_row
from tunelake.sources.files import exists, materialize
from tunelake.sources.lake import Lake
from tunelake.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Datasets delivered as CSV, mapped to the encoding their supplier uses.
ENCODINGS = {
    "catalog_tracks": UTF_8,
    "historical_tracks": UTF_8,
    "global_tracks": UTF_8,
    "chart_songs": LATIN_1,
    "artist_profiles": LATIN_1,
}

# Row limits for the reduced loads: one for development environments and one for smoke tests.
REDUCED_LOAD_LIMITS = {
    "catalog_tracks": (300_000, 50),
    "historical_tracks": (100_000, 50),
}

_REPORT_SCHEMA = "dataset string, files bigint, files_failed bigint, rows_loaded bigint, rows_rejected bigint, status string"


class LoadReport(NamedTuple):
    """Load status and counts for one dataset. The counts are None if the load raised an exception."""

    dataset: str
    files: int | None = 0
    files_failed: int | None = 0
    rows_loaded: int | None = 0
    rows_rejected: int | None = 0
    status: str = "missing"


def read_delivered_records(lake: Lake, dataset: str) -> DataFrame:
    """Return the files and records delivered for ``dataset`` with their validation results; see ``parse_files``."""
    files = (
        lake.raw("landing_files").filter(F.col("dataset") == dataset).drop("dataset")
    )
    return csv_files.parse_files(files, RAW_SCHEMAS[dataset], ENCODINGS[dataset])


def read_accepted_records(lake: Lake, dataset: str) -> DataFrame:
    """Return the valid records delivered for ``dataset``, with ``file_id``, ``delivered_at`` and ``record_no``."""
    return (
        read_delivered_records(lake, dataset)
        .filter(is_accepted())
        .drop("file_name", "record", "reason")
    )


def limit_records(records: DataFrame, row_cap: int) -> DataFrame:
    """Return the first ``row_cap`` records ordered by file and record number, numbered in ``load_no``.

    Only the per-file record counts are ordered globally; ``orderBy().limit()`` would send all selected
    records through a single task.
    """
    offsets = with_preceding_sum(
        records.groupBy("file_id").count(), [], ["file_id"], F.col("count"), "load_no"
    )
    offsets_below_cap = offsets.filter(F.col("load_no") < row_cap).drop("count")
    candidates = lookup_join(records, offsets_below_cap, ["file_id"], "inner")
    indexed_df = with_preceding_sum(
        candidates, ["file_id"], ["record_no"], F.lit(1), "earlier"
    )
    numbered_df = indexed_df.withColumn(
        "load_no", F.col("load_no") + F.col("earlier") + 1
    ).drop("earlier")
    return numbered_df.filter(F.col("load_no") <= row_cap)


def load_delivered(lake: Lake, dataset: str, row_cap: int | None = None) -> LoadReport:
    """Overwrite a raw table with its valid delivered records, and its quarantine table with the rejected ones.

    The raw table is left unchanged if no valid file was delivered.
    """
    with cached(read_delivered_records(lake, dataset)) as records:
        report = _quarantine_and_report(
            lake, dataset, "delivery", records, ["file_id", "file_name", "record_no"]
        )
        if report.files_failed < report.files:
            valid_df = records.filter(is_accepted())
            if row_cap is not None and row_cap < report.rows_loaded:
                valid_df, report = limit_records(valid_df, row_cap), report._replace(
                    rows_loaded=row_cap
                )
            lake.table("raw", dataset).replace(
                valid_df.select(*_loaded_schema(dataset).names)
            )
    return report


def read_export_blocks(lake: Lake, dataset: str, file_name: str) -> list[DataFrame]:
    """Read a dataset's export blocks from the ``export_blocks`` table and ``file_name``, skipping missing sources."""
    block_dfs = []
    path = f"{lake.source_dir}/{file_name}"
    if lake.source("export_blocks").exists():
        blocks = lake.raw("export_blocks").filter(F.col("dataset") == dataset)
        block_dfs.append(
            blocks.selectExpr(
                "string(export_id) AS file", "block_id AS place", "block_bytes AS bytes"
            )
        )
    if exists(lake.spark, path):
        blocks = materialize(read_file_blocks(lake.spark, path))
        # Treat a zero-byte export as a file with no header rather than as a missing file.
        block_dfs.append(
            create_small_df(lake.spark, [(path, 0, b"")], blocks.schema)
            if blocks.isEmpty()
            else blocks
        )
    return [blocks for blocks in block_dfs if not blocks.isEmpty()]


def load_exports(
    lake: Lake, dataset: str, file_name: str, renames: Mapping[str, str]
) -> LoadReport:
    """Overwrite a raw table with the valid records from its exports and quarantine the rejected ones.

    The raw table is left unchanged if no export is valid.
    """
    block_dfs = read_export_blocks(lake, dataset, file_name)
    schema = RAW_SCHEMAS[dataset]
    if not block_dfs:
        return LoadReport(dataset)
    records = materialize(
        csv_files.parse_exports(
            union_all(block_dfs), schema, ENCODINGS[dataset], renames
        )
    )
    report = _quarantine_and_report(lake, dataset, "export", records, ["file"])
    if report.files_failed < report.files:
        lake.table("raw", dataset).replace(
            records.filter(is_accepted()).select(*schema.names)
        )
    return report


def load_datasets(
    lake: Lake, load: Callable[[str], LoadReport], raise_on_crash: bool = False
) -> DataFrame:
    """Run ``load`` for all datasets concurrently and write the load summary.

    A load that raises is reported as an error with null counts. With ``raise_on_crash``, the first
    exception is re-raised after all loads have finished.
    """
    errors = []

    def try_load(dataset: str) -> LoadReport:
        try:
            report = load(dataset)
        except Exception as exc:
            log.exception("Loading %s crashed.", dataset)
            errors.append(exc)
            return LoadReport(dataset, None, None, None, None, "error")
        log.info("%s", report)
        return report

    reports = create_small_df(
        lake.spark, run_concurrently(lake.spark, try_load, ENCODINGS), _REPORT_SCHEMA
    )
    summary = lake.table("ops", "load_summary").replace(reports)
    if errors and raise_on_crash:
        raise errors[0]
    return summary


def audit_headers(files: DataFrame) -> DataFrame:
    """Return one row per header field of the readable ``files``, with status 'ok', 'unknown' or 'repeated'."""

    def extract_header_fields(encoding: str) -> DataFrame:
        datasets = [dataset for dataset in ENCODINGS if ENCODINGS[dataset] == encoding]
        split_df = csv_files.split_files(
            files.filter(F.col("dataset").isin(datasets)), encoding
        )
        readable_df = split_df.filter(F.isnull("reason"))
        return readable_df.select(
            "file_id", "dataset", F.posexplode("header").alias("place", "raw_name")
        )

    fields = union_all(map(extract_header_fields, (UTF_8, LATIN_1)))
    known_columns = [
        f"{dataset}.{column}"
        for dataset in ENCODINGS
        for column in RAW_SCHEMAS[dataset].names
    ]
    status = (
        F.when(
            F.count("*").over(Window.partitionBy("file_id", "clean_name")) > 1,
            "repeated",
        )
        .when(F.concat_ws(".", "dataset", "clean_name").isin(known_columns), "ok")
        .otherwise("unknown")
    )
    return fields.withColumn("clean_name", column_name("raw_name")).select(
        "file_id",
        (F.col("place") + 1).alias("field_no"),
        "raw_name",
        "clean_name",
        status.alias("status"),
    )


def load_raw_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    row_caps: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite the raw tables with the suppliers' CSV files and summarize the loaded and rejected counts.

    Invalid files and records are quarantined with a rejection reason and do not fail the load.
    ``row_caps`` limits the given datasets to their first N records.
    """
    lake, row_caps = Lake(spark, source_dir, warehouse_dir), row_caps or {}
    return load_datasets(
        lake, lambda dataset: load_delivered(lake, dataset, row_caps.get(dataset))
    )


def load_csv_exports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_names: Mapping[str, str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load large CSV exports into typed raw tables, splitting each file across tasks, and report on each dataset.

    Exports are read from the ``export_blocks`` table and from the file or directory ``<dataset>.csv`` in the source
    directory; ``file_names`` overrides that name. ``renames`` maps headers to column names, for example
    ``{"year": "release_year"}``. As with deliveries, a file that is corrupt anywhere is rejected entirely.
    """
    lake, file_names = Lake(spark, source_dir, warehouse_dir), file_names or {}
    return load_datasets(
        lake,
        lambda dataset: load_exports(
            lake, dataset, file_names.get(dataset, f"{dataset}.csv"), renames or {}
        ),
    )


def load_catalog_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the delivered UTF-8 catalog files and return the raw catalog table."""
    return _load_and_read(Lake(spark, source_dir, warehouse_dir), "catalog_tracks")


def load_chart_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the delivered Latin-1 chart files and return the raw chart table, with chart fields as strings."""
    return _load_and_read(Lake(spark, source_dir, warehouse_dir), "chart_songs")


def capped_load_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    row_caps: Mapping[str, Sequence[int]] = REDUCED_LOAD_LIMITS,
) -> DataFrame:
    """Write row-limited copies of the two large track datasets and report each copy's row count and last record."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return union_all(
        run_concurrently(
            spark,
            lambda dataset: _load_reduced(lake, dataset, row_caps[dataset]),
            row_caps,
        )
    )


def csv_header_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every delivered header field with its normalized column name and whether it matches the schema."""
    return audit_headers(Lake(spark, source_dir, warehouse_dir).raw("landing_files"))


def _quarantine_and_report(
    lake: Lake,
    dataset: str,
    source_type: str,
    records: DataFrame,
    lineage_columns: Sequence[str],
) -> LoadReport:
    """Count the files and records, and quarantine the rejected ones with their ``lineage_columns``."""
    is_rejected = F.isnotnull("reason")
    file_count, files_failed, rows_accepted, rows_rejected = records.agg(
        F.count_if(is_file_row()),
        F.count_if(is_file_row() & is_rejected),
        F.count_if(is_accepted()),
        F.count_if(~is_file_row() & is_rejected),
    ).first()
    if file_count == 0:
        return LoadReport(dataset)
    lake.table("quarantine", f"{dataset}_{source_type}").replace(
        records.filter(is_rejected).select(*lineage_columns, "record", "reason")
    )
    return LoadReport(
        dataset,
        file_count,
        files_failed,
        rows_accepted,
        rows_rejected,
        "error" if files_failed else "ok",
    )


def _loaded_schema(dataset: str) -> StructType:
    return StructType([StructField("file_id", LONG), *RAW_SCHEMAS[dataset]])


def _load_and_read(lake: Lake, dataset: str) -> DataFrame:
    log.info("%s", load_delivered(lake, dataset))
    return lake.table("raw", dataset).read_or_empty(_loaded_schema(dataset))


def _load_reduced(lake: Lake, dataset: str, row_caps: Sequence[int]) -> DataFrame:
    summaries = []
    with cached(read_accepted_records(lake, dataset)) as records:
        rows_available = records.count()
        capped_df = limit_records(records, max(row_caps)).select(
            "load_no", *_loaded_schema(dataset).names
        )
        # Write the largest copy first so that each smaller one can be filtered from the previous one.
        for row_cap in sorted(set(row_caps), reverse=True):
            capped_df = lake.table("raw", f"{dataset}_first_{row_cap}").replace(
                capped_df.filter(F.col("load_no") <= row_cap)
            )
            summary = capped_df.agg(
                F.lit(dataset).alias("dataset"),
                F.lit(row_cap).cast(LONG).alias("row_cap"),
                F.lit(rows_available).cast(LONG).alias("rows_available"),
                F.count("*").alias("rows_loaded"),
                F.max("file_id").alias("last_file_id"),
                F.max_by("id", "load_no").alias("last_track_id"),
            )
            summaries.append(summary)
    return union_all(summaries)
