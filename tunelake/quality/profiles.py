"""Column profiling to inform quality rules, and drift detection for new deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tunelake.functions.numbers import is_finite
from tunelake.functions.text import quoted
from tunelake.operators.unions import union_all
from tunelake.plans.ingest import ENCODINGS, read_accepted_records
from tunelake.plans.staging import read_catalog_columns, clean_tracks
from tunelake.schemas import AUDIO_FEATURES
from tunelake.sources.files import checkpoint
from tunelake.sources.lake import Lake

PROFILED_TABLES = (*ENCODINGS, "play_windows", "play_events")
_DISTINCT_COUNT_RSD = 0.02

# Conventional thresholds for the population stability index (PSI).
MODERATE_DRIFT, MAJOR_DRIFT = 0.1, 0.25
_DECILES = [i / 10 for i in range(1, 10)]


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a non-empty DataFrame: null, blank and approximate distinct counts, and min/max.

    Min/max covers the finite values of numeric columns and the lengths of string columns.
    """

    def build_cell_sql(field: StructField) -> str:
        column = quoted(field.name)
        is_string = isinstance(field.dataType, StringType)
        number_expr = (
            f"double({column if isinstance(field.dataType, NumericType) else 'NULL'})"
        )
        text_expr = column if is_string else "string(NULL)"
        return f"struct(nvl2({column}, xxhash64({column}), NULL) AS hash, {number_expr} AS number, {text_expr} AS text)"

    # Unpivot to one row per cell so all columns share a few aggregates, keeping generated code small for wide tables.
    cells = df.select(
        F.posexplode(F.array(*[F.expr(build_cell_sql(field)) for field in df.schema]))
    ).select("pos", "col.*")
    finite_value = F.when(is_finite("number"), F.col("number"))
    stats = cells.groupBy("pos").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("hash")).alias("null_count"),
        F.count_if(F.trim("text") == "").alias("blank_count"),
        F.approx_count_distinct("hash", _DISTINCT_COUNT_RSD).alias("distinct_estimate"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.min(F.length("text")).alias("min_length"),
        F.max(F.length("text")).alias("max_length"),
    )
    return stats.select(F.get(F.lit(df.columns), "pos").alias("column_name"), "*").drop(
        "pos"
    )


def compute_population_stability(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature that has finite values in both datasets.

    Values are binned by the baseline's deciles. ``stability_index`` is the sum over bins of (q - p) ln(q / p),
    where p and q are the bin's proportions of ``baseline`` and ``current``. A bin that is empty in one dataset
    is smoothed to a count of 0.5. Scans ``baseline`` twice.
    """
    finite_values = {name: F.when(is_finite(name), F.col(name)) for name in features}
    deciles = baseline.agg(
        *[
            F.percentile_approx(finite_values[name], _DECILES).alias(name)
            for name in features
        ]
    ).first()
    bins = [
        _bin_index(finite_values[name], deciles[name] or [0.0]).alias(name)
        for name in features
    ]

    baseline_bins = baseline.select(F.lit(False).alias("is_new"), *bins)
    current_bins = current.select(F.lit(True), *bins)
    binned = (
        baseline_bins.union(current_bins)
        .unpivot("is_new", list(features), "feature", "bin")
        .dropna(subset="bin")
    )
    counts = binned.groupBy("feature", "bin").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    p, q = (
        F.try_divide(
            F.greatest(count_column, F.lit(0.5)),
            F.sum(count_column).over(Window.partitionBy("feature")),
        )
        for count_column in ("old", "new")
    )
    terms = counts.withColumn("term", (q - p) * F.log(q / p))
    psi_by_feature = terms.groupBy("feature").agg(
        F.sum("old").alias("baseline_rows"),
        F.sum("new").alias("new_rows"),
        F.sum("term").alias("stability_index"),
    )
    return psi_by_feature.dropna(subset="stability_index")


def column_profile(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tables: Sequence[str] = PROFILED_TABLES,
) -> DataFrame:
    """Profile every column of the raw tables, as a basis for writing quality rules."""
    lake = Lake(spark, source_dir, warehouse_dir)
    return union_all(
        profile_columns(lake.raw(table)).select(F.lit(table).alias("source_table"), "*")
        for table in tables
    )


def delivery_feature_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure audio feature drift between newly delivered tracks and the catalog the models were trained on.

    A ``drift`` of 'major' indicates an upstream change at the supplier or a need to retrain.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    records = read_accepted_records(lake, "catalog_tracks").select(
        "id", *AUDIO_FEATURES
    )
    baseline = checkpoint(
        read_catalog_columns(lake, *AUDIO_FEATURES).dropna(subset="track_id")
    )
    psi_by_feature = compute_population_stability(
        baseline, clean_tracks(records).dropna(subset="track_id"), AUDIO_FEATURES
    )
    psi = F.col("stability_index")
    drift = (
        F.when(psi < MODERATE_DRIFT, "none")
        .when(psi < MAJOR_DRIFT, "moderate")
        .otherwise("major")
    )
    return psi_by_feature.withColumn("drift", drift)


def _bin_index(value: Column, upper_bounds: Sequence[float]) -> Column:
    """Return the number of bounds less than ``value``, or null if ``value`` is null."""
    return F.when(
        value.isNotNull(),
        F.size(F.filter(F.lit(list(upper_bounds)), lambda bound: bound < value)),
    )
