"""Resumable hourly pipeline, from raw file ingestion to predictions."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.numbers import total
from tunelake.functions.times import utc_now
from tunelake.ml.scoring import publish_predictions
from tunelake.plans.features import publish_features
from tunelake.plans.ingest import load_datasets, load_delivered
from tunelake.plans.marts import publish_layers
from tunelake.plans.staging import ENRICHED_TRACKS, publish_enriched_tracks
from tunelake.quality.checks import run_key_tests, run_suite
from tunelake.sources.lake import Lake
from tunelake.sources.tables import create_small_df

log = logging.getLogger(__name__)

MAX_RETRIES = 2
_RECORD_SCHEMA = "stage string, row_count bigint, failed_checks int, status string"


class QualityCheckError(RuntimeError):
    """Raised when a data quality check fails in strict mode."""


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. Its row count is the sum of the column named by ``sizes``, or else its number of output rows.

    A stage whose output has a ``passed`` column is a quality check; its latest results are stored in ``ops/<name>``.
    """

    name: str
    run: Callable[[Lake], DataFrame]
    sizes: str | None = None

    def execute(self, lake: Lake) -> tuple[int, int]:
        """Run the stage and return its row count and number of failed checks."""
        df, failed_checks = self.run(lake), F.lit(0)
        if "passed" in df.columns:
            df = lake.table("ops", self.name).replace(df)
            failed_checks = F.count_if(~F.col("passed"))
        row_count = total(self.sizes) if self.sizes else F.count("*")
        return tuple(df.agg(row_count, failed_checks).first())


def _load_delivery(lake: Lake) -> DataFrame:
    return load_datasets(
        lake, lambda dataset: load_delivered(lake, dataset), raise_on_crash=True
    )


STAGES = (
    Stage("load_raw_files", _load_delivery, sizes="rows_loaded"),
    Stage("quality_raw_suite", lambda lake: run_suite(lake, "raw")),
    Stage("enrich_tracks", publish_enriched_tracks),
    Stage("quality_staging_suite", lambda lake: run_suite(lake, "staging")),
    Stage(
        "build_star_schema",
        lambda lake: publish_layers(lake, up_to_date=[ENRICHED_TRACKS]),
        sizes="row_count",
    ),
    Stage("model_key_tests", run_key_tests),
    Stage("quality_fact_suite", lambda lake: run_suite(lake, "marts")),
    Stage("feature_store", publish_features),
    Stage("score_tracks", publish_predictions),
)


def run_stages(
    lake: Lake, stages: Sequence[Stage], run_id: str, strict: bool, retry_seconds: float
) -> DataFrame:
    """Execute the ``stages`` not yet completed for ``run_id`` and return the run summary.

    Each completed stage writes a row to the summary table ``ops/batch_runs``, which also serves as
    the checkpoint for resuming an interrupted run.
    """
    if not re.fullmatch(r"[\w.-]+", run_id):
        raise ValueError(f"A run id names a folder, which {run_id!r} cannot.")
    run_partition = lake.table("ops", "batch_runs").partition(run_id=run_id)
    for stage_no, stage in enumerate(stages, start=1):
        stage_partition = run_partition.partition(stage_no=stage_no)
        if stage_partition.is_complete() and not (
            strict and stage_partition.read(_RECORD_SCHEMA).first().failed_checks
        ):
            log.info("Run %s already finished %s.", run_id, stage.name)
            continue
        row_count, failed_checks = _execute_with_retries(stage, lake, retry_seconds)
        record = (
            stage.name,
            row_count,
            failed_checks,
            "failed" if failed_checks else "ok",
        )
        stage_partition.overwrite(
            create_small_df(lake.spark, [record], _RECORD_SCHEMA).withColumn(
                "finished_at", utc_now()
            )
        )
        log.info(
            "Run %s finished %s: %d rows, %d failed checks.",
            run_id,
            stage.name,
            row_count,
            failed_checks,
        )
        if failed_checks and strict:
            results_path = lake.table("ops", stage.name).location()
            raise QualityCheckError(
                f"{failed_checks} checks of {stage.name} failed; see {results_path}."
            )
    summary = run_partition.read(f"{_RECORD_SCHEMA}, stage_no int")
    return summary.select(
        "stage_no", "stage", "row_count", "failed_checks", "status"
    ).orderBy("stage_no")


def resolve_run_id(lake: Lake, stages: Sequence[Stage], strict: bool) -> str:
    """Return the latest run's ID if it was interrupted, regardless of age, or else the current UTC hour.

    A strict run stopped by a failed check does not count as interrupted, because the next hourly run
    must load the corrected source files.
    """
    schema = f"{_RECORD_SCHEMA}, finished_at timestamp_ntz, run_id string, stage_no int"
    latest = (
        lake.table("ops", "batch_runs")
        .read_or_empty(schema)
        .orderBy(F.desc("finished_at"))
        .first()
    )
    if (
        latest
        and latest.stage_no < len(stages)
        and not (strict and latest.failed_checks)
    ):
        return latest.run_id
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H")


def hourly_batch_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_id: str | None = None,
    strict: bool = False,
    retry_seconds: float = 10.0,
) -> DataFrame:
    """Run the load, validation, modelling, testing and scoring stages, each reading the previous stage's output.

    Rerunning with the same ``run_id`` skips completed stages. By default, an interrupted run is resumed;
    otherwise the run for the current UTC hour is started. A stage that raises is retried up to twice. Failed
    checks are recorded; if ``strict``, the first stage with a failed check also raises ``QualityCheckError``.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    return run_stages(
        lake,
        STAGES,
        run_id or resolve_run_id(lake, STAGES, strict),
        strict,
        retry_seconds,
    )


def _execute_with_retries(
    stage: Stage, lake: Lake, retry_seconds: float
) -> tuple[int, int]:
    for _ in range(MAX_RETRIES):
        try:
            return stage.execute(lake)
        except Exception:
            log.exception(
                "%s crashed; trying again in %g seconds.", stage.name, retry_seconds
            )
            time.sleep(retry_seconds)
    return stage.execute(lake)
