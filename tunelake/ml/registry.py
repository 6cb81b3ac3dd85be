"""Registry of versioned models and their training runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tunelake.functions.times import utc_now
from tunelake.sources.lake import Lake
from tunelake.sources.tables import create_small_df


class TrainingRun(NamedTuple):
    """Metadata logged for a training run. Metrics are computed on the test set and may be None."""

    parameters: Mapping[str, str]
    inputs: Sequence[str]
    train_rows: int
    test_rows: int
    metrics: Mapping[str, float | None]


_RUN_SCHEMA = (
    "parameters map<string, string>, inputs array<string>, train_rows bigint, test_rows bigint,"
    " metrics map<string, double>"
)


class ModelRegistry:
    """Append-only store of models (``ml/models``) and runs (``ml/model_runs``), partitioned by name and version.

    A run is logged only after its model is saved, and only logged versions are visible. A training run
    that fails partway through therefore never becomes the latest version.
    """

    def __init__(self, lake: Lake):
        self._models = lake.table("ml", "models")
        self._runs = lake.table("ml", "model_runs")

    def register(self, name: str, model: PipelineModel, run: TrainingRun) -> int:
        """Save ``model`` as a new version, log its run and return the version number."""
        existing_versions = self._models.partition(model=name).partition_values(
            "version"
        )
        version = max(map(int, existing_versions), default=0) + 1
        model.save(self.path(name, version))
        run_df = create_small_df(self._runs.spark, [run], _RUN_SCHEMA).withColumn(
            "trained_at", utc_now()
        )
        self._runs.partition(model=name, version=version).overwrite(run_df)
        return version

    def path(self, name: str, version: int) -> str:
        """Return the path where a model version is saved in MLlib's native format."""
        return self._models.partition(model=name, version=version).path

    def versions(self, name: str) -> list[int]:
        """Return the successfully logged versions of a model, oldest first."""
        return sorted(
            map(
                int,
                self._runs.partition(model=name).partition_values(
                    "version", holding="_SUCCESS"
                ),
            )
        )

    def load(self, name: str, version: int | None = None) -> PipelineModel | None:
        """Load a model version, defaulting to the latest. Return None if the model has never been trained."""
        version = version or max(self.versions(name), default=None)
        return None if version is None else PipelineModel.load(self.path(name, version))

    def runs(self) -> DataFrame:
        """Return all logged training runs."""
        return self._runs.read_or_empty(
            f"{_RUN_SCHEMA}, trained_at timestamp_ntz, model string, version int"
        )
