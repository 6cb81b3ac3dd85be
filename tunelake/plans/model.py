"""Warehouse models: named datasets with a layer and a build function."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tunelake.functions.times import utc_now
from tunelake.sources.files import materialize
from tunelake.sources.lake import Lake


@dataclass(frozen=True)
class Model:
    """A dataset that is published as a view and, if ``stored``, written as a table.

    ``stamp`` names an audit column for the write timestamp. ``key`` should be unique and non-null, and the
    ``required`` columns should be non-null; the key tests check both constraints.
    """

    layer: str
    name: str
    build: Callable[[Lake], DataFrame]
    stored: bool = False
    stamp: str | None = None
    key: str | None = None
    required: tuple[str, ...] = ()

    @property
    def view_name(self) -> str:
        """The name of the temporary view that exposes the published model to Spark SQL."""
        return f"{self.layer}_{self.name}"

    def is_stored_in(self, lake: Lake) -> bool:
        """Return whether the warehouse contains a fully written table for this model."""
        return (
            self.stored
            and lake.holds(self.layer, self.name)
            and lake.table(self.layer, self.name).is_complete()
        )

    def read(self, lake: Lake) -> DataFrame:
        """Read the stored table, falling back to the ``derive_once`` result and then to the lazy build plan."""
        if not self.is_stored_in(lake):
            return (
                lake.derived[self.name]
                if self.name in lake.derived
                else self.build(lake)
            )
        df = lake.table(self.layer, self.name).read()
        return df.drop(self.stamp) if self.stamp else df

    def derive_once(self, lake: Lake) -> None:
        """Unless the model is stored, materialize it to temporary storage for later reads through this ``lake``."""
        if not self.is_stored_in(lake):
            lake.derived[self.name] = materialize(self.build(lake))

    def register(self, lake: Lake) -> DataFrame:
        """Register the result of ``read`` as a temporary view without writing any data."""
        df = self.read(lake)
        df.createOrReplaceTempView(self.view_name)
        return df

    def publish(self, lake: Lake, df: DataFrame | None = None) -> DataFrame:
        """Rebuild the model (or use ``df``), overwrite its table if ``stored``, and register the view."""
        df = self.build(lake) if df is None else df
        if self.stored:
            output_df = df.withColumn(self.stamp, utc_now()) if self.stamp else df
            df = (
                lake.table(self.layer, self.name).replace(output_df).select(*df.columns)
            )
        df.createOrReplaceTempView(self.view_name)
        return df
