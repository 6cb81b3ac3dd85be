"""Path-based Parquet tables with idempotent overwrites."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.sources import files

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_MARKER_PREFIX = "_VERSION_"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a job report, without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of a partition column in ``df`` as strings, one per partition directory."""
    return [
        value
        for (value,) in df.select(column)
        .distinct()
        .select(F.col(column).cast("string"))
        .collect()
    ]


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path``.

    Data is stored directly under ``path`` unless the table is written with ``replace``, which alternates between
    two subdirectories. The one with the higher version marker holds the current data.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def location(self) -> str:
        """Return the directory containing the table's current data files."""
        _, version_dir = self._latest_version()
        return f"{self.path}/{version_dir}" if version_dir else self.path

    def is_complete(self) -> bool:
        """Return whether a full write of the table has completed, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.location()}/_SUCCESS")

    def partition(self, **values: object) -> Table:
        """Return a single partition directory as a ``Table``."""
        folders = [f"{column}={value}" for column, value in values.items()]
        return Table(self.spark, "/".join([self.location(), *folders]))

    def partition_values(self, column: str, holding: str | None = None) -> list[str]:
        """List the first partition column's values, optionally only for partitions containing the path ``holding``."""
        pattern = f"{column}=*/{holding}" if holding else f"{column}=*"
        matches = files.glob_paths(self.spark, self.location(), pattern)
        return [path.split("/")[0].removeprefix(f"{column}=") for path in matches]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table, inferring the schema from its files if none is given."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(schema)
            if self.exists()
            else create_small_df(self.spark, [], schema)
        )

    def read_partitions(
        self, schema: StructType | str, folders: Iterable[str]
    ) -> DataFrame:
        """Read specific existing partitions, such as ``day=2024-04-22``, without listing files in the others."""
        location = self.location()
        paths = [f"{location}/{folder}" for folder in folders]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", location).parquet(*paths)
        )

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), rebalance: bool = True
    ) -> DataFrame:
        """Replace the table's contents with ``df``, which may read from this table, and return the new contents.

        The old version stays current until the write completes, and stays readable until the next ``replace``.
        With ``rebalance=False`` there is no shuffle, and each task writes one file per partition.
        """
        version, current_dir = self._latest_version()
        staging = Table(
            self.spark,
            f"{self.path}/{'version-b' if current_dir == 'version-a' else 'version-a'}",
        )
        staging.overwrite(df, partition_by, rebalance)
        files.write_marker(
            self.spark, f"{staging.path}/{_VERSION_MARKER_PREFIX}{version + 1}"
        )
        return staging.read(df.schema).select(*df.columns)

    def overwrite(
        self, df: DataFrame, partition_by: Sequence[str] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the path in place. Use for a single partition, or when the old data is no longer needed."""
        writer = _build_writer(df, partition_by, rebalance).option(
            "partitionOverwriteMode", "static"
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to an unpartitioned table without modifying existing files."""
        df.write.mode("append").parquet(self.location())

    def replace_partitions(
        self, df: DataFrame, partition_by: Sequence[str], rebalance: bool = True
    ) -> None:
        """Overwrite only the partitions present in ``df``, which may read from this table."""
        _build_writer(df, partition_by, rebalance).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.location())

    def _latest_version(self) -> tuple[int, str | None]:
        markers = files.glob_paths(
            self.spark, self.path, f"version-{{a,b}}/{_VERSION_MARKER_PREFIX}*"
        )
        versions = [
            (int(marker.partition(_VERSION_MARKER_PREFIX)[2]), marker.partition("/")[0])
            for marker in markers
        ]
        return max(versions, default=(0, None))


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], rebalance: bool
) -> DataFrameWriter:
    if partition_by and rebalance:
        # Unlike repartition, rebalance splits skewed partitions across tasks and coalesces small ones.
        df = df.hint("rebalance", *partition_by)
    return df.write.mode("overwrite").partitionBy(*partition_by)
