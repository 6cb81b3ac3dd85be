"""Shared helpers for corpus operators: row keys and Arrow batching of texts for NumPy kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelake.functions.text import quoted
from tunelake.llm.arrays import slice_by_size
from tunelake.operators.sizing import estimate_size_bytes

# Texts are processed in batches that fit in the CPU cache. Only a single text above this size needs more memory.
MAX_BATCH_BYTES = 1 << 19
ROW_KEY = ["id", "version"]
NULL_ID_SENTINEL = 2**63 - 1

_BYTES_PER_SMALL_TASK = 1 << 20
_ROWS_PER_BATCH = 512


def whole_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which distinguish documents even with duplicate or null ids.

    A null id is replaced with ``NULL_ID_SENTINEL`` so that it sorts last.
    """
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(F.isnull("doc_id"), "text").alias("version"),
    ]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for Spark to split, so that expensive work uses multiple cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = estimate_size_bytes(df) // _BYTES_PER_SMALL_TASK
    return (
        df.repartition(min(num_tasks, num_cores))
        if 1 < num_tasks < 2 * num_cores
        else df
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes of ``text``, keeping each text intact."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def add_arrow_columns(
    df: DataFrame,
    kernel: Callable[..., Mapping[str, object]],
    schema: str,
    inputs: Sequence[Column] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to batches of texts, without a shuffle.

    The kernel receives one Arrow array per column in ``inputs``, which defaults to ``whole_text()``. The first input
    must be a string or binary column without nulls. No other columns are sent to Python.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(columns[0]).to_numpy(), MAX_BATCH_BYTES)
        batches = [
            pa.record_batch(
                kernel(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in slices
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result_struct = F.arrow_udf(apply_kernel, spark_schema)(*(inputs or [whole_text()]))
    output_names = {name.lower() for name in spark_schema.names}
    passthrough_columns = [
        quoted(name) for name in df.columns if name.lower() not in output_names
    ]
    # Emit the columns through a generator so that filter pushdown cannot evaluate the UDF a second time.
    return df.select(*passthrough_columns, F.inline(F.array(result_struct)))


def map_partition_rows(
    df: DataFrame, convert: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``convert``, for record-by-record file processing."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + _ROWS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        converted = iter(
            convert(row for batch_slice in slices for row in batch_slice.to_pylist())
        )
        while output_rows := list(islice(converted, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(convert_partition, schema)
