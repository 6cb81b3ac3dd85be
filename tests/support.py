"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tunelake.schemas import RAW_SCHEMAS


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write raw table rows to a single Parquet file, filling missing columns with null."""
    unknown_columns = {column for row in rows for column in row} - set(
        RAW_SCHEMAS[table_name].names
    )
    assert not unknown_columns, unknown_columns
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all raw tables to a source directory. Unspecified tables are written empty."""
    assert set(tables) <= set(RAW_SCHEMAS)
    for table_name in RAW_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_table(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def run_sql(source_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB after loading the source tables it references."""
    with duckdb.connect() as connection:
        # Copy the data into DuckDB because Parquet statistics exclude NaN and would mislead its optimizer.
        for path in Path(source_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", query):
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def make_timestamp(time_str: str) -> datetime:
    """Parse a full ISO timestamp, or a time of day such as '10:05' on 2024-04-22."""
    return datetime.fromisoformat(
        time_str if "-" in time_str else f"2024-04-22T{time_str}"
    )


def make_message(
    offset: int, arrival_time: str, event_time: str, **fields: object
) -> dict:
    """Build a synthetic bus message containing a valid event."""
    event = {
        "event_id": f"e{offset}",
        "user_id": "u",
        "track_id": "t",
        "event_type": "play",
        **fields,
    }
    payload = json.dumps(
        {**event, "ts": make_timestamp(event_time).isoformat() + "+00:00"}
    ).encode()
    return {
        "msg_shard": 0,
        "msg_offset": offset,
        "msg_value": payload,
        "arrived_at": make_timestamp(arrival_time),
    }


def make_delivery(
    file_id: int, dataset: str, content: bytes | str, delivery_time: str = "10:00"
) -> dict:
    """Build a row for the landing_files table."""
    return {
        "file_id": file_id,
        "dataset": dataset,
        "file_name": f"{dataset}-{file_id}.csv",
        "delivered_at": make_timestamp(delivery_time),
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of all Parquet files under a directory. Spark uses new file names on every write."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        repr(non_floats),
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
