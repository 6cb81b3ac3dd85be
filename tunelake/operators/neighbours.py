"""Approximate k-nearest-neighbour self-join for low-dimensional vectors.

Points that are close on a Z-order curve are close in space. Points are sorted along several such curves,
each with a different random rotation and shift, and each point is compared only with the surrounding
block of points (based on Zhang, Li and Jestes, "Efficient parallel kNN joins for large data in
MapReduce", 2012). Sorting adapts to any density, so the block size stays fixed even when most points are
identical, and the work is linear in the number of points.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_TASK = 64 << 20
# Number of consecutive query points that share a block, sized so their distances fit in the CPU cache.
_POINTS_PER_BLOCK = 64


def find_nearest_neighbours(
    points: DataFrame,
    count: int,
    curves: int = 8,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``count`` approximate nearest neighbours per point.

    The output columns are ``id``, ``place`` (rank), ``neighbour`` and the exact Euclidean ``distance``.
    ``points`` must have a unique ``id`` and a ``vector`` of roughly standardised doubles, and is scanned
    more than once. Increasing ``curves`` or ``block_size`` improves recall.
    """
    id_type = points.schema["id"].dataType.simpleString()
    num_partitions = _estimate_task_count(points, count, curves, block_size)

    projected = points.select("id", "vector").mapInArrow(
        partial(_project_onto_curves, curves=curves, seed=seed),
        f"id {id_type}, vector binary, curve int, position binary",
    )
    sort_cols = ["curve", "position", "id"]
    candidates = (
        projected.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("position")
        .mapInArrow(
            partial(_search_curves, count=count, block_size=block_size),
            f"id {id_type}, found array<struct<distance: double, neighbour: {id_type}>>",
        )
    )
    # A point's candidate lists come from different tasks, so map-side aggregation would not help.
    return _merge_candidates(candidates.repartition(num_partitions, "id"), count)


def _estimate_task_count(
    points: DataFrame, count: int, curves: int, block_size: int
) -> int:
    """Estimate the tasks needed to keep all cores busy and cap either shuffle at about ``_BYTES_PER_TASK`` per task."""
    id_bytes = F.octet_length(F.col("id").cast("string")).cast("bigint")
    # Each point is shuffled twice per curve: with its vector and position, then with its neighbour list.
    row_bytes = id_bytes + F.greatest(
        (8 + 4) * F.size("vector"), count * (8 + id_bytes)
    )
    ((num_points, curve_bytes),) = points.agg(F.count("*"), F.sum(row_bytes)).collect()
    parallelism = min(
        points.sparkSession.sparkContext.defaultParallelism, num_points // block_size
    )
    return max(1, parallelism, math.ceil((curve_bytes or 0) * curves / _BYTES_PER_TASK))


def _merge_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Merge each point's ``found`` lists. There is one per curve, so the collected array is bounded in size."""
    # The maximum distance in any full list is an upper bound for the top ``count``; use the tightest bound.
    max_distance = F.min(
        F.when(F.size("found") == count, F.array_max("found.distance"))
    )
    points = candidates.groupBy("id").agg(
        F.flatten(F.collect_list("found")).alias("found"), max_distance.alias("reach")
    )
    pruned = F.filter(
        "found",
        lambda candidate: F.isnull("reach") | (candidate["distance"] <= F.col("reach")),
    )
    ranked = points.select(
        "id", F.posexplode(F.slice(F.sort_array(F.array_distinct(pruned)), 1, count))
    )
    return ranked.select(
        "id", (F.col("pos") + 1).alias("place"), "col.neighbour", "col.distance"
    )


def _project_onto_curves(
    batches: Iterator[pa.RecordBatch], curves: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        packed = _pack_rows_as_binary(vectors)
        for curve in range(curves):
            positions = _pack_rows_as_binary(
                _compute_z_order(vectors, np.random.default_rng([seed, curve]))
            )
            columns = [
                batch["id"],
                packed,
                pa.array(np.full(len(batch), curve, np.int32)),
                positions,
            ]
            yield pa.record_batch(columns, ["id", "vector", "curve", "position"])


def _compute_z_order(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return each vector's Z-order value as a row of bytes, after a random rotation and shift."""
    num_points, num_dims = vectors.shape
    rotation, _ = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))
    # Map all values, including outliers, into (0, 0.5), then add a random shift that keeps them below 1.
    scaled = (
        np.arctan(vectors @ rotation / 4) / (2 * np.pi)
        + 0.25
        + rng.uniform(0, 0.49, num_dims)
    )
    bits = np.unpackbits((scaled * 2.0**32).astype(">u4").view(np.uint8)).reshape(
        num_points, num_dims, 32
    )
    return np.packbits(bits.transpose(0, 2, 1).ravel()).reshape(num_points, -1)


def _pack_rows_as_binary(matrix: np.ndarray) -> pa.Array:
    rows = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def _search_curves(
    batches: Iterator[pa.RecordBatch], count: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["curve"].to_numpy())) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            if end - start > 1:
                yield _search_run(
                    batch.slice(start, end - start),
                    min(count, end - start - 1),
                    block_size,
                )


def _search_run(run: pa.RecordBatch, count: int, block_size: int) -> pa.RecordBatch:
    """Find ``count`` nearest neighbours for each point in a run of consecutive points on one curve."""
    vectors = np.frombuffer(
        b"".join(run["vector"].to_numpy(zero_copy_only=False))
    ).reshape(len(run), -1)
    block_size = min(len(run), max(block_size, _POINTS_PER_BLOCK + count))
    nearest = np.empty((len(run), count), np.int64)
    for query_start in range(0, len(run), _POINTS_PER_BLOCK):
        query_idx = np.arange(
            query_start, min(query_start + _POINTS_PER_BLOCK, len(run))
        )
        start = np.clip(
            query_start - (block_size - len(query_idx)) // 2, 0, len(run) - block_size
        )
        nearest[query_idx] = start + _find_nearest_in_block(
            vectors[start : start + block_size], query_idx - start, count
        )

    distances = np.linalg.norm(vectors[nearest] - vectors[:, None], axis=2)
    neighbours = pa.StructArray.from_arrays(
        [distances.ravel(), run["id"].take(nearest.ravel())], ["distance", "neighbour"]
    )
    offsets = pa.array(np.arange(len(run) + 1) * count, pa.int32())
    return pa.record_batch(
        [run["id"], pa.ListArray.from_arrays(offsets, neighbours)], ["id", "found"]
    )


def _find_nearest_in_block(
    block: np.ndarray, query_idx: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` nearest rows of ``block`` for each query row, excluding itself."""
    centred = block - block[query_idx[len(query_idx) // 2]]
    # Squared distance minus the query's squared norm, which is constant per row and does not affect ranking.
    distance_scores = -2 * centred[query_idx] @ centred.T + np.einsum(
        "ij,ij->i", centred, centred
    )
    selected_idx = [query_idx]
    for _ in range(count):
        distance_scores[np.arange(len(query_idx)), selected_idx[-1]] = np.inf
        selected_idx.append(distance_scores.argmin(axis=1))
    return np.column_stack(selected_idx[1:])
