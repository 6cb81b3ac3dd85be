"""Fixity checks that compare the replicas of a WARC archive using Merkle trees.

One tree is built per file and replica. Leaves hash byte ranges, record nodes hash their leaves, and each higher node
hashes a run of consecutive records in offset order. Replicas with matching roots are identical. Otherwise, the audit
descends only into mismatched nodes until it reaches the corrupt ranges.

Trees are built level by level in Spark, so no task holds more than ``fanout`` nodes of a file, regardless of its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.rows import map_partition_rows
from tunelake.llm.storage import Folder, resolve_folder
from tunelake.llm.warc import partition_for_sequential_read
from tunelake.operators.skew import lookup_join
from tunelake.sources.files import materialize

_RECORDS_SCHEMA = (
    "replica string, file string, node bigint, "
    "leaves array<struct<start: bigint, end: bigint, held: bigint, digest: binary>>"
)
# Domain separation: distinct hash prefixes prevent a leaf from being mistaken for an inner node (RFC 6962).
_LEAF, _INNER = b"\x00", b"\x01"
_NODE_KEY = ["file", "node"]


def audit_replicas(
    index: DataFrame,
    replicas: Mapping[str, str],
    range_bytes: int = 4096,
    fanout: int = 32,
) -> DataFrame:
    """Find corrupt byte ranges in the ``replicas`` (name to folder path) of the archive described by ``index``.

    Each row is a range, ``start`` to ``end``, of at most ``range_bytes`` where a ``replica`` differs from the majority,
    with its ``file``, ``record`` and ``fault``: 'altered', 'missing' for a truncated or absent file, or 'appended' for
    bytes after the last record, which are reported as a single range with a null record. ``repair_from`` names a
    replica with the correct bytes, or is null if none has them. Missing bytes are excluded from the majority vote.
    Ties, including any disagreement between just two replicas, go to the replica listed first.

    Returns no rows if the replicas are intact or the index is empty. Index rows are deduplicated, rows with a null
    ``file``, ``record``, ``offset`` or ``length`` are ignored, and no other column is read.
    """
    if len(replicas) < 2 or fanout < 2:
        raise ValueError(
            "An audit needs at least two replicas and a fanout of at least two."
        )
    levels = build_merkle_trees(index, replicas, range_bytes, fanout)
    mismatched_records = lookup_join(
        levels[0], find_mismatched_nodes(levels, fanout)[-1], _NODE_KEY, "left_semi"
    )
    return _find_corrupt_ranges(mismatched_records, list(replicas))


def build_merkle_trees(
    index: DataFrame, replicas: Mapping[str, str], range_bytes: int, fanout: int
) -> list[DataFrame]:
    """Return the materialized tree levels, from records to roots, with ``replica``, ``file``, ``node`` and ``digest``.

    Every byte of every replica is read once. Node ``n`` is a child of node ``n // fanout`` in the next level.
    """
    records = (
        index.select("file", F.col("record").alias("node"), "offset", "length")
        .dropna()
        .distinct()
    )
    # Add a tail node with a null length to each file to cover any bytes after its last record.
    tails = records.groupBy("file").agg(
        (F.max("node") + 1).alias("node"),
        F.max(F.col("offset") + F.col("length")).alias("offset"),
    )
    ranges = partition_for_sequential_read(
        records.unionByName(tails, allowMissingColumns=True)
    )
    folders = {
        name: resolve_folder(index.sparkSession, path)
        for name, path in replicas.items()
    }
    hashed = map_partition_rows(
        ranges,
        partial(_hash_records, folders=folders, step=range_bytes),
        _RECORDS_SCHEMA,
    )
    levels = [
        materialize(
            hashed.withColumn("digest", _inner_node_digest(F.col("leaves.digest")))
        )
    ]

    max_node = levels[0].agg(F.max("node")).first()[0] or 0
    while max_node:
        child_digests = F.sort_array(F.collect_list(F.struct("node", "digest")))[
            "digest"
        ]
        by_parent = levels[-1].groupBy(
            "replica", "file", F.expr(f"node div {fanout}").alias("parent")
        )
        level = by_parent.agg(
            _inner_node_digest(child_digests).alias("digest")
        ).withColumnRenamed("parent", "node")
        levels.append(materialize(level))
        max_node //= fanout
    return levels


def find_mismatched_nodes(levels: Sequence[DataFrame], fanout: int) -> list[DataFrame]:
    """Return each ``file`` and ``node`` whose digest differs between replicas, per level from the roots down."""
    frontiers = []
    for level in reversed(levels):
        if frontiers:
            first_child = F.col("node") * fanout
            children = frontiers[-1].withColumn(
                "node", F.explode(F.sequence(first_child, first_child + fanout - 1))
            )
            level = lookup_join(level, children, _NODE_KEY, "left_semi")
        compared = level.groupBy(*_NODE_KEY).agg(
            (F.min("digest") != F.max("digest")).alias("differs")
        )
        frontiers.append(materialize(compared.filter("differs").select(*_NODE_KEY)))
    return frontiers


def _inner_node_digest(child_digests: Column) -> Column:
    return F.unhex(
        F.sha2(
            F.unhex(
                F.concat_ws("", F.lit(_INNER.hex()), F.transform(child_digests, F.hex))
            ),
            256,
        )
    )


def _find_corrupt_ranges(records: DataFrame, replicas: list[str]) -> DataFrame:
    is_tail = F.isnull("end")
    is_complete = is_tail | (F.col("held") == F.col("end") - F.col("start"))
    leaves = records.select("replica", *_NODE_KEY, F.inline("leaves")).withColumn(
        "is_whole", is_complete
    )
    with_votes = leaves.withColumn(
        "votes", F.count("*").over(Window.partitionBy(*_NODE_KEY, "start", "digest"))
    )
    replica_order = F.array_position(F.lit(replicas), F.col("replica"))
    priority_window = Window.partitionBy(*_NODE_KEY, "start").orderBy(
        F.desc("is_whole"), F.desc("votes"), replica_order
    )
    with_reference = with_votes.withColumn(
        "right",
        F.first(F.struct("replica", "held", "digest", "is_whole")).over(
            priority_window
        ),
    )
    is_missing = ~F.col("is_whole") | (F.col("held") < F.col("right.held"))
    fault = F.when(is_missing, "missing").when(is_tail, "appended").otherwise("altered")
    return with_reference.filter(
        is_missing | (F.col("digest") != F.col("right.digest"))
    ).select(
        "replica",
        "file",
        F.when(~is_tail, F.col("node")).alias("record"),
        "start",
        F.coalesce("end", F.col("start") + F.greatest("held", "right.held")).alias(
            "end"
        ),
        fault.alias("fault"),
        F.when(F.col("right.is_whole"), F.col("right.replica")).alias("repair_from"),
    )


def _hash_records(
    entries: Iterator[dict], folders: Mapping[str, Folder], step: int
) -> Iterator[dict]:
    for filename, records in groupby(entries, key=lambda entry: entry["file"]):
        with ExitStack() as stack:
            replica_files = {
                replica: stack.enter_context(_open_or_empty(folder, filename))
                for replica, folder in folders.items()
            }
            for record in records:
                end = (
                    None
                    if record["length"] is None
                    else record["offset"] + record["length"]
                )
                bounds = (
                    [record["offset"], None]
                    if end is None
                    else [*range(record["offset"], end, step), end]
                )
                for replica, file in replica_files.items():
                    leaves = [
                        _hash_leaf(replica, file, start, stop, step)
                        for start, stop in pairwise(bounds)
                    ]
                    yield {
                        "replica": replica,
                        "file": filename,
                        "node": record["node"],
                        "leaves": leaves,
                    }


def _open_or_empty(folder: Folder, filename: str) -> pa.NativeFile:
    try:
        return folder.open(filename)
    except FileNotFoundError:
        return pa.BufferReader(b"")


def _hash_leaf(
    replica: str, file: pa.NativeFile, start: int, end: int | None, step: int
) -> dict:
    """Hash a range's start offset and the bytes available in it. If ``end`` is None, read to the end of the file."""
    digest = hashlib.sha256(_LEAF + start.to_bytes(8, "big"))
    stop = file.size() if end is None else min(end, file.size())
    for offset in range(start, stop, step):
        digest.update(file.read_at(min(step, stop - offset), offset))
    if end is not None and stop < end:
        # Salt with the replica name so that digests still differ when every replica is missing the same bytes.
        digest.update(f"missing from {replica}".encode())
    return {
        "start": start,
        "end": end,
        "held": max(stop - start, 0),
        "digest": digest.digest(),
    }
