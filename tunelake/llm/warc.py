"""Write and read web pages as WARC 1.1 files (ISO 28500), with one gzip member per record.

An archive is a folder of ``.warc.gz`` files plus an index of each record's byte range. The index lets any number
of tasks read a single file in parallel.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm.rows import map_partition_rows, repartition_if_small
from tunelake.llm.storage import (
    INDEX_DIR,
    Folder,
    create_folder,
    split_into_files,
    resolve_folder,
)
from tunelake.session import get_shuffle_partitions

_INDEX_SCHEMA = "file string, record bigint, offset bigint, length bigint, page_id bigint, url string"
_GZIP_WBITS = 31
_END_OF_BLOCK = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_URL_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SCAN_BYTES = 1 << 14
_BYTES_PER_READ_TASK = 4 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    bytes_per_file: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write each row's ``page_id``, ``url`` and ``html`` as a resource record to a new folder at ``path``.

    Returns the index: each record's ``file``, ``record`` number within that file, ``offset``, ``length``, ``page_id``
    and ``url``. Duplicate rows are written as separate records, and empty input produces an archive with no WARC files.
    A null URL is written as ``about:invalid`` and null HTML as a record with no content; both are read back as null.
    Whitespace and non-ASCII characters in URLs are percent-encoded. Pages are never split across records, regardless
    of size. All other columns are ignored.
    """
    spark = pages.sparkSession
    folder = create_folder(pages.sparkSession, path)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        records = (
            (page, _serialize_record(page, warc_date, f"{partition_id}/{i}"))
            for i, page in enumerate(rows)
        )
        members = (
            (page, zlib.compress(record, compression_level, _GZIP_WBITS))
            for page, record in records
        )
        for stem, file_members in split_into_files(
            ((len(pair[1]), pair) for pair in members), bytes_per_file
        ):
            with folder.write(file_name := f"{stem}.warc.gz") as stream:
                for record_num, (page, member) in enumerate(file_members):
                    entry = {
                        "file": file_name,
                        "record": record_num,
                        "offset": stream.tell(),
                        "length": stream.write(member),
                    }
                    yield entry | {"page_id": page["page_id"], "url": page["url"]}

    columns = [
        F.col("page_id").cast("bigint"),
        *(F.make_valid_utf8(name).alias(name) for name in ("url", "html")),
    ]
    # Sort so that a retried task writes identical files.
    sorted_pages = (
        repartition_if_small(pages)
        .select(*columns)
        .sortWithinPartitions("page_id", "url", "html")
    )
    map_partition_rows(sorted_pages, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{path}/{INDEX_DIR}"
    )
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the archive at ``path``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/{INDEX_DIR}")


def index_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file``, ``record``, ``offset`` and ``length`` of each record in a folder of ``.warc.gz`` files.

    Use this for archives that have no index. Record boundaries can only be found by decompressing, so each file is
    streamed by a single task. A corrupt record and the rest of its file are indexed as one record.
    """
    listing = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc.gz")
    file_names = listing.select(F.substring_index("path", "/", -1).alias("file"))
    scan_partition = partial(_scan_record_offsets, folder=resolve_folder(spark, path))
    return map_partition_rows(
        file_names,
        scan_partition,
        "file string, record bigint, offset bigint, length bigint",
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` of every record. A checksum mismatch fails the job."""
    return map_partition_rows(
        partition_for_sequential_read(
            read_index(spark, path).select("file", "offset", "length")
        ),
        partial(_read_pages, folder=resolve_folder(spark, path)),
        "page_id bigint, url string, html string",
    )


def partition_for_sequential_read(byte_ranges: DataFrame) -> DataFrame:
    """Repartition by ``file`` and ``offset`` into splits of a few megabytes, sorted for sequential reads."""
    split_id = F.floor(F.col("offset") / _BYTES_PER_READ_TASK)
    num_partitions = get_shuffle_partitions(byte_ranges.sparkSession)
    return byte_ranges.repartition(
        num_partitions, "file", split_id
    ).sortWithinPartitions("file", "offset")


def _serialize_record(page: dict, warc_date: str, row_id: str) -> bytes:
    block = (page["html"] or "").encode()
    digest = base64.b32encode(hashlib.sha256(block).digest()).decode()
    url = (
        _PLACEHOLDER_URL
        if page["url"] is None
        else quote(page["url"], _URL_PUNCTUATION)
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {warc_date} {digest} {row_id}').urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": None if page["html"] is None else "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header_lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(header_lines).encode() + _END_OF_BLOCK + block + _END_OF_BLOCK


def _scan_record_offsets(files: Iterator[dict], folder: Folder) -> Iterator[dict]:
    for file_name in (row["file"] for row in files):
        with folder.open(file_name) as file:
            record_num = offset = 0
            while offset < file.size():
                end = _find_gzip_member_end(file, offset)
                yield {
                    "file": file_name,
                    "record": record_num,
                    "offset": offset,
                    "length": end - offset,
                }
                record_num, offset = record_num + 1, end


def _find_gzip_member_end(file: pa.NativeFile, offset: int) -> int:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        while not decompressor.eof and (chunk := file.read_at(_SCAN_BYTES, offset)):
            decompressor.decompress(chunk)
            offset += len(chunk)
    except zlib.error:
        return file.size()
    return offset - len(decompressor.unused_data)


def _read_pages(entries: Iterator[dict], folder: Folder) -> Iterator[dict]:
    for file_name, file_entries in groupby(entries, key=lambda entry: entry["file"]):
        with folder.open(file_name) as file:
            for entry in file_entries:
                record = zlib.decompress(
                    file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                )
                header, _, body = record.partition(_END_OF_BLOCK)
                fields = dict(
                    line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
                )
                yield {
                    "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
                    "url": (
                        None
                        if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
                        else fields["WARC-Target-URI"]
                    ),
                    "html": (
                        body[: int(fields["Content-Length"])].decode()
                        if "Content-Type" in fields
                        else None
                    ),
                }
