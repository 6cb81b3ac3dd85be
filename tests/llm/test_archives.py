"""Tests for WARC archives and their fixity audit, using synthetic pages and simulated file corruption."""

from __future__ import annotations

import gzip
import re
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import assert_same_rows
from tunelake.llm import fixity
from tunelake.llm.warc import index_files, read_archive, read_index, write_archive
from tunelake.sources.tables import create_small_df

CAPTURED_AT = datetime(2024, 4, 22, 12, tzinfo=UTC)
PAGES = [
    (None, None, None),
    (-1, "", ""),
    (1, "http://a.example/", "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    *[(2, "http://b.example/?q=%20", "<p>twice</p>")] * 2,
    (3, "http://long.example/", LONG_TEXT),
    *[
        (page_id, f"http://{page_id}.example/", generate_text(page_id, 50))
        for page_id in range(10, 210)
    ],
]


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("archives") / "primary"
    write_archive(
        with_conflicting_columns(make_pages_df(spark, PAGES)).coalesce(1),
        str(path),
        CAPTURED_AT,
        bytes_per_file=30_000,
    )
    return path


@pytest.fixture
def mirror(archive, tmp_path) -> Path:
    return shutil.copytree(archive, tmp_path / "mirror")


@pytest.fixture(scope="module")
def index(spark, archive):
    return read_index(spark, str(archive))


def corrupt_byte(path: Path, offset: int) -> None:
    content = bytearray(path.read_bytes())
    content[offset] ^= 1
    path.write_bytes(content)


def run_audit(index, **replicas):
    replica_dirs = {name: str(path) for name, path in replicas.items()}
    return fixity.audit_replicas(index, replica_dirs, range_bytes=1000, fanout=4)


def test_pages_round_trip(spark, archive):
    assert_same_rows(read_archive(spark, str(archive)), PAGES)


def test_files_are_standard_gzipped_warc(archive):
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive.glob("*.warc.gz")
    )
    record_ids = set()
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
        assert b"WARC-Date: 2024-04-22T12:00:00Z" in header
        record_ids.add(re.search(rb"WARC-Record-ID: <urn:uuid:(.+)>", header)[1])
        content = rest[int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4 :]
    assert len(record_ids) == len(PAGES)


def test_rebuilds_index_from_files_up_to_first_corrupt_record(spark, index, mirror):
    ranges_df = index.drop("page_id", "url")
    assert_same_rows(index_files(spark, str(mirror)), ranges_df)
    corrupt_record = ranges_df.filter("record = 20").first()
    corrupt_byte(mirror / corrupt_record.file, corrupt_record.offset + 30)
    last_rows = (
        index_files(spark, str(mirror))
        .filter(f"file = '{corrupt_record.file}'")
        .orderBy("record")
        .tail(1)
    )
    assert_same_rows(
        last_rows,
        [
            (
                *corrupt_record[:3],
                (mirror / corrupt_record.file).stat().st_size - corrupt_record.offset,
            )
        ],
    )


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    write_archive(
        make_pages_df(spark, [(1, "http://é/ \r\nPage-ID: 2", "x")]),
        str(tmp_path / "archive"),
        CAPTURED_AT,
    )
    assert_same_rows(
        read_archive(spark, str(tmp_path / "archive")),
        [(1, "http://%C3%A9/%20%0D%0APage-ID:%202", "x")],
    )


def test_intact_replicas_pass_audit(index, archive, mirror):
    dirty_index_df = index.union(index).unionByName(
        index.select("file"), allowMissingColumns=True
    )
    assert run_audit(
        dirty_index_df.withColumn("node", dirty_index_df.url),
        primary=archive,
        mirror=mirror,
    ).isEmpty()


def test_locates_bit_flip_by_descending_one_merkle_branch(index, archive, mirror):
    record = index.filter("page_id = 3").first()
    corrupt_byte(mirror / record.file, record.offset + 54_321)
    start = record.offset + 54_000
    expected_fault = (
        "mirror",
        record.file,
        record.record,
        start,
        start + 1000,
        "altered",
        "primary",
    )
    assert_same_rows(run_audit(index, primary=archive, mirror=mirror), [expected_fault])

    levels = fixity.build_merkle_trees(
        index,
        {"primary": str(archive), "mirror": str(mirror)},
        range_bytes=1000,
        fanout=4,
    )
    assert [
        frontier.count() for frontier in fixity.find_mismatched_nodes(levels, 4)
    ] == [1] * len(levels) and len(levels) > 3


@pytest.mark.usefixtures("large_scale_plans")
def test_majority_vote_detects_truncated_appended_and_deleted_files(
    index, archive, tmp_path
):
    _, truncated_file, appended_file, deleted_file, *_ = sorted(
        path.name for path in archive.glob("*.warc.gz")
    )
    bad_replica = shutil.copytree(
        archive, tmp_path / "bad", ignore=shutil.ignore_patterns(deleted_file)
    )
    (bad_replica / truncated_file).write_bytes(
        (archive / truncated_file).read_bytes()[:-1]
    )
    (bad_replica / appended_file).write_bytes(
        (archive / appended_file).read_bytes() + b"junk"
    )

    records = index.selectExpr("file", "record", "offset", "offset + length").collect()
    missing_records = [
        max(row for row in records if row.file == truncated_file),
        *(row for row in records if row.file == deleted_file),
    ]
    original_size = (archive / appended_file).stat().st_size
    expected = [("bad", *record, "missing", "b") for record in missing_records]
    expected.append(
        ("bad", appended_file, None, original_size, original_size + 4, "appended", "b")
    )
    assert_same_rows(run_audit(index, bad=bad_replica, b=archive, c=archive), expected)


def test_missing_replica_is_never_a_repair_source(index, archive, tmp_path):
    result_columns = ["replica", "fault", "repair_from"]
    first_missing_df = run_audit(index, first=tmp_path / "gone", second=archive)
    assert_same_rows(
        first_missing_df.select(*result_columns).distinct(),
        [("first", "missing", "second")],
    )
    both_missing_df = run_audit(
        index, first=tmp_path / "gone", second=tmp_path / "gone"
    )
    assert_same_rows(
        both_missing_df.select(*result_columns).distinct(),
        [("first", "missing", None), ("second", "missing", None)],
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    index = write_archive(make_pages_df(spark, []), path, CAPTURED_AT)
    assert (
        read_archive(spark, path).isEmpty()
        and run_audit(index, one=path, other=path).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, PAGES), path, CAPTURED_AT)
