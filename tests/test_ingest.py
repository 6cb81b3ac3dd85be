"""Tests for CSV ingestion. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.plain_csv import clean_name, parse_delivery, parse_exports
from tests.support import (
    assert_same_rows,
    data_files,
    make_delivery,
    largest_task_share,
    read_table,
    to_sorted_rows,
    session_conf,
    write_tables,
)
from tunelake.plans import ingest
from tunelake.schemas import RAW_SCHEMAS
from tunelake.sources.lake import Lake


@pytest.fixture(params=["typical", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_load_matches_reference(spark, source, warehouse, job, reference_parser):
    summary_df = job(spark, source, warehouse)
    expected = []
    for dataset in ingest.ENCODINGS:
        files = reference_parser(source, dataset)
        failed_count = sum(not file.usable for file in files)
        records = [tuple(record.values()) for file in files for record in file.accepted]
        status = "missing" if not files else "error" if failed_count else "ok"
        expected.append(
            (
                dataset,
                len(files),
                failed_count,
                len(records),
                sum(file.rejected for file in files),
                status,
            )
        )
        if failed_count < len(files):
            assert_same_rows(Lake(spark, source, warehouse).raw(dataset), records)
    assert_same_rows(summary_df, expected)


def test_raw_tables_and_summary_match_reference_parser(spark, source, warehouse):
    assert_load_matches_reference(
        spark, source, warehouse, ingest.load_raw_files, parse_delivery
    )


@pytest.mark.parametrize("source", ["typical", "empty"], indirect=True)
def test_exports_match_reference_parser(spark, source, warehouse):
    assert_load_matches_reference(
        spark, source, warehouse, ingest.load_csv_exports, parse_exports
    )


@pytest.mark.usefixtures("large_scale_plans")
def test_exports_load_with_arbitrary_block_boundaries(
    spark, awkward, tmp_path, warehouse
):
    rng, blocks = random.Random(0), []
    files = [
        (file["dataset"], file["file_bytes"])
        for file in read_table(awkward, "landing_files")
    ]
    fuzz_tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "é", "x", "\\"]
    files += [
        (
            "catalog_tracks",
            ("id,name\n" + "".join(rng.choices(fuzz_tokens, k=300))).encode(),
        )
        for _ in range(40)
    ]
    for export_id, (dataset, content) in enumerate(files):
        while content:
            block_size = rng.choice([1, 2, 3, 50])
            block_id = 7 * len(blocks) - 1000
            blocks.append(
                dict(
                    block_id=block_id,
                    dataset=dataset,
                    export_id=export_id,
                    block_bytes=content[:block_size],
                )
            )
            content = content[block_size:]
    source = write_tables(
        tmp_path / "source", export_blocks=rng.sample(blocks, len(blocks))
    )
    assert_load_matches_reference(
        spark, source, warehouse, ingest.load_csv_exports, parse_exports
    )


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (ingest.load_catalog_files, "catalog_tracks"),
        (ingest.load_chart_files, "chart_songs"),
    ],
)
def test_single_dataset_loads_return_records_with_file_id(spark, source, job, dataset):
    files = parse_delivery(source, dataset)
    expected = [
        (file.details["file_id"], *record.values())
        for file in files
        for record in file.accepted
    ]
    assert_same_rows(job(spark, source), expected)


def test_header_audit_matches_reference_parser(spark, source):
    expected = []
    for dataset in ingest.ENCODINGS:
        for file in parse_delivery(source, dataset):
            name_counts = Counter(map(clean_name, file.header))
            for position, raw_name in enumerate(file.header, start=1):
                name = clean_name(raw_name)
                status = (
                    "repeated"
                    if name_counts[name] > 1
                    else "ok" if name in RAW_SCHEMAS[dataset].names else "unknown"
                )
                expected.append(
                    (file.details["file_id"], position, raw_name, name, status)
                )
    assert_same_rows(ingest.csv_header_audit(spark, source), expected)


@pytest.mark.usefixtures("large_scale_plans")
def test_capped_loads_stop_exactly_at_row_cap(spark, source):
    expected = []
    for dataset, row_caps in ingest.REDUCED_LOAD_LIMITS.items():
        files = parse_delivery(source, dataset)
        records = [
            (file.details["file_id"], record["id"])
            for file in files
            for record in file.accepted
        ]
        for row_cap in row_caps:
            loaded_records = records[:row_cap]
            expected.append(
                (
                    dataset,
                    row_cap,
                    len(records),
                    len(loaded_records),
                    *(loaded_records or [(None, None)])[-1],
                )
            )
    assert_same_rows(ingest.capped_load_summary(spark, source), expected)


def test_row_cap_applies_only_to_specified_dataset(spark, tmp_path, warehouse):
    files = [
        make_delivery(2, "catalog_tracks", "id\nc\nd"),
        make_delivery(1, "catalog_tracks", "id\nb\nx,y\na"),
        make_delivery(3, "artist_profiles", "id\n1\n2\n3\n4"),
    ]
    source = write_tables(tmp_path / "source", landing_files=files)
    summary_df = ingest.load_raw_files(
        spark, source, warehouse, row_caps={"catalog_tracks": 3}
    )
    assert_same_rows(
        Lake(spark, source, warehouse).raw("catalog_tracks").select("id"),
        [("a",), ("b",), ("c",)],
    )
    row_counts_df = summary_df.filter("files > 0").select("dataset", "rows_loaded")
    assert_same_rows(row_counts_df, [("catalog_tracks", 3), ("artist_profiles", 4)])


def test_quarantine_stores_reason_for_each_rejected_file_and_record(
    spark, tmp_path, warehouse
):
    contents = [b"", b"id\n\xff", 'id\n"open', "id,mood\n1,2", "id,ID\n1,2"]
    contents += ["id,tempo,explicit\na\nb,fast,\nc,,1\nd,7,TRUE"]
    files = [
        make_delivery(file_id, "catalog_tracks", content)
        for file_id, content in enumerate(contents)
    ]
    source = write_tables(tmp_path / "source", landing_files=files)
    assert_same_rows(
        ingest.load_catalog_files(spark, source, warehouse).select("id", "tempo"),
        [("d", 7.0)],
    )
    quarantined_df = (
        Lake(spark, source, warehouse)
        .table("quarantine", "catalog_tracks_delivery")
        .read()
    )
    assert_same_rows(
        quarantined_df.select("file_id", "record_no", "reason"),
        [
            (0, 0, "no_header"),
            (1, 0, "undecodable"),
            (2, 0, "unclosed_quote"),
            (3, 0, "unknown_column"),
            (4, 0, "repeated_column"),
            (5, 1, "wrong_field_count"),
            (5, 2, "bad_value:tempo"),
            (5, 3, "bad_value:explicit"),
        ],
    )


def test_long_quoted_fields_are_not_truncated(spark, tmp_path):
    title = 'la, "la"\r\n' * 100_000
    content = 'name,id\r\n"{}",5" disc\r\n'.format(title.replace('"', '""'))
    source = write_tables(
        tmp_path, landing_files=[make_delivery(1, "catalog_tracks", content)]
    )
    assert to_sorted_rows(
        ingest.load_catalog_files(spark, source).select("name", "id")
    ) == [(title, '5" disc')]


@pytest.mark.usefixtures("large_scale_plans")
def test_large_file_is_parsed_and_numbered_in_parallel(spark, tmp_path):
    lines = [f"t{number},{'la' * 200}" for number in range(12_000)]
    files = [
        make_delivery(2, "catalog_tracks", "\n".join(["id,name", *lines])),
        make_delivery(1, "catalog_tracks", "id\nfirst"),
    ]
    records_df = ingest.read_accepted_records(
        Lake(spark, write_tables(tmp_path, landing_files=files)), "catalog_tracks"
    )
    assert largest_task_share(records_df.select("id")) < 0.3
    limited_df = ingest.limit_records(records_df, 11_000).select("load_no", "id")
    assert_same_rows(
        limited_df,
        [(1, "first"), *((number + 2, f"t{number}") for number in range(10_999))],
    )
    assert largest_task_share(limited_df) < 0.3


def test_reload_overwrites_table_unless_delivery_is_invalid(spark, tmp_path, warehouse):
    valid_source = write_tables(
        tmp_path / "good",
        landing_files=[make_delivery(1, "chart_songs", b"Track\nCaf\xe9")],
    )
    invalid_source = write_tables(
        tmp_path / "bad", landing_files=[make_delivery(2, "chart_songs", "mood\nx")]
    )
    ingest.load_chart_files(spark, valid_source, warehouse)
    ingest.load_chart_files(spark, valid_source, warehouse)
    files_before = data_files(f"{warehouse}/raw")
    assert_same_rows(
        ingest.load_chart_files(spark, invalid_source, warehouse).select("track"),
        [("Café",)],
    )
    assert data_files(f"{warehouse}/raw") == files_before


def test_dataset_failure_does_not_block_other_datasets(
    spark, tmp_path, warehouse, monkeypatch
):
    original_load_delivered = ingest.load_delivered

    def fail_on_chart_songs(lake, dataset, *args):
        if dataset == "chart_songs":
            raise OSError("made-up storage failure")
        return original_load_delivered(lake, dataset, *args)

    monkeypatch.setattr(ingest, "load_delivered", fail_on_chart_songs)
    source = write_tables(
        tmp_path / "source",
        landing_files=[make_delivery(1, "artist_profiles", "id\na")],
    )
    status_by_dataset = dict(
        to_sorted_rows(
            ingest.load_raw_files(spark, source, warehouse).select("dataset", "status")
        )
    )
    assert (status_by_dataset["chart_songs"], status_by_dataset["artist_profiles"]) == (
        "error",
        "ok",
    )


def test_exports_map_columns_by_header_and_use_dataset_encoding(
    spark, tmp_path, warehouse
):
    exports = {
        "tracks 2024.csv": '\ufeffTempo (%),ID,Name\n7.5,a," Ночь, ""x""\ny"\n\n,b,\nfast,c,z\n1,d\n1,e,z,z'.encode(),
        "artist_profiles.csv": b"Fans,Name\r\n7.0,Caf\xe9\r\n",
        "chart_songs.csv": b"Track,Mood\nx,y\n",
        "global_tracks.csv": b"",
    }
    for name, content in exports.items():
        (tmp_path / name).write_bytes(content)
    options = {
        "file_names": {"catalog_tracks": "tracks 2024.csv"},
        "renames": {"fans": "followers"},
    }
    summary_df = ingest.load_csv_exports(spark, str(tmp_path), warehouse, **options)
    assert_same_rows(
        summary_df.drop("files", "files_failed"),
        [
            ("catalog_tracks", 2, 3, "ok"),
            ("artist_profiles", 1, 0, "ok"),
            ("chart_songs", 0, 0, "error"),
            ("global_tracks", 0, 0, "error"),
            ("historical_tracks", 0, 0, "missing"),
        ],
    )
    lake = Lake(spark, str(tmp_path), warehouse)
    tracks_df = lake.raw("catalog_tracks").select("id", "name", "tempo", "album")
    assert_same_rows(
        tracks_df, [("a", ' Ночь, "x"\ny', 7.5, None), ("b", None, None, None)]
    )
    assert_same_rows(
        lake.raw("artist_profiles").select("name", "followers"), [("Café", 7)]
    )
    assert not lake.holds("raw", "chart_songs")
    rejected_rows = to_sorted_rows(
        lake.table("quarantine", "catalog_tracks_export").read().drop("file")
    )
    assert {record.strip(): reason for record, reason in rejected_rows} == {
        "fast,c,z": "bad_value:tempo",
        "1,d": "wrong_field_count",
        "1,e,z,z": "wrong_field_count",
    }


@pytest.mark.usefixtures("large_scale_plans")
def test_export_with_multiline_fields_is_split_across_tasks(spark, tmp_path, warehouse):
    profiles = [(f"a{number}", f'é\r\n\n{number},""x""\n') for number in range(20_000)]
    lines = ["id,name", *(f'{artist_id},"{name}"' for artist_id, name in profiles)]
    (tmp_path / "artist_profiles.csv").write_bytes("\n".join(lines).encode("latin-1"))
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        ingest.load_csv_exports(spark, str(tmp_path), warehouse)
    loaded_df = (
        Lake(spark, str(tmp_path), warehouse)
        .raw("artist_profiles")
        .select("id", "name")
    )
    assert_same_rows(
        loaded_df,
        [(artist_id, name.replace('""', '"')) for artist_id, name in profiles],
    )
    # Each task that parsed records wrote one file, so rows per file equals rows per task.
    rows_by_task = Counter(to_sorted_rows(loaded_df.selectExpr("input_file_name()")))
    assert max(rows_by_task.values()) < 0.3 * len(profiles)


def test_export_part_files_are_parsed_with_their_own_headers(
    spark, tmp_path, warehouse
):
    (tmp_path / "artist_profiles.csv").mkdir()
    for part, content in enumerate(["id,name\n1,a", "name,id\nb,2"]):
        (tmp_path / "artist_profiles.csv" / f"{part}.csv").write_text(content)
    summary_df = ingest.load_csv_exports(spark, str(tmp_path), warehouse)
    assert_same_rows(
        summary_df.filter("status <> 'missing'"),
        [("artist_profiles", 2, 0, 2, 0, "ok")],
    )
    loaded_df = Lake(spark, tmp_path, warehouse).raw("artist_profiles")
    assert_same_rows(loaded_df.select("id", "name"), [("1", "a"), ("2", "b")])
