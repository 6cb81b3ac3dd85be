"""Fuzz tests comparing the CSV and JSON readers with Python's parsers on randomly corrupted synthetic inputs."""

from __future__ import annotations

import json
import random

from tests.plain_csv import parse_delivery
from tests.support import assert_same_rows, make_delivery, write_tables
from tunelake.plans.ingest import read_delivered_records
from tunelake.sources.csv_files import is_accepted, is_file_row
from tunelake.sources.lake import Lake
from tunelake.sources.messages import decode_messages
from tunelake.sources.tables import create_small_df


def test_csv_reader_matches_python_parser(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a",
        "é",
        "7",
        " ",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\x00",
        "\x85",
    ]
    csv_texts = [
        "name,genres\n" + "".join(rng.choices(fragments, k=rng.randrange(14)))
        for _ in range(5000)
    ]
    files = [
        make_delivery(file_id, "artist_profiles", csv_text.encode("latin-1"))
        for file_id, csv_text in enumerate(csv_texts)
    ]
    source_dir = write_tables(tmp_path, landing_files=files)
    expected = parse_delivery(source_dir, "artist_profiles")

    records_df = read_delivered_records(Lake(spark, source_dir), "artist_profiles")
    assert_same_rows(
        records_df.filter(is_file_row()).selectExpr("file_id", "reason IS NULL"),
        [(file_id, file.usable) for file_id, file in enumerate(expected)],
    )
    assert_same_rows(
        records_df.filter(is_accepted()).select("file_id", "name", "genres"),
        [
            (file_id, row["name"], row["genres"])
            for file_id, file in enumerate(expected)
            for row in file.accepted
        ],
    )


def test_json_decoder_matches_python_parser(spark):
    rng = random.Random(0)
    valid_json = '{"user_id": "u\\"é", "duration_played": 17, "client": {"tags": [1.5, null]}, "country": null}'
    fragments = ["", *"{}[]\",:\\ \t\n0-e.x'/", "true", '{"a": 1}', '"\\u00e9"']

    def generate_mutated_json() -> str:
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 1, 2, 5]) :]
            )
        return text

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = {generate_mutated_json() for _ in range(20_000)}
    decoded_df = decode_messages(
        create_small_df(spark, [(text.encode(),) for text in texts], "msg_value binary")
    )
    actual_df = decoded_df.selectExpr("string(msg_value)", "reason <> 'malformed'")
    assert_same_rows(actual_df, [(text, is_json_object(text)) for text in texts])
