"""Synthetic source tables for tests, far dirtier than real data.

Values are sampled from small pools, so nulls, ties, duplicate keys, hot keys and boundary values are common.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from tunelake.plans.ingest import ENCODINGS
from tunelake.schemas import AUDIO_FEATURES, CHART_METRIC_TYPES, RAW_SCHEMAS

TRACK_IDS = [None, "", "T1", *(["hot"] * 20), *(f"t{i}" for i in range(60))]
TITLES = [
    None,
    "",
    " ",
    "Song",
    " SONG ",
    "Sóng",
    "Ночь",
    "ночь",
    "😀",
    "～",
    'Say "hi",\nok',
    "a-b",
    "a",
]
ARTISTS = [
    None,
    "",
    "A",
    " a ",
    "B",
    "Éa",
    "éA",
    "c",
    "b-c",
    *(f"artist {i}" for i in range(25)),
]
GENRES = [None, "", " ", "pop", "Pop", "pop, rock", "rock,,POP , pop", "jazz"]
NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "7",
    " 7 ",
    "7.0",
    "2.5",
    "3.5",
    "-2.5",
    "1,234",
    "1e3",
    "+.5",
    "5.",
    "3000000000",
]
NUMBERS += [
    "99999999999999999999",
    "NaN",
    "Infinity",
    "1e999",
    "1e-99999999",
    "1d",
    "0x10",
    "7\n",
    "70",
    "0",
    "1 2",
]
DATES = [
    None,
    "",
    "1999",
    "1999-07",
    "1999-07-04",
    "0000",
    "0001-01-01",
    "2019-02-30",
    "unknown",
    " 1999",
    "1999-7",
]
DATES += ["2024-03-10", "2025-12-30", "2025-12-31", "19", "1999-07-04T00", "1582-10-10"]
USER_IDS = [None, "", "U1", *(["bot"] * 6), *(f"u{i}" for i in range(8))]
EVENT_TYPES = [None, "PLAY", "pause", "share", "skip", "like", "like", *(["play"] * 6)]

# Daylight saving time starts in North America on this night.
BASE_TIME = datetime(2024, 3, 9, 22)


def build(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        name: [_random_record(rng, name) for _ in range(160)] for name in ENCODINGS
    }
    for name, rows in tables.items():
        columns = RAW_SCHEMAS[name].names
        for row in rng.sample(rows, 60):
            changed_column = rng.choice(columns)
            rows += [
                row,
                {**row, changed_column: _random_record(rng, name)[changed_column]},
            ]
    return {
        **tables,
        "play_windows": [_random_window(rng) for _ in range(600)],
        "play_events": [_random_stored_event(rng, i) for i in range(900)]
        + _repeated_play_events(),
        "play_messages": [_random_message(rng, i) for i in rng.sample(range(900), 900)],
        "landing_files": [
            _file(rng, file_id) for file_id in rng.sample(range(-5, 200), 70)
        ],
        "quality_rules": [_random_rule(rng, rule_id) for rule_id in range(70)],
    }


def _random_artist_list(rng: random.Random) -> str | None:
    names = [
        rng.choice(ARTISTS[:9] if rng.random() < 0.4 else ARTISTS)
        for _ in range(rng.choice([1, 1, 1, 2, 3]))
    ]
    return None if None in names else ",".join(names)


def _random_record(rng: random.Random, table: str) -> dict:
    def random_value(name: str, data_type: str) -> object:
        if name in AUDIO_FEATURES:
            scale = {"tempo": 260, "loudness": -62}.get(name, 1.05)
            edge_values = [None, 0.0, 1.0, 120.0, -0.1, math.nan, math.inf, -math.inf]
            return (
                rng.choice(edge_values)
                if rng.random() < 0.08
                else round(rng.random() * scale, 3)
            )
        is_numeric = name in CHART_METRIC_TYPES or name.endswith(
            ("number", "popularity", "followers", "tracks")
        )
        if data_type == "string" and is_numeric:
            return rng.choice(NUMBERS)
        pools_by_column = {
            "id": TRACK_IDS,
            "track_id": TRACK_IDS,
            "name": ARTISTS if table == "artist_profiles" else TITLES,
            "artist": ARTISTS[:9],
            "artist_name": ARTISTS,
            "artists": [_random_artist_list(rng)],
            "genres": GENRES,
            "artist_genres": GENRES,
            "release_date": DATES,
            "release_year": [None, 0, -5, 1999, 2000, 2009, 2024],
            "duration_ms": [None, 0, -1, 1000, 200_000, 200_000],
        }
        pools_by_type = {
            "string": TITLES,
            "boolean": [None, True, False],
            "double": [None, 3.5, math.nan],
        }
        return rng.choice(
            pools_by_column.get(name)
            or pools_by_type.get(data_type)
            or [None, 0, 1, 50, 69, 70, 100]
        )

    return {
        field.name: random_value(field.name, field.dataType.simpleString())
        for field in RAW_SCHEMAS[table]
    }


def _random_window(rng: random.Random) -> dict:
    start = BASE_TIME + timedelta(
        days=rng.choice([0, 0, -1, -29, -30, -31, -60]), minutes=30 * rng.randrange(12)
    )
    return {
        "window_start": None if rng.random() < 0.05 else start,
        "window_end": None if rng.random() < 0.05 else start + timedelta(minutes=5),
        "track_id": rng.choice([*TRACK_IDS, "unknown"]),
        **{
            f"{event_type}_count": rng.choice([None, 0, 1, 5, 2**31 - 1])
            for event_type in ("play", "skip", "like")
        },
    }


def _random_event(rng: random.Random) -> dict:
    return {
        "user_id": rng.choice(USER_IDS),
        "track_id": rng.choice([*TRACK_IDS[:3], *TRACK_IDS[15:35], "unknown"]),
        "event_type": rng.choice(EVENT_TYPES),
        "duration_played": rng.choice([None, -1, 0, 30, 200, 2**31 - 1]),
        "device_type": rng.choice([None, "mobile", "Mobile", "tablet"]),
        "country": rng.choice([None, "", " ", "US", "us ", "DE"]),
    }


def _random_jitter(rng: random.Random) -> timedelta:
    return timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))


def _random_stored_event(rng: random.Random, index: int) -> dict:
    event_time = (
        BASE_TIME
        + timedelta(
            days=rng.choice([0, 0, 1, 7, 21, 31]), minutes=10 * rng.randrange(40)
        )
        + _random_jitter(rng)
    )
    return {
        "event_id": f"e{index}",
        **_random_event(rng),
        "ts": None if rng.random() < 0.03 else event_time,
    }


def _repeated_play_events() -> list[dict]:
    play_event = {
        "user_id": "loop",
        "track_id": "t1",
        "event_type": "play",
        "ts": BASE_TIME,
    }
    return [{"event_id": f"again{i}", **play_event} for i in range(10)]


def _random_message(rng: random.Random, index: int) -> dict:
    arrived_at = BASE_TIME + timedelta(minutes=5 * (index // 10))
    event_time = (
        arrived_at
        - timedelta(minutes=rng.choice([0, 0, 0, 0, 5, 10, 15, 200]))
        + _random_jitter(rng)
    )
    offset_hours, tz_suffix = rng.choice(
        [(0, "+00:00"), (0, "Z"), (0, ""), (5.5, "+05:30"), (-8, "-08:00")]
    )
    event = {
        "event_id": rng.choice(
            [None, *(f"e{rng.randrange(700, 1500)}" for _ in range(9))]
        ),
        **_random_event(rng),
    }
    event["ts"] = (event_time + timedelta(hours=offset_hours)).isoformat() + tz_suffix
    if rng.random() < 0.15:
        event[rng.choice(list(event))] = rng.choice(
            [None, 5, 1.5, "5", True, [1], 2**31, "2024-02-30T00:00:00Z"]
        )
    payload = json.dumps(event).encode()
    malformed_payloads = [
        None,
        b"",
        b"42",
        b"{}",
        b"null",
        b"\xff\xfe",
        payload[:-1],
        payload + b" x",
        payload + payload,
        b"[" + payload + b"]",
    ]
    return {
        "msg_offset": index // 3,
        "msg_shard": index % 3,
        "msg_value": rng.choice(malformed_payloads) if rng.random() < 0.08 else payload,
        "arrived_at": arrived_at,
    }


def _file(rng: random.Random, file_id: int) -> dict:
    dataset = rng.choice([*ENCODINGS, "catalog_tracks"])
    columns = RAW_SCHEMAS[dataset].names
    columns = rng.sample(columns, len(columns) - rng.choice([0, 0, 1]))
    extra_columns = rng.choice([[]] * 12 + [["surprise"], [columns[0].upper()], [""]])
    format_header = rng.choice(
        [str, str.upper, lambda name: f" {name.replace('_', ' ').title()} (%)"]
    )

    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows(
        [[]] * rng.randrange(2) + [[*map(format_header, columns), *extra_columns]]
    )
    for _ in range(rng.randrange(14)):
        record = _random_record(rng, dataset)
        fields = [record[name] for name in columns] + extra_columns
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice([*NUMBERS, "TRUE", "yes"])
        writer.writerows(
            rng.choice(
                [[fields]] * 8
                + [[fields, fields], [fields[1:]], [fields + ["x"]], [[]]]
            )
        )
    content = buffer.getvalue().encode(ENCODINGS[dataset], "replace")
    corrupted_variants = [
        b"",
        b"\r\n\n",
        content + b'x,"cut',
        content + b"\xe9",
        content.rstrip(),
        b"\xef\xbb\xbf" + content,
    ]
    return {
        "file_id": file_id,
        "dataset": "lyrics" if rng.random() < 0.03 else dataset,
        "file_name": f"{file_id}.csv",
        "delivered_at": BASE_TIME + timedelta(hours=rng.randrange(3)),
        "file_bytes": rng.choice(corrupted_variants) if rng.random() < 0.3 else content,
    }


def _random_rule(rng: random.Random, rule_id: int) -> dict:
    table = rng.choice(
        ["historical_tracks", "artist_profiles", "play_events"] * 3 + ["catalog_tracks"]
    )
    rule_types = [
        "row_count",
        "column_exists",
        "column_type",
        "not_null",
        "between",
        "between",
        "unique",
        "Unique",
    ]
    return {
        "rule_id": rule_id,
        "target_table": table,
        "rule_type": rng.choice(rule_types),
        "target_column": rng.choice(
            [None, "ID", "a.`b", *RAW_SCHEMAS[table].names * 2]
        ),
        "min_value": rng.choice([None, 0.0, 0.5, 280.0]),
        "max_value": rng.choice([None, 1.0, 280.0]),
        "mostly": rng.choice([None, 0.0, 0.5, 0.9]),
        "expected_type": rng.choice([None, "string", "int", "double", "timestamp_ntz"]),
    }
