"""Reference implementation of the ingestion rules using Python's csv module, for validating the Spark jobs."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from decimal import Decimal

from tests.support import read_table
from tunelake.plans.ingest import ENCODINGS
from tunelake.schemas import RAW_SCHEMAS


@dataclass
class ParsedFile:
    details: dict
    header: list[str] = field(default_factory=list)
    usable: bool = False
    accepted: list[dict] = field(default_factory=list)
    rejected: int = 0


def clean_name(raw: str) -> str:
    return "_".join(re.findall("[a-z0-9]+", raw.lower()))


def parse_delivery(source_dir: str, dataset: str) -> list[ParsedFile]:
    files = sorted(
        read_table(source_dir, "landing_files"), key=lambda file: file["file_id"]
    )
    return [_parse(file) for file in files if file["dataset"] == dataset]


def parse_exports(source_dir: str, dataset: str) -> list[ParsedFile]:
    bytes_by_export = defaultdict(bytes)
    for block in sorted(
        read_table(source_dir, "export_blocks"), key=lambda block: block["block_id"]
    ):
        if block["dataset"] == dataset:
            bytes_by_export[block["export_id"]] += block["block_bytes"]
    return [
        _parse({"dataset": dataset, "file_bytes": content})
        for content in bytes_by_export.values()
    ]


def _parse(file: dict) -> ParsedFile:
    parsed = ParsedFile(file)
    column_types = {
        column.name: column.dataType.simpleString()
        for column in RAW_SCHEMAS[file["dataset"]]
    }
    try:
        text = (
            file["file_bytes"]
            .removeprefix(b"\xef\xbb\xbf")
            .decode(ENCODINGS[file["dataset"]])
        )
    except UnicodeDecodeError:
        return parsed
    *rows, sentinel_row = filter(
        None, csv.reader(io.StringIO(text + "\nend", newline=""))
    )
    if not rows or sentinel_row != ["end"]:
        return parsed
    parsed.header, *records = rows
    column_names = [clean_name(raw_name) for raw_name in parsed.header]
    parsed.usable = len(set(column_names)) == len(column_names) and set(
        column_names
    ) <= set(column_types)
    for record in records if parsed.usable else []:
        try:
            raw_values = dict(zip(column_names, record, strict=True))
            parsed.accepted.append(
                {
                    name: _convert(raw_values.get(name), data_type)
                    for name, data_type in column_types.items()
                }
            )
        except (ValueError, KeyError):
            parsed.rejected += 1
    return parsed


def _convert(text: str | None, data_type: str) -> object:
    if not text:
        return None
    if data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}[text.lower()]
    if data_type == "double" and text.strip(" +-").lower() in (
        "nan",
        "inf",
        "infinity",
    ):
        return float(text)
    if not re.fullmatch("[-+.eE0-9 ]+", text) or not math.isfinite(float(text)):
        raise ValueError(text)
    if data_type == "double":
        return float(text)
    number = Decimal(text)
    limit = 2 ** (31 if data_type == "int" else 63)
    if number != number.to_integral_value() or not -limit <= number < limit:
        raise ValueError(text)
    return int(number)
