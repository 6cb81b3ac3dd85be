"""Parse CSV into a declared schema, recording a reason for every rejected file or record.

A delivery is a set of files, each with its own header, passed as rows with a ``file_bytes`` column. An export
is a large file that is first split into record-aligned segments. Both need per-file validation, but Spark's
CSV source silently repairs invalid encodings and unclosed quotes, and cannot split a file that has quoted
line breaks. Records and fields are therefore extracted with built-in regex functions, which run in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.functions.numbers import parse_double, parse_integer
from tunelake.functions.text import column_name
from tunelake.operators.projection import evaluate_once, convert_columns
from tunelake.operators.sizing import is_broadcastable
from tunelake.operators.skew import lookup_join
from tunelake.schemas import DOUBLE, FLAG, INT, LONG, TEXT
from tunelake.sources.csv_blocks import align_to_record_boundaries
from tunelake.sources.files import materialize

UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Splitting a file into records is cheap compared with parsing them. If any file in a delivery exceeds
# this size, the records are repartitioned before parsing.
_LARGE_FILE_BYTES = 4 * 1024**2

# RFC 4180. Quantifiers are possessive, so long fields neither backtrack nor overflow the stack. An
# unclosed quote consumes the rest of the file, which only _CLOSED_RECORD rejects.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED}?)?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,\r\n]*+'
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"


def split_files(files: DataFrame, encoding: str) -> DataFrame:
    """Replace ``file_bytes`` with the file's non-blank ``records``, its ``header`` fields and a ``reason``.

    ``reason`` is null for a readable file, otherwise 'undecodable', 'no_header' or 'unclosed_quote'.
    """
    has_bom = F.startswith("file_bytes", F.lit(_BYTE_ORDER_MARK))
    body = F.substr(
        "file_bytes", F.when(has_bom, len(_BYTE_ORDER_MARK) + 1).otherwise(1)
    )
    text = (
        F.try_validate_utf8(body.cast("string"))
        if encoding == UTF_8
        else F.decode(body, encoding)
    )
    with_records = files.select(
        "*", evaluate_once(records=F.regexp_extract_all(text, F.lit(_RECORD), 0))
    )
    reason = (
        F.when(F.isnull("records"), "undecodable")
        .when(F.size("records") == 0, "no_header")
        .when(
            ~F.try_element_at("records", F.lit(-1)).rlike(_CLOSED_RECORD),
            "unclosed_quote",
        )
    )
    return with_records.withColumns(
        {"header": _split_fields(F.get("records", 0)), "reason": reason}
    ).drop("file_bytes")


def parse_files(files: DataFrame, schema: StructType, encoding: str) -> DataFrame:
    """Parse delivered files into the columns of ``schema``, matched by normalised header name.

    Each file produces a file-level row with ``record_no`` 0 and, if it is valid, one row per record.
    The file's other columns are passed through to every row. A rejected file or record has a
    ``reason`` and keeps its raw header or record text in ``record``.
    """
    has_large_file = not files.filter(
        F.octet_length("file_bytes") > _LARGE_FILE_BYTES
    ).isEmpty()
    return _parse_records(
        split_files(files, encoding), schema, {}, spread=has_large_file
    )


def parse_exports(
    blocks: DataFrame, schema: StructType, encoding: str, renames: Mapping[str, str]
) -> DataFrame:
    """Like ``parse_files``, but for files of any size, passed as rows of ``file``, ``place`` and ``bytes``.

    Output rows include ``file`` and ``segment``, and ``record_no`` is relative to the segment. ``renames`` maps
    the supplier's normalised header names to column names where they differ.
    """
    segments = materialize(split_files(align_to_record_boundaries(blocks), encoding))
    first_record = F.when(
        F.size("records") > 0,
        F.struct("segment", "header", F.get("records", 0).alias("line")),
    )
    # 'no_header' applies to whole files, not segments. Of the other two reasons, max() prefers 'undecodable'.
    segment_error = F.max(F.nullif("reason", F.lit("no_header")))
    file_status = segments.groupBy("file").agg(
        F.min(first_record).alias("opening"),
        F.coalesce(F.min(first_record)["segment"], F.min("segment")).alias("first"),
        F.coalesce(
            segment_error, F.when(F.isnull(F.min(first_record)), "no_header")
        ).alias("reason"),
    )
    file_status = materialize(file_status)
    with_status = lookup_join(
        segments.drop("header", "reason"), file_status, ["file"], "inner"
    )

    is_first = F.col("segment") == F.col("first")
    records = F.when(is_first, F.col("records")).otherwise(
        F.array_prepend("records", F.col("opening.line"))
    )
    as_files = with_status.select(
        "file", "segment", "first", records.alias("records"), "opening.header", "reason"
    )
    # Unless file_status was broadcast, the join has shuffled each file's segments into the same partition.
    parsed = _parse_records(
        as_files, schema, renames, spread=not is_broadcastable(file_status)
    )
    return parsed.filter(is_first | ~is_file_row()).drop("first")


def is_file_row() -> Column:
    """Return a predicate matching the file-level rows of ``parse_files``."""
    return F.col("record_no") == 0


def is_accepted() -> Column:
    """Return a predicate matching the valid records of ``parse_files``."""
    return ~is_file_row() & F.isnull("reason")


def _parse_records(
    files: DataFrame, schema: StructType, renames: Mapping[str, str], spread: bool
) -> DataFrame:
    """Convert ``split_files`` output to ``parse_files`` output, repartitioning the records if ``spread`` is set."""
    passthrough_cols = files.drop("records", "header", "reason").columns
    schema_names = F.lit(schema.names)
    rename_map = F.create_map(*map(F.lit, chain(*renames.items()))).cast(
        "map<string, string>"
    )
    header_names = F.transform("header", column_name)
    names = F.transform(
        header_names, lambda name: F.coalesce(F.try_element_at(rename_map, name), name)
    )
    unknown_error = F.when(
        F.size(F.array_except("names", schema_names)) > 0, "unknown_column"
    )
    duplicate_error = F.when(
        F.size(F.array_distinct("names")) < F.size("names"), "repeated_column"
    )
    validated = files.withColumn("names", names).select(
        *passthrough_cols,
        "records",
        F.coalesce("reason", unknown_error, duplicate_error).alias("reason"),
        F.size("names").alias("width"),
        F.transform(
            schema_names, lambda name: (F.array_position("names", name) - 1).cast("int")
        ).alias("places"),
    )

    records_to_parse = F.when(F.isnull("reason"), F.col("records")).otherwise(
        F.array(F.get("records", 0))
    )
    records = validated.select(
        "*", F.posexplode(records_to_parse).alias("record_no", "record")
    ).drop("records")
    if spread:
        records = records.repartition(*passthrough_cols, "record_no")
    with_fields = records.select(
        "*",
        evaluate_once(fields=F.when(~is_file_row(), _split_fields(F.col("record")))),
    )
    reason = F.coalesce(
        "reason", F.when(F.array_size("fields") != F.col("width"), "wrong_field_count")
    )
    raw_values = F.transform(
        "places", lambda index: _empty_as_null(F.get("fields", index))
    )
    aligned = with_fields.select(
        *passthrough_cols,
        "record_no",
        "record",
        evaluate_once(reason=reason, texts=raw_values),
    )
    return _with_rejected_text(_cast_to_schema(aligned, schema), F.col("record"))


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = F.replace(
            F.regexp_extract(field, r'\A"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
        return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1),
        unquote,
    )


def _empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def _cast_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Replace the ``texts`` array with the typed columns of ``schema``, setting ``reason`` if a cast fails."""
    passthrough_cols = [
        name for name in records.columns if name not in ("texts", "reason")
    ]
    typed = records.selectExpr(
        "*", *[f"texts[{index}] AS {name}" for index, name in enumerate(schema.names)]
    )
    for data_type, parse in _PARSERS.items():
        if columns := [field.name for field in schema if field.dataType == data_type]:
            typed = convert_columns(typed, columns, parse)
    cast_errors = [
        F.when(
            F.expr(f"texts[{index}] IS NOT NULL AND {field.name} IS NULL"),
            f"bad_value:{field.name}",
        )
        for index, field in enumerate(schema)
        if field.dataType != TEXT
    ]
    return typed.select(
        *passthrough_cols,
        evaluate_once(reason=F.coalesce("reason", *cast_errors)),
        *schema.names,
    )


def _with_rejected_text(records: DataFrame, text: Column) -> DataFrame:
    return records.withColumn("record", F.when(F.isnotnull("reason"), text))


def _parse_boolean(text: Column) -> Column:
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.cast(FLAG))


def _parse_double_or_non_finite(text: Column) -> Column:
    non_finite = F.when(
        text.rlike(r"(?i)\A[+-]?(?:nan|inf|infinity)\z"), text.try_cast(DOUBLE)
    )
    return F.coalesce(parse_double(text), non_finite)


_PARSERS = {
    FLAG: _parse_boolean,
    DOUBLE: lambda text: _parse_double_or_non_finite(F.trim(text)),
    INT: lambda text: parse_integer(F.trim(text), INT),
    LONG: lambda text: parse_integer(F.trim(text), LONG),
}
