"""Split large CSV files into record-aligned segments in parallel, handling quoted line breaks.

Input blocks can end anywhere in a file. Whether a line break ends a record depends on all preceding quotes, which
reduce to one of three parser states. Each block is therefore scanned independently, once per possible start state.
A parallel prefix scan over these transitions gives each block its actual state without any task reading the whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.operators.projection import evaluate_once
from tunelake.operators.skew import lookup_join
from tunelake.sources.files import materialize

# Parser states, each with a prefix that reaches it from the start of a record. At the start of a field, or right
# after a closing quote, a quote enters the quoted state; in an unquoted field it is a literal character.
_FIELD_START, _UNQUOTED, _IN_QUOTES = range(3)
_STATE_PREFIXES = (",", "x", '"')

_QUOTED = r'(?<![^,\r\n])(?:"[^"]*+")++'
_STRAY_QUOTE = r'(?<=[^,\r\n"])"++'
_OUTSIDE_QUOTES_AT_END = rf'\A(?:[^"]++|{_QUOTED}|{_STRAY_QUOTE})*+\z'
_TO_END_OF_RECORD = rf'\A(?:[^"\r\n]++|{_QUOTED}|{_STRAY_QUOTE})*+[\r\n]'

_LINES_PER_BLOCK = 32
_BLOCKS_PER_SEGMENT = 16
_FIRST_SEGMENT = -(2**63)
_SCAN_FANOUT = 256
_CURSOR_SCHEMA = "struct<state: int, segment: bigint>"


def read_file_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as blocks with columns ``file``, ``place`` (ascending position) and ``bytes``.

    Spark splits each file on line feeds, quoted or not, and does not decode the bytes.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("bytes"),
    )
    # A split has no more lines than bytes, so its block positions never overlap those of the next split.
    line_index = (
        F.row_number().over(Window.partitionBy("file", "split").orderBy("line")) - 1
    )
    positioned = lines.withColumn(
        "place", F.col("split") + F.floor(line_index / _LINES_PER_BLOCK)
    )
    return (
        positioned.groupBy("file", "split", "place")
        .agg(_concat_bytes("line").alias("bytes"))
        .drop("split")
    )


def align_to_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Regroup rows of ``file``, ``place`` and ``bytes`` into ``file``, ascending ``segment`` and ``file_bytes``.

    Every segment except the last in a file ends on a record boundary. Scans ``blocks`` twice.
    """
    transitions = F.array(
        *[
            _state_transition(F.concat(F.lit(prefix), "text"))
            for prefix in _STATE_PREFIXES
        ]
    )
    steps = materialize(
        _with_text(blocks).select("file", "place", transitions.alias("moves"))
    )
    min_pos, max_pos = steps.agg(F.min("place"), F.max("place")).first()
    nodes = steps.withColumn("node", F.col("place") - (min_pos or 0)).drop("place")
    cursors = _compute_cursors(nodes, (max_pos or 0) - (min_pos or 0)).withColumn(
        "place", F.col("node") + (min_pos or 0)
    )

    with_cursor = _with_text(
        lookup_join(
            blocks, materialize(cursors.drop("node")), ["file", "place"], "inner"
        )
    )
    prefixed_text = F.concat(
        F.get(F.lit(list(_STATE_PREFIXES)), F.col("cursor.state")), "text"
    )
    record_end = F.length(F.regexp_extract(prefixed_text, _TO_END_OF_RECORD, 0))
    with_tail = with_cursor.select(
        "*",
        evaluate_once(
            rest=F.when(record_end > 0, F.length(prefixed_text) - record_end).otherwise(
                0
            )
        ),
    )
    head_length = F.octet_length("bytes") - F.col("rest")
    fragments = F.array(
        F.struct(
            F.col("cursor.segment"),
            F.substr("bytes", F.lit(1), head_length).alias("bytes"),
        ),
        F.struct(
            _block_segment_id().alias("segment"),
            F.substr("bytes", head_length + 1).alias("bytes"),
        ),
    )
    exploded = with_tail.select("file", "place", F.posexplode(fragments)).select(
        "file", "place", "pos", "col.*"
    )
    return exploded.groupBy("file", "segment").agg(
        _concat_bytes("place", "pos").alias("file_bytes")
    )


def _with_text(blocks: DataFrame) -> DataFrame:
    """Add ``text``, decoded as one character per byte without any BOM. Preserves ASCII in both UTF-8 and Latin-1."""
    text = F.regexp_replace(F.decode("bytes", "ISO-8859-1"), r"\A\xEF\xBB\xBF", "")
    return blocks.select("*", evaluate_once(text=text))


def _concat_bytes(*order_by: str) -> Column:
    fragments = F.sort_array(F.collect_list(F.struct(*order_by, "bytes")))["bytes"]
    return F.aggregate(
        fragments, F.lit(b""), lambda acc, fragment: F.concat(acc, fragment)
    )


def _block_segment_id() -> Column:
    return F.expr(f"place div {_BLOCKS_PER_SEGMENT}")


def _state_transition(text: Column) -> Column:
    """Return a block's end state and, if it contains a record boundary, the ID of the segment that starts there."""
    state = (
        F.when(~text.rlike(_OUTSIDE_QUOTES_AT_END), _IN_QUOTES)
        .when(F.right(text, F.lit(1)).isin(",", "\r", "\n"), _FIELD_START)
        # A trailing quote is a closing quote, not a literal one, if appending another re-enters the quoted state.
        .when(
            text.endswith('"')
            & ~F.concat(text, F.lit('"')).rlike(_OUTSIDE_QUOTES_AT_END),
            _FIELD_START,
        )
        .otherwise(_UNQUOTED)
    )
    return F.struct(
        state, F.when(text.rlike(_TO_END_OF_RECORD), _block_segment_id())
    ).cast(_CURSOR_SCHEMA)


def _advance_cursor(cursor: Column, step: Column) -> Column:
    transition = F.get(step["moves"], cursor["state"])
    return F.struct(
        transition["state"], F.coalesce(transition["segment"], cursor["segment"])
    ).cast(_CURSOR_SCHEMA)


def _compute_cursors(steps: DataFrame, last_node: int) -> DataFrame:
    """Compute the starting ``cursor`` of each ``file`` and ``node`` by an exclusive prefix scan over ``moves``."""
    if last_node == 0:
        initial_cursor = F.struct(F.lit(_FIELD_START), F.lit(_FIRST_SEGMENT)).cast(
            _CURSOR_SCHEMA
        )
        return steps.select("file", "node", initial_cursor.alias("cursor"))

    parents = steps.groupBy("file", F.expr(f"node div {_SCAN_FANOUT}").alias("parent"))
    parents = parents.agg(F.sort_array(F.collect_list(F.struct("node", "moves")))).toDF(
        "file", "node", "steps"
    )
    start_cursors = [
        F.struct(F.lit(state), F.lit(None)).cast(_CURSOR_SCHEMA)
        for state in range(len(_STATE_PREFIXES))
    ]
    transitions = F.array(
        *[F.aggregate("steps", start, _advance_cursor) for start in start_cursors]
    )
    parent_steps = parents.select("file", "node", transitions.alias("moves"))

    def append_next_cursor(acc: Column, step: Column) -> Column:
        return F.array_append(acc, _advance_cursor(F.element_at(acc, -1), step))

    child_cursors = F.slice(
        F.aggregate("steps", F.array("cursor"), append_next_cursor), 1, F.size("steps")
    )
    with_cursor = parents.join(
        _compute_cursors(parent_steps, last_node // _SCAN_FANOUT), ["file", "node"]
    )
    return with_cursor.select(
        "file",
        F.inline(F.arrays_zip("steps.node", child_cursors)).alias("node", "cursor"),
    )
