"""Read listener events from the message bus and decode their JSON payloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tunelake.functions.times import timestamp_to_ntz, parse_iso_time
from tunelake.operators.projection import evaluate_once
from tunelake.schemas import RAW_SCHEMAS, TEXT
from tunelake.settings import get_setting

EVENT_FIELDS = (
    "event_id",
    "user_id",
    "track_id",
    "event_type",
    "duration_played",
    "device_type",
    "country",
)
MESSAGE_KEY = ("msg_shard", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_KEY)

# String fields accept any JSON value, so a parse error always means malformed JSON rather than a type mismatch.
EVENT_SCHEMA = StructType([StructField(name, TEXT) for name in (*EVENT_FIELDS, "ts")])
_ENVELOPE_SCHEMA = StructType(
    [StructField("items", ArrayType(EVENT_SCHEMA)), StructField("broken", TEXT)]
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Captures the text from the previous match to the next unquoted number, then that number if it ends a JSON value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def build_kafka_options(
    spark: SparkSession, servers: str | None = None, topic: str | None = None
) -> dict[str, str]:
    """Build options to read from the latest offsets. Arguments default to ``kafka.servers`` and ``kafka.topic``."""
    return {
        "kafka.bootstrap.servers": servers
        or get_setting(spark, "kafka.servers", "localhost:9092"),
        "subscribe": topic or get_setting(spark, "kafka.topic", "play_events"),
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        # Messages are keyed by track, so Kafka partitions can be skewed; this splits a hot one across tasks.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


def read_kafka_stream(
    spark: SparkSession,
    servers: str | None = None,
    topic: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream a Kafka topic, with ``options`` overriding ``build_kafka_options``. Requires Spark's Kafka connector."""
    reader = spark.readStream.format("kafka").options(
        **(build_kafka_options(spark, servers, topic) | options)
    )
    return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source to the message table schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_shard"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
        timestamp_to_ntz("timestamp").alias("arrived_at"),
    )


def read_parquet_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream archived messages from Parquet. ``path`` is a directory, a single file or a glob pattern."""
    # The file source rejects a plain path to a single file, but accepts it as a glob with one alternative.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(RAW_SCHEMAS["play_messages"]).options(**options)
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the event fields, the UTC timestamp ``event_ts`` and a rejection ``reason`` for invalid messages.

    ``reason`` is the first of 'empty', 'malformed', 'missing_ts' and 'bad_ts' that applies, or null.
    """
    parsed = _with_json_object(messages)
    with_event_ts = parsed.select(
        "*", evaluate_once(event_ts=parse_iso_time(F.col("event.ts")))
    )
    reason = (
        F.when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "empty")
        .when(F.isnull("event"), "malformed")
        .when(F.isnull("event.ts"), "missing_ts")
        .when(F.isnull("event_ts"), "bad_ts")
    )
    fields = {name: _strip_sentinels(F.col(f"event.{name}")) for name in EVENT_FIELDS}
    fields["duration_played"] = _parse_json_integer(F.col("event.duration_played"))
    return with_event_ts.withColumns({**fields, "reason": reason}).drop("event", "seal")


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Return typed events for all valid messages, including duplicates and late arrivals."""
    valid = decode_messages(messages).filter(F.isnotnull("event_ts"))
    return valid.select(*MESSAGE_KEY, "arrived_at", *EVENT_FIELDS, "event_ts")


def _with_json_object(messages: DataFrame) -> DataFrame:
    """Add struct ``event``, null unless the payload is exactly one complete UTF-8 JSON object, and sentinel ``seal``.

    ``from_json`` ignores content after the first value, so the payload is parsed as the middle element of an array to
    make trailing content an error. It also reformats numbers, so each is first quoted between ``<seal`` and ``seal>``.
    The outer elements hold the sentinel too. It is the payload's own hash, so the payload cannot spoof it.
    """
    sentinel = F.col("seal")
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    number_as_string = F.concat(
        F.lit('$1"<'), sentinel, F.lit("$2"), sentinel, F.lit('>"')
    )
    text = F.regexp_replace(text, F.lit(_NEXT_NUMBER_PATTERN), number_as_string)
    wrapped = F.concat(
        F.lit('{"items":[{"ts":"'),
        sentinel,
        F.lit('"},'),
        text,
        F.lit(',{"ts":"'),
        sentinel,
        F.lit('"}]}'),
    )
    with_sentinel = messages.withColumn(
        "seal", F.concat(F.lit("#"), F.hex(F.xxhash64("msg_value")))
    )
    parsed = with_sentinel.select(
        "*",
        evaluate_once(
            envelope=F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    leading, event, trailing = (F.get("envelope.items", index) for index in range(3))
    is_valid = (
        F.isnull("envelope.broken")
        & (leading["ts"] == sentinel)
        & (trailing["ts"] == leading["ts"])
    )
    return parsed.withColumn("event", F.when(is_valid, event)).drop("envelope")


def _strip_sentinels(value: Column) -> Column:
    """Remove sentinels from a field, restoring the original text of every number, including nested ones."""
    prefix = F.concat(F.lit("<"), "seal")
    suffix = F.concat("seal", F.lit(">"))
    quote = F.lit('"')
    sentinels = [F.concat(quote, prefix), F.concat(suffix, quote), prefix, suffix]
    return F.when(
        value.contains(F.col("seal")), reduce(F.replace, sentinels, value)
    ).otherwise(value)


def _parse_json_integer(value: Column) -> Column:
    is_number = value.startswith(F.concat(F.lit("<"), "seal"))
    return F.when(
        is_number, F.btrim(F.replace(value, "seal"), F.lit("<>")).try_cast("int")
    )
