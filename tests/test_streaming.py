"""Tests for streaming jobs with late data, small batches, restarts and failures. All messages are synthetic."""

from __future__ import annotations

import json
import random
from datetime import timezone

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    make_timestamp,
    data_files,
    make_message,
    get_physical_plan,
    read_table,
    to_sorted_rows,
    run_sql,
    session_conf,
    write_table,
    write_tables,
)
from tunelake.functions.events import COUNTED_TYPES
from tunelake.jobs import JOBS
from tunelake.reports import dashboard
from tunelake.reports.monitoring import stream_consumer_lag, stream_health_monitor
from tunelake.schemas import RAW_SCHEMAS
from tunelake.sources.lake import Lake
from tunelake.sources.messages import (
    decode_messages,
    from_kafka_records,
    build_kafka_options,
    read_parquet_stream,
)
from tunelake.sources.tables import Table, create_small_df
from tunelake.specs import build_spec_query
from tunelake.streaming import archive, landing, listeners, windows
from tunelake.streaming.job import UpsertJob
from tunelake.streaming.resends import SeenIdStore

EXACT_JOBS = {
    "stream_land_events": landing.EventLanding,
    "stream_dead_letters": landing.DeadLetters,
    "stream_window_upsert": windows.ExactWindowCounts,
    "stream_trending_hourly": windows.TrendingTracks,
    "stream_genre_counts": windows.GenreCounts,
    "stream_listening_sessions": listeners.ListeningSessions,
    "stream_like_attribution": listeners.LikeAttribution,
}
JOURNALED_JOBS = [
    windows.WindowCounts,
    *(job for job in EXACT_JOBS.values() if job is not landing.DeadLetters),
]


class FakeTopic:
    """A file-backed topic. Each ``send`` writes a file, restarts the job and processes all available messages."""

    def __init__(self, spark, folder, job_class, source):
        self.spark = spark
        self.folder = folder / "topic"
        self.job_class = job_class
        self.sent = 0
        self.lake = Lake(spark, source, str(folder / "warehouse"))

    @property
    def job(self):
        return self.job_class(self.lake)

    def publish(self, *messages):
        self.sent += 1
        write_table(self.folder / f"{self.sent}.parquet", "play_messages", messages)
        return read_parquet_stream(self.spark, str(self.folder))

    def send(self, *messages):
        self.job.drain(self.publish(*messages))
        return self.job.result()


@pytest.fixture
def topic(spark, tmp_path, empty):
    return lambda job_class, source=empty: FakeTopic(spark, tmp_path, job_class, source)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_results_do_not_depend_on_batches_or_restarts(topic, awkward, name):
    messages = read_table(awkward, "play_messages")
    if name in ("stream_land_events", "stream_window_upsert"):
        messages.sort(
            key=lambda row: (row["arrived_at"], row["msg_shard"], row["msg_offset"])
        )
    stream = topic(EXACT_JOBS[name], awkward)
    split_points = sorted(random.Random(name).sample(range(len(messages)), 3))
    for start, end in zip([0, *split_points], [*split_points, None]):
        stream.send(*messages[start:end])
    assert_same_rows(stream.send(), run_sql(awkward, build_spec_query(name)))


@pytest.mark.parametrize("job_class", JOURNALED_JOBS)
def test_batch_retry_after_write_does_not_double_count(
    spark, tmp_path, empty, monkeypatch, job_class
):
    first_batch = [make_message(1, "10:00", "10:00")]
    second_batch = [
        make_message(2, "10:01", "10:01"),
        make_message(3, "10:02", "10:02", event_type="like"),
    ]
    baseline_stream = FakeTopic(spark, tmp_path / "smooth", job_class, empty)
    failing_stream = FakeTopic(spark, tmp_path / "bumpy", job_class, empty)
    failing_stream.send(*first_batch)
    original_replace_partitions = Table.replace_partitions

    def write_then_fail(*args):
        original_replace_partitions(*args)
        raise OSError("made-up loss of the application")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace_partitions", write_then_fail)
        failing_stream.send(*second_batch)
    assert_same_rows(
        failing_stream.send(), baseline_stream.send(*first_batch, *second_batch)
    )


def test_exact_counts_are_idempotent_on_batch_redelivery(spark, awkward, warehouse):
    job = windows.ExactWindowCounts(Lake(spark, awkward, warehouse))
    for _ in range(2):
        job.apply_batch(job.lake.raw("play_messages"), 0)
    assert_same_rows(
        job.result(), run_sql(awkward, build_spec_query("stream_window_upsert"))
    )


@pytest.mark.parametrize("source", ["typical", "awkward", "empty"])
@pytest.mark.parametrize(
    ("job", "key", "counted", "closed_only"),
    [
        (
            windows.stream_window_counts,
            "track_id",
            [f"event_type = '{event_type}'" for event_type in COUNTED_TYPES],
            False,
        ),
        (windows.stream_closed_windows, "device_type", ["true"], True),
    ],
)
def test_watermarked_counts_drop_only_late_messages(
    spark, request, source, job, key, counted, closed_only
):
    source = request.getfixturevalue(source)
    bounds_sql = ", ".join(
        f"[count(*) FILTER ({predicate} AND on_time), count(*) FILTER ({predicate})]"
        for predicate in counted
    )
    expected = run_sql(
        source,
        f"""
        WITH events AS (
            SELECT e.*, behind_seconds IS NULL AS on_time, max(e.event_ts) OVER () AS newest
            FROM ({build_spec_query("parse_play_messages")}) AS e
            LEFT JOIN ({build_spec_query("late_event_audit")}) USING (msg_shard, msg_offset)
        )
        SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS opens, opens + INTERVAL 5 MINUTE AS closes, {key},
               bool_or(on_time), {bounds_sql}
        FROM events GROUP BY opens, {key}
        HAVING NOT {closed_only} OR closes + INTERVAL 10 MINUTE <= max(newest)
        """,
    )
    rows = to_sorted_rows(job(spark, source, legs=3))
    counts_by_key = {row[:3]: row[3:] for row in rows}
    assert len(counts_by_key) == len(rows)
    for window_start, window_end, key_value, is_required, *bounds in to_sorted_rows(
        expected
    ):
        counts = counts_by_key.pop((window_start, window_end, key_value), None)
        assert counts is not None or not is_required
        assert all(
            low <= count <= high for count, (low, high) in zip(counts or (), bounds)
        )
    assert not counts_by_key


def test_window_counts_update_totals_and_ignore_expired_windows(topic):
    stream = topic(windows.WindowCounts)
    stream.send(make_message(1, "10:00", "10:04:59"), make_message(2, "10:05", "10:05"))
    stream.send(
        make_message(3, "10:06", "10:00"),
        make_message(4, "10:16", "10:16", event_type="share"),
    )
    counts_df = stream.send(
        make_message(5, "10:17", "10:01"),
        make_message(6, "10:17", "10:06", event_type="skip"),
    )
    assert_same_rows(
        counts_df.select("window_start", "play_count", "skip_count"),
        [
            (make_timestamp("10:00"), 2, 0),
            (make_timestamp("10:05"), 1, 1),
            (make_timestamp("10:15"), 0, 0),
        ],
    )
    files_before = data_files(stream.job.output.path)
    stream.send({**make_message(7, "10:18", "10:18"), "msg_value": b"heartbeat"})
    assert data_files(stream.job.output.path) == files_before


def test_window_is_emitted_once_when_watermark_reaches_window_end(topic):
    stream = topic(windows.ClosedWindows)
    assert stream.send(
        make_message(1, "10:00", "10:00"), make_message(2, "10:15", "10:14:59.999999")
    ).isEmpty()
    expected = [(make_timestamp("10:00"), make_timestamp("10:05"), None, 2)]
    assert_same_rows(
        stream.send(
            make_message(3, "10:15", "10:01"), make_message(4, "10:15", "10:15")
        ),
        expected,
    )
    assert_same_rows(stream.send(make_message(5, "10:16", "10:02")), expected)


def test_late_event_merges_sessions_across_midnight(topic):
    stream = topic(listeners.ListeningSessions)
    before_midnight = "2024-04-21T23:20"
    after_midnight = "00:20"
    assert (
        stream.send(
            make_message(1, before_midnight, before_midnight),
            make_message(2, after_midnight, after_midnight),
        ).count()
        == 2
    )
    merged_df = stream.send(
        make_message(3, "09:00", "2024-04-21T23:50", event_type="skip")
    )
    assert_same_rows(
        merged_df,
        [("u", make_timestamp(before_midnight), make_timestamp(after_midnight), 3, 2)],
    )


def test_like_is_attributed_to_late_arriving_play(topic):
    stream = topic(listeners.LikeAttribution)
    assert_same_rows(
        stream.send(make_message(1, "00:05", "00:05", event_type="like")).select(
            "played_at"
        ),
        [(None,)],
    )
    plays = [
        make_message(2, "08:00", "2024-04-21T23:55"),
        make_message(3, "08:00", "00:05:00.000001"),
    ]
    assert_same_rows(
        stream.send(*plays).select("played_at"), [(make_timestamp("2024-04-21T23:55"),)]
    )


def test_running_query_processes_new_messages(topic):
    stream = topic(windows.WindowCounts)
    query = stream.job.start(
        stream.publish(make_message(1, "10:00", "10:00")), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        staged_path = stream.folder.parent / "staged.parquet"
        write_table(staged_path, "play_messages", [make_message(2, "10:01", "10:01")])
        (stream.folder / "linked.parquet").hardlink_to(staged_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(stream.job.result().select("play_count"), [(2,)])


def test_reusing_journal_with_new_checkpoint_raises(topic, tmp_path):
    stream = topic(landing.EventLanding)
    stream.send(make_message(1, "10:00", "10:00"))
    with pytest.raises(RuntimeError, match="another checkpoint"):
        landing.EventLanding(stream.lake, str(tmp_path / "elsewhere")).drain(
            stream.publish()
        )


def test_health_monitor_alerts_until_events_are_landed(spark, tmp_path, warehouse):
    source = write_tables(
        tmp_path / "source", play_messages=[make_message(1, "10:00", "10:00")]
    )
    alerts = []

    def run_health_check():
        return stream_health_monitor(
            spark, source, warehouse, as_of=make_timestamp("10:10"), alert=alerts.append
        )

    assert_same_rows(run_health_check(), [(make_timestamp("10:10"), 1, 0, 0, True)])
    landing.stream_land_events(spark, source, warehouse)
    assert_same_rows(run_health_check(), [(make_timestamp("10:10"), 1, 1, 1, False)])
    assert len(alerts) == 1


def test_consumer_lag_decreases_as_events_are_landed(spark, tmp_path, warehouse):
    messages = [
        make_message(1, "10:00", "10:00"),
        make_message(2, "10:01", "10:01"),
        make_message(3, "10:03", "10:03", event_id=None),
    ]
    source = write_tables(
        tmp_path / "source", play_messages=messages, play_events=[{"event_id": "e1"}]
    )
    assert_same_rows(
        stream_consumer_lag(spark, source, warehouse, as_of=make_timestamp("10:03")),
        [(0, 3, 1, make_timestamp("10:01"), 120)],
    )
    landing.stream_land_events(spark, source, warehouse)
    assert_same_rows(
        stream_consumer_lag(spark, source, warehouse), [(0, 3, 0, None, 0)]
    )


def test_consumer_lag_increases_on_idle_shard(spark, tmp_path):
    messages = [
        make_message(1, "01:00", "01:00"),
        {**make_message(2, "10:00", "10:00"), "msg_shard": 1},
    ]
    source = write_tables(tmp_path, play_messages=messages)
    for check_time, expected_lags in {
        "10:00": [(0, 32_400), (1, 0)],
        "11:00": [(0, 36_000), (1, 3600)],
    }.items():
        assert_same_rows(
            stream_consumer_lag(spark, source, as_of=make_timestamp(check_time)).select(
                "msg_shard", "lag_seconds"
            ),
            expected_lags,
        )


def test_dashboard_includes_streaming_counts(spark, tmp_path, warehouse):
    existing_windows = [
        {"window_start": make_timestamp("09:00"), "track_id": "t", "play_count": 5}
    ]
    messages = [make_message(1, "10:00", "10:00"), make_message(2, "10:04", "10:01")]
    source = write_tables(
        tmp_path / "source", play_windows=existing_windows, play_messages=messages
    )
    windows.stream_window_counts(spark, source, warehouse)
    assert_same_rows(
        dashboard.live_feed_volume(spark, source, warehouse),
        [(make_timestamp("09:00"), 5), (make_timestamp("10:00"), 2)],
    )
    assert_same_rows(dashboard.trending_tracks(spark, source, warehouse), [("t", 7, 1)])


def test_replay_resumes_after_failure(spark, awkward, warehouse, monkeypatch):
    original_drain = windows.ExactWindowCounts.drain
    calls = []

    def fail_on_second_drain(job, messages_df):
        calls.append(job)
        if len(calls) == 2:
            raise OSError("made-up loss of the application")
        original_drain(job, messages_df)

    monkeypatch.setattr(windows.ExactWindowCounts, "drain", fail_on_second_drain)
    with pytest.raises(OSError):
        windows.stream_window_upsert(spark, awkward, warehouse, legs=3)
    resumed_df = windows.stream_window_upsert(spark, awkward, warehouse, legs=1)
    assert_same_rows(
        resumed_df, run_sql(awkward, build_spec_query("stream_window_upsert"))
    )


@pytest.mark.parametrize(
    ("name", "total"),
    [
        ("stream_window_counts", "sum(play_count)"),
        ("stream_closed_windows", "sum(event_count) + 1"),
        ("stream_window_upsert", "sum(play_count)"),
        ("stream_land_events", "count(*)"),
        ("daily_plays_increment", "sum(play_count)"),
    ],
)
def test_resumed_replay_processes_new_messages_regardless_of_arrival_time(
    spark, tmp_path, warehouse, name, total
):
    source = tmp_path / "source"
    write_table(source / "play_events.parquet", "play_events", [])
    first_batch = [make_message(2, "10:00", "10:00"), make_message(3, "10:01", "10:01")]
    tied_message = {
        **make_message(3, "10:01", "10:01", event_id="tied"),
        "msg_shard": 1,
    }
    earlier_message = make_message(1, "09:59", "09:59")
    # The last message advances the watermark past every window except its own.
    for batch_index, messages in enumerate(
        [
            first_batch,
            [tied_message, earlier_message, make_message(4, "11:00", "11:00")],
            [],
        ]
    ):
        write_table(
            source / "play_messages.parquet" / f"{batch_index}.parquet",
            "play_messages",
            messages,
        )
        result_df = JOBS[name](spark, str(source), warehouse)
    assert_same_rows(result_df.selectExpr(total), [(5,)])


def test_skewed_arrivals_are_written_once_into_balanced_replay_chunks(
    spark, tmp_path, warehouse, monkeypatch
):
    skewed_messages = [
        make_message(offset, "10:00" if offset < 390 else "23:00", "10:00")
        for offset in reversed(range(400))
    ]
    lake = Lake(
        spark,
        write_tables(tmp_path / "source", play_messages=skewed_messages),
        warehouse,
    )
    inbox = lake.table("inbox", "trial")
    original_overwrite = Table.overwrite
    writes = []
    monkeypatch.setattr(
        Table,
        "overwrite",
        lambda *args, **kwargs: writes.append(original_overwrite(*args, **kwargs)),
    )
    assert (
        len(list(archive.stream_in_arrival_order(lake, inbox, legs=4))) == 4
        and len(writes) == 1
    )
    chunk_ids = [row.leg for row in inbox.read().orderBy("msg_offset").collect()]
    assert chunk_ids == sorted(chunk_ids) and all(
        70 < chunk_ids.count(chunk_id) < 130 for chunk_id in range(4)
    )
    assert not list(archive.stream_in_arrival_order(lake, inbox, legs=4))


def test_replay_chunks_do_not_depend_on_task_count(
    spark, tmp_path, warehouse, monkeypatch
):
    messages = [make_message(offset, "10:00", "10:00") for offset in range(3000)]
    lake = Lake(
        spark, write_tables(tmp_path / "source", play_messages=messages), warehouse
    )

    def assign_chunks(messages_per_task):
        monkeypatch.setattr(archive, "_MIN_MESSAGES_PER_TASK", messages_per_task)
        inbox = lake.table("inbox", f"trial{messages_per_task}")
        assert len(list(archive.stream_in_arrival_order(lake, inbox, legs=2))) == 2
        return inbox.read().select("msg_offset", "leg")

    assert_same_rows(assign_chunks(10), assign_chunks(10_000))


def test_resent_events_are_deduplicated_regardless_of_delay(topic):
    stream = topic(landing.EventLanding)
    stream.send(
        make_message(1, "10:00", "2024-04-21T00:00"),
        make_message(2, "10:00", "2020-04-20T23:59"),
    )
    landed_df = stream.send(
        make_message(3, "11:00", "11:00", event_id="e1"),
        make_message(4, "11:00", "11:00", event_id="e2"),
    )
    assert_same_rows(landed_df.select("event_id"), [("e1",), ("e2",)])


def test_seen_id_store_compacts_runs_and_avoids_shuffle(spark, tmp_path):
    def make_ids_df(*numbers):
        return create_small_df(
            spark, [(f"e{number}",) for number in numbers], "event_id string"
        )

    table = Table(spark, str(tmp_path / "it's ids"))
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        new_ids_df = SeenIdStore(table, history=make_ids_df(-1)).admit(
            make_ids_df(*{-1, batch_id // 2, batch_id}), batch_id
        )
        assert_same_rows(new_ids_df, make_ids_df(batch_id))
    assert len(list(tmp_path.glob("*/buckets=8/run=*"))) == 4

    with session_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
        },
    ):
        seen_ids_df = SeenIdStore(table, history=make_ids_df(-1)).known(
            make_ids_df(*range(-5, 20)), 7
        )
        assert_same_rows(set(seen_ids_df.collect()), make_ids_df(*range(-1, 7)))
    plan = get_physical_plan(seen_ids_df).partition("Initial Plan")[0]
    assert plan.count("Bucketed: true") == plan.count("FileScan") == 4
    assert "ENSURE_REQUIREMENTS" not in plan and "Sort " not in plan


@pytest.mark.parametrize(
    "job_class", [job for job in EXACT_JOBS.values() if issubclass(job, UpsertJob)]
)
def test_late_event_rewrites_only_its_hour_partition_and_compacts_journal(
    topic, job_class
):
    def make_play_and_like(offset, event_time):
        return make_message(offset, "12:00", event_time), make_message(
            offset + 1, "12:00", event_time, event_type="like"
        )

    stream = topic(job_class)
    stream.send(
        *make_play_and_like(0, "03:47"),
        *make_play_and_like(2, "04:47"),
        *make_play_and_like(4, "11:47"),
    )
    table_paths = [stream.job.output.path, stream.job.journal.table.path]
    files_before = list(map(data_files, table_paths))
    for offset in (10, 20, 30):
        stream.send(*make_play_and_like(offset, "03:47"))
    for table_path, files in zip(table_paths, files_before):
        assert {name.partition("/")[0] for name in files ^ data_files(table_path)} == {
            "hour=2024-04-22T03"
        }
    assert sum("T03" in name for name in data_files(table_paths[1])) == 2


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("stream_land_events", 3),
        ("daily_plays_increment", 3),
        ("stream_window_upsert", 3),
        ("stream_trending_hourly", 12),
        ("stream_listening_sessions", 3),
    ],
)
def test_jobs_handle_extreme_timestamps(spark, tmp_path, warehouse, name, rows):
    # In UTC, the first and last timestamps fall in years 0 and 10000, which Python cannot represent.
    timestamps = [
        "0001-01-01T00:00:00+05:30",
        "2024-04-22T10:00:00Z",
        "9999-12-31T23:59:59-08:00",
    ]
    events = [
        {
            "event_id": ts,
            "user_id": "u",
            "track_id": "t",
            "event_type": "play",
            "ts": ts,
        }
        for ts in timestamps
    ]
    messages = [
        {
            **make_message(offset, f"10:0{offset}", "10:00"),
            "msg_value": json.dumps(event).encode(),
        }
        for offset, event in enumerate(events)
    ]
    source = write_tables(tmp_path / "source", play_messages=messages)
    assert [JOBS[name](spark, source, warehouse).count() for _ in range(2)] == [
        rows,
        rows,
    ]


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = create_small_df(
        spark,
        [
            (
                b"t",
                b"{}",
                "plays",
                2,
                7,
                make_timestamp("10:00").replace(tzinfo=timezone.utc),
            )
        ],
        schema,
    )
    messages_df = from_kafka_records(records_df)
    assert (
        messages_df.schema.simpleString() == RAW_SCHEMAS["play_messages"].simpleString()
    )
    assert_same_rows(messages_df, [(7, 2, "t", b"{}", make_timestamp("10:00"))])


def test_kafka_options_resolve_from_arguments_session_conf_or_environment(
    spark, monkeypatch
):
    def get_servers_and_topic(*args):
        options = build_kafka_options(spark, *args)
        return options["kafka.bootstrap.servers"], options["subscribe"]

    assert get_servers_and_topic() == ("localhost:9092", "play_events")
    monkeypatch.setenv("TUNELAKE_KAFKA_SERVERS", "bus.example:9092")
    with session_conf(spark, {"spark.tunelake.kafka.topic": "plays"}):
        assert get_servers_and_topic() == ("bus.example:9092", "plays")
        assert get_servers_and_topic("other.example:9092", "likes") == (
            "other.example:9092",
            "likes",
        )


def test_payload_must_be_single_valid_json_object(spark):
    ts = '"ts": "2024-04-22T10:00:00Z"'
    payloads_by_reason = {
        None: [
            f" {{{ts}}}\n",
            f'{{"ts": 1, {ts}}}',
            f'{{"x": {{"a": 1, "a": [2]}}, {ts}}}',
        ],
        "empty": [""],
        "missing_ts": ["{}", '{"ts": null}', f"{{{ts.upper()}}}"],
        "bad_ts": ['{"ts": 5}', '{"ts": ""}', '{"ts": ["2024-04-22T10:00:00Z"]}'],
        "malformed": [
            *(
                " ",
                "null",
                "42",
                '"text"',
                f"[{{{ts}}}]",
                f"{{{ts}",
                f"{{{ts},}}",
                f"{{{ts}}}".replace('"', "'"),
            ),
            *(
                f"{{{ts}}}{suffix}"
                for suffix in (
                    " x",
                    "}",
                    "]}",
                    "{}",
                    ",{}",
                    '],"x":[0',
                    '],"items":[{},{}',
                )
            ),
            *(
                f'{{"country": {value}, {ts}}}'
                for value in ("NaN", "01", '"\\q', '"a\tb"')
            ),
        ],
    }
    cases = [
        (payload.encode(), reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    cases += [
        (None, "empty"),
        (f'{{"country": "é", {ts}}}'.encode("latin-1"), "malformed"),
    ]
    messages_df = create_small_df(
        spark, [(value,) for value, _ in cases], "msg_value binary"
    )
    assert_same_rows(decode_messages(messages_df).select("msg_value", "reason"), cases)


def test_durations_must_be_json_integers(spark):
    cases = {
        "5": 5,
        "-1": -1,
        "2147483648": None,
        "5.0": None,
        "1e2": None,
        '"5"': None,
        "true": None,
        "[5]": None,
    }
    cases |= {
        '{"a":1,"a":2}': None,
        "1e400": None,
        "9" * 2000: None,
        " -2147483648 ": -(2**31),
    }
    values = [
        (f'{{"duration_played": {raw_value}, "ts": "2024-04-22T10:00:00"}}'.encode(),)
        for raw_value in cases
    ]
    decoded_rows = decode_messages(
        create_small_df(spark, values, "msg_value binary")
    ).collect()
    assert [(row.duration_played, row.reason) for row in decoded_rows] == [
        (expected, None) for expected in cases.values()
    ]


def test_non_string_values_in_string_fields_preserve_json_text(spark):
    verbatim_values = [
        "1.10",
        "1e2",
        "1E400",
        "-0",
        "12345678901234567890.5",
        "true",
        '[1.50,"2",{"a":3e0,"a":[]}]',
    ]
    cases = {raw_value: raw_value for raw_value in verbatim_values} | {
        r'"x\": 1.10, \\"': 'x": 1.10, \\',
        "null": None,
        "[ 1 ]": "[1]",
    }
    values = [
        (f'{{"n": 1, "user_id": {raw_value} , "ts": "2024-04-22T10:00:00"}}'.encode(),)
        for raw_value in cases
    ]
    values += [(b"{1: 2}",), (b'{"a": 1.}',)]
    decoded_rows = decode_messages(
        create_small_df(spark, values, "msg_value binary")
    ).collect()
    assert [row.user_id for row in decoded_rows] == [*cases.values(), None, None]
    assert [row.reason for row in decoded_rows] == [None] * len(cases) + [
        "malformed"
    ] * 2
