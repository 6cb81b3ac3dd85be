"""Command-line interface: ``tunelake JOB``, ``tunelake follow STREAM`` and ``tunelake sql STATEMENT``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from tunelake.jobs import FAILURE_CONDITIONS, JOBS, STREAM_JOBS, Job
from tunelake.plans.batch import QualityCheckError
from tunelake.reports.adhoc import run_sql
from tunelake.session import build_session, local_session
from tunelake.sources.files import checkpoint
from tunelake.sources.lake import Lake
from tunelake.sources.messages import read_kafka_stream, read_parquet_stream

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a quality gate or a strict run found failures."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tunelake").setLevel(logging.INFO)
    session_factory = local_session if arguments.local else build_session
    return arguments.run(session_factory(f"tunelake {arguments.command}"), arguments)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with ``follow``, ``sql`` and one subcommand per job, whose keyword parameters become options."""
    parser = argparse.ArgumentParser(
        prog="tunelake", description="Jobs of a music-streaming data platform."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_follow_arguments(
        subparsers.add_parser(
            "follow", help="Keep a streaming job running on live messages."
        )
    )
    _add_sql_arguments(
        subparsers.add_parser(
            "sql", help="Run Spark SQL over views such as marts_dim_track."
        )
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_follow_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_follow)
    parser.add_argument("stream", choices=STREAM_JOBS)
    _add_shared_options(parser, has_result=False)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="the message bus (default: setting kafka.servers)",
    )
    source_group.add_argument(
        "--folder", help="folder in which Parquet files of messages appear"
    )
    parser.add_argument("--topic", help="default: setting kafka.topic")
    parser.add_argument(
        "--checkpoint", help="where progress is kept (default: in the warehouse)"
    )
    parser.add_argument(
        "--every", help="interval between micro-batches, such as '1 minute'"
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )


def _add_sql_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_sql)
    parser.add_argument("statement")
    _add_shared_options(parser, has_result=True)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(run=_run_job)
    _add_shared_options(parser, has_result=True)
    for option, (annotation, default) in _get_job_options(job).items():
        if option == "as_of":
            # Scheduled checks should be evaluated against the current time.
            default = datetime.now(timezone.utc)
        flag = "--" + option.replace("_", "-")
        parser.add_argument(
            flag,
            default=default,
            help="default: %(default)s",
            **_get_argparse_kwargs(annotation),
        )


def _add_shared_options(parser: argparse.ArgumentParser, has_result: bool) -> None:
    parser.add_argument("--source", required=True, help="folder of the source tables")
    parser.add_argument(
        "--warehouse", required=not has_result, help="folder in which tables are kept"
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    if has_result:
        parser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: show some rows)",
        )


def _get_job_options(job: Job) -> dict[str, tuple[object, object]]:
    """Return the type and default of each keyword-only job parameter that can be set from the command line."""
    annotations = typing.get_type_hints(job)
    return {
        name: (annotations[name], parameter.default)
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY and not callable(parameter.default)
    }


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    """Return the ``add_argument`` keyword arguments for parsing a value of the given type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin in (UnionType, typing.Union):
        return _get_argparse_kwargs(
            next(type_arg for type_arg in type_args if type_arg is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = JOBS[arguments.command]
    failure_condition = FAILURE_CONDITIONS.get(arguments.command)
    options = {name: getattr(arguments, name) for name in _get_job_options(job)}
    try:
        result_df = job(spark, arguments.source, arguments.warehouse, **options)
    except QualityCheckError as error:
        log.error("%s", error)
        return 1
    if failure_condition is None:
        _write_or_show(result_df, arguments.output)
        return 0
    check_results_df = checkpoint(result_df)
    _write_or_show(check_results_df, arguments.output)
    return 0 if check_results_df.filter(failure_condition).isEmpty() else 1


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    _write_or_show(
        run_sql(
            Lake(spark, arguments.source, arguments.warehouse), arguments.statement
        ),
        arguments.output,
    )
    return 0


def _run_follow(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = STREAM_JOBS[arguments.stream](
        Lake(spark, arguments.source, arguments.warehouse), arguments.checkpoint
    )
    if arguments.folder:
        messages_df = read_parquet_stream(spark, arguments.folder)
    else:
        messages_df = read_kafka_stream(spark, arguments.kafka, arguments.topic)
    if arguments.once:
        job.drain(messages_df)
    else:
        job.start(messages_df, arguments.every).awaitTermination()
    return 0


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(50, truncate=60)
