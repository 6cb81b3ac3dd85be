"""Quality checks that gate data releases: rule suites, key tests and table-driven rules."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.unions import union_all
from tunelake.plans.marts import FACT_STREAMS, STAR_SCHEMA
from tunelake.plans.staging import CHART_SONGS, ENRICHED_TRACKS, PLAY_WINDOWS
from tunelake.quality.keys import count_key_violations
from tunelake.quality.rules import (
    RULE_RESULT_SCHEMA,
    Rule,
    build_error_results,
    evaluate_rules,
    load_suite_rules,
)
from tunelake.session import run_concurrently
from tunelake.sources.files import new_scratch_path
from tunelake.sources.lake import LANDED_EVENTS, Lake
from tunelake.sources.tables import Table, create_small_df

log = logging.getLogger(__name__)

# The table each suite validates. The raw table is read with the schema from its files, since that schema is under test.
SUITE_TABLES = {
    "raw": lambda lake: lake.raw_table("catalog_tracks").read(),
    "staging": ENRICHED_TRACKS.read,
    "marts": FACT_STREAMS.read,
}
SUITES = tuple(SUITE_TABLES)

RULE_TARGETS = ("historical_tracks", "artist_profiles", "play_events")
RULES_PER_PLAN = 200


def run_suite(lake: Lake, suite: str) -> DataFrame:
    """Evaluate every rule in a suite. A rule that cannot be evaluated counts as failed."""
    return evaluate_rules(SUITE_TABLES[suite](lake), load_suite_rules(suite)).select(
        F.col("rule_id").cast("int").alias("rule_no"),
        "rule_type",
        "column_name",
        "checked",
        "failing",
        (F.col("status") == "pass").alias("passed"),
    )


def run_key_tests(lake: Lake) -> DataFrame:
    """Test the primary key and required columns declared by each model in the star schema."""
    results = union_all(
        count_key_violations(model.read(lake), model.key, model.required).select(
            F.lit(model.name).alias("model"), "*"
        )
        for model in STAR_SCHEMA
    )
    return results.withColumn("passed", F.col("failures") == 0)


def run_declared_rules(
    rules_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate each rule in ``rules_df`` against its target in ``tables``, returning one result per rule.

    Rules are compiled into query plans and can be arbitrarily many, so they run in batches of ``RULES_PER_PLAN``.
    """
    spark = rules_df.sparkSession
    results_table = Table(spark, new_scratch_path(spark))
    rule_rows = rules_df.orderBy("target_table").toLocalIterator()
    while batch := list(islice(rule_rows, RULES_PER_PLAN)):
        rules_by_table = defaultdict(list)
        for fields in map(Row.asDict, batch):
            rules_by_table[fields.pop("target_table")].append(Rule(**fields))
        results = [
            (
                evaluate_rules(tables[name], rules)
                if name in tables
                else build_error_results(spark, rules)
            )
            for name, rules in rules_by_table.items()
        ]
        results_table.append(union_all(results))
    return results_table.read_or_empty(RULE_RESULT_SCHEMA)


def quality_raw_suite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the raw catalog: schema, null ids and titles, feature ranges and row count."""
    return run_suite(Lake(spark, source_dir, warehouse_dir), "raw")


def quality_staging_suite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the enriched tracks: primary key, derived ratio, column types and row count."""
    return run_suite(Lake(spark, source_dir, warehouse_dir), "staging")


def quality_fact_suite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the streams fact table: keys, play counts and row count."""
    return run_suite(Lake(spark, source_dir, warehouse_dir), "marts")


def quality_gate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    suites: Sequence[str] = SUITES,
) -> DataFrame:
    """Run the suites concurrently and return a summary per suite with an overall ``all_passed`` flag.

    Each rule's result is logged and written to ``ops/quality_verdicts``. If a suite raises an exception,
    all its rules are reported as errors and the other suites still run.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    result_rows = chain(
        *run_concurrently(spark, lambda suite: _evaluate_suite(lake, suite), suites)
    )
    results = create_small_df(spark, result_rows, f"suite string, {RULE_RESULT_SCHEMA}")
    lake.table("ops", "quality_verdicts").replace(results)
    passed = F.col("status") == "pass"
    summary = results.groupBy("suite").agg(
        F.count("*").cast("int").alias("rules"),
        F.count_if(passed).cast("int").alias("rules_passed"),
        F.bool_and(passed).alias("passed"),
    )
    return summary.withColumn("all_passed", results.agg(F.bool_and(passed)).scalar())


def model_key_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test the keys of all models. ``failures`` is the number of null rows or duplicated values."""
    lake = Lake(spark, source_dir, warehouse_dir)
    if not FACT_STREAMS.is_stored_in(lake):
        # Compute these upstream models once to avoid recomputing them for every downstream model.
        run_concurrently(
            spark,
            lambda model: model.derive_once(lake),
            [ENRICHED_TRACKS, CHART_SONGS, PLAY_WINDOWS],
        )
    return run_key_tests(lake)


def quality_rule_runner(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tables: Sequence[str] = RULE_TARGETS,
) -> DataFrame:
    """Evaluate the rules defined in the ``quality_rules`` table, so adding a rule needs no code change.

    A rule is reported as an error if its target is not in ``tables`` or it cannot be evaluated.
    Rules on ``play_events`` also cover events landed from the stream.
    """
    lake = Lake(spark, source_dir, warehouse_dir)
    target_tables = {
        name: lake.raw_table(name).read()
        for name in tables
        if lake.raw_table(name).exists()
    }
    if "play_events" in target_tables and lake.holds("live", LANDED_EVENTS):
        target_tables["play_events"] = lake.events()
    return run_declared_rules(lake.raw("quality_rules"), target_tables).select(
        "rule_id", "checked", "failing", "status"
    )


def _evaluate_suite(lake: Lake, suite: str) -> list[tuple]:
    rules = load_suite_rules(suite)
    try:
        results = evaluate_rules(SUITE_TABLES[suite](lake), rules).collect()
    except Exception:
        log.exception("The %s suite crashed.", suite)
        results = build_error_results(lake.spark, rules).collect()
    for result in sorted(results):
        log.info("%s suite: %s", suite, result.asDict())
    return [(suite, *result) for result in results]
