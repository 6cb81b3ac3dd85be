"""Declarative data quality rules and their evaluation.

All rules for a table are evaluated in a single aggregation over one scan. The exception is a uniqueness
rule, which adds a shuffle of its target column.
"""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tunelake.functions.numbers import total
from tunelake.functions.text import quoted
from tunelake.operators.unions import union_all
from tunelake.sources.tables import create_small_df

RULE_RESULT_SCHEMA = "rule_id bigint, rule_type string, column_name string, checked bigint, failing bigint, status string"


@dataclass(frozen=True)
class Rule:
    """A data quality expectation for a table. Bounds are inclusive, and None means unbounded.

    ``rule_type`` is one of:

    - ``row_count``: the row count is within the bounds.
    - ``column_exists`` and ``column_type``: the column exists, or has ``expected_type``.
    - ``not_null``: the table is non-empty and at least the fraction ``mostly`` of rows (default: all) is non-null.
    - ``between``: at least the fraction ``mostly`` of non-null values are numbers within the bounds.
    - ``unique``: at least the fraction ``mostly`` of non-null values occur exactly once.
    """

    rule_id: int
    rule_type: str
    target_column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    mostly: float | None = None
    expected_type: str | None = None

    @property
    def column(self) -> Column:
        """The target column, quoted to allow special characters in its name."""
        return F.col(quoted(self.target_column))

    @property
    def judges_rows(self) -> bool:
        """Whether this is a row-level rule, which an individual row can violate."""
        return self.rule_type in ("not_null", "between")

    def is_broken(self) -> Column:
        """Return a non-null predicate that is true for rows violating this row-level rule."""
        if self.rule_type == "not_null":
            return self.column.isNull()
        return self.column.isNotNull() & (
            F.isnan(self.column) | ~self.allows(self.column)
        )

    def allows(self, value: Column) -> Column:
        """Return a predicate that is true when ``value`` is within the bounds."""
        meets_min = F.lit(True) if self.min_value is None else value >= self.min_value
        return (
            meets_min
            if self.max_value is None
            else meets_min & (value <= self.max_value)
        )

    def applies_to(self, schema: StructType) -> bool:
        """Return whether the rule can be evaluated on a table with this schema."""
        if self.rule_type in ("row_count", "column_exists"):
            return True
        if self.target_column not in schema.names:
            return False
        if self.rule_type == "between":
            return isinstance(schema[self.target_column].dataType, NumericType)
        return self.rule_type in ("column_type", "not_null", "unique")


def load_suite_rules(suite: str) -> list[Rule]:
    """Load a suite's rules from ``suites.toml``, assigning ids from 1."""
    config = tomllib.loads(
        resources.files(__package__).joinpath("suites.toml").read_text("utf-8")
    )
    return [
        Rule(rule_id, **fields) for rule_id, fields in enumerate(config[suite], start=1)
    ]


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one result per rule, with ``checked`` and ``failing`` counts and a ``status`` of 'pass', 'fail' or 'error'.

    A rule that cannot be evaluated is reported as 'error' and does not affect the others.
    """
    applicable_rules = [rule for rule in rules if rule.applies_to(df.schema)]
    agg_exprs = [
        _row_level_result(rule, df.schema)
        for rule in applicable_rules
        if rule.rule_type != "unique"
    ]
    results = [
        _evaluate_uniqueness(df, rule)
        for rule in applicable_rules
        if rule.rule_type == "unique"
    ]
    if agg_exprs:
        results.append(
            df.agg(F.array(*agg_exprs).alias("verdicts")).select(F.inline("verdicts"))
        )
    errors = build_error_results(
        df.sparkSession, [rule for rule in rules if not rule.applies_to(df.schema)]
    )
    return union_all([*results, errors])


def build_error_results(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build 'error' results for rules that cannot be evaluated."""
    rows = [
        (rule.rule_id, rule.rule_type, rule.target_column, None, None, "error")
        for rule in rules
    ]
    return create_small_df(spark, rows, RULE_RESULT_SCHEMA)


def broken_columns(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of a row's failing columns, or an empty string for a valid row."""
    return F.concat_ws(
        ",",
        *[
            F.when(rule.is_broken(), rule.target_column)
            for rule in rules
            if rule.judges_rows
        ],
    )


def _row_level_result(rule: Rule, schema: StructType) -> Column:
    if rule.rule_type == "column_exists":
        return _rule_result_struct(rule, F.lit(rule.target_column in schema.names))
    if rule.rule_type == "column_type":
        return _rule_result_struct(
            rule,
            F.lit(
                schema[rule.target_column].dataType.simpleString() == rule.expected_type
            ),
        )
    if rule.rule_type == "row_count":
        return _rule_result_struct(rule, rule.allows(F.count("*")), F.count("*"))
    checked = F.count("*") if rule.rule_type == "not_null" else F.count(rule.column)
    return _threshold_result(rule, checked, F.count_if(rule.is_broken()))


def _evaluate_uniqueness(df: DataFrame, rule: Rule) -> DataFrame:
    value_counts = (
        df.select(rule.column.alias("value"))
        .filter(F.isnotnull("value"))
        .groupBy("value")
        .count()
    )
    checked = total("count")
    result = _threshold_result(rule, checked, checked - F.count_if(F.col("count") == 1))
    return value_counts.agg(result.alias("verdict")).select("verdict.*")


def _threshold_result(rule: Rule, checked: Column, failing: Column) -> Column:
    meets_threshold = F.try_divide(checked - failing, checked) >= (
        1.0 if rule.mostly is None else rule.mostly
    )
    return _rule_result_struct(
        rule,
        F.coalesce(meets_threshold, F.lit(rule.rule_type != "not_null")),
        checked,
        failing,
    )


def _rule_result_struct(
    rule: Rule,
    passed: Column,
    checked: Column | None = None,
    failing: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
        F.lit(rule.rule_type).alias("rule_type"),
        F.lit(rule.target_column).cast("string").alias("column_name"),
        F.lit(checked).cast("bigint").alias("checked"),
        F.lit(failing).cast("bigint").alias("failing"),
        F.when(passed, "pass").otherwise("fail").alias("status"),
    )
