"""String helpers for names, comma-separated lists and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null surrogate key components. Do not change it: published keys were hashed with this value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def quoted(column: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + column.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def has_text(text: Column | str) -> Column:
    """Return true for strings that are neither null nor empty."""
    return F.octet_length(text) > 0


def normalize_match_key(text: Column | str) -> Column:
    """Trim and lowercase a title or name for matching."""
    return F.lower(F.trim(text))


def lead_artist_key(artists: Column | str) -> Column:
    """Return the match key of the first name in a comma-separated artist list."""
    return normalize_match_key(F.substring_index(artists, ",", 1))


def distinct_items(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty items."""
    items = F.transform(F.split(text, ","), lambda item: F.trim(item))
    return F.array_distinct(F.array_remove(items, ""))


def column_name(header: Column | str) -> Column:
    """Normalize a file header such as ``Energy (norm)`` to a column name such as ``energy_norm``."""
    return F.btrim(F.regexp_replace(F.lower(header), "[^a-z0-9]+", "_"), F.lit("_"))


def surrogate_key(*columns: str) -> Column:
    """Build a deterministic MD5 key from ``columns`` that distinguishes nulls from empty strings."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))
