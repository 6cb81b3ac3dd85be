"""Column expressions for numeric parsing and safe arithmetic."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Stricter than a cast, which also accepts "1d", "0x1p3" and "NaN".
_MANTISSA = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DECIMAL_NUMBER = _MANTISSA + r"(?:[eE][+-]?[0-9]++)?\z"
SHORT_EXPONENT_NUMBER = _MANTISSA + r"(?:[eE][+-]?[0-9]{1,3})?\z"


def is_finite(number: Column | str) -> Column:
    """Return true unless the value is NaN or infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if all ``columns`` contain finite numbers."""
    return reduce(and_, map(is_finite, columns))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent as a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with up to 20 integer digits, avoiding the precision loss of a double."""
    # Rescaling "1e-99999999" as a decimal would take minutes, so long exponents are cast to double first.
    decimal_type = "decimal(38, 18)"
    direct_cast = F.when(text.rlike(SHORT_EXPONENT_NUMBER), text.try_cast(decimal_type))
    return direct_cast.when(
        text.rlike(DECIMAL_NUMBER), text.try_cast("double").try_cast(decimal_type)
    )


def parse_rounded(text: Column, integer_type: DataType | str) -> Column:
    """Parse a decimal number and round half to even. Return null if it overflows ``integer_type``."""
    fast_path = F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.cast("bigint"))
    return fast_path.otherwise(
        F.bround(parse_decimal(text)).try_cast("bigint")
    ).try_cast(integer_type)


def parse_integer(text: Column, integer_type: DataType | str) -> Column:
    """Parse an integer such as ``7``, ``7.0`` or ``7e2``. Return null if it is fractional or overflows."""
    fast_path = F.when(
        text.rlike(r"\A[+-]?[0-9]++(?:\.0*+)?\z"),
        F.substring_index(text, ".", 1).try_cast(integer_type),
    )
    decimal_value = parse_decimal(text)
    is_underflow = (decimal_value == 0) & text.rlike(r"\A[^eE]*[1-9]")
    return fast_path.when(
        (decimal_value % 1 == 0) & ~is_underflow, decimal_value.try_cast(integer_type)
    )


def without_separators(text: Column | str) -> Column:
    """Remove thousands separators and trim spaces."""
    return F.trim(F.replace(text, F.lit(",")))


def round_to_float32(column: str) -> Column:
    """Round a double to float32 precision, keeping the double type."""
    return F.col(column).cast("float").cast("double")


def divide_if_positive(numerator: str, denominator: str) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(F.col(denominator) > 0, F.try_divide(numerator, denominator))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round down to a multiple of ``step``, as a bigint."""
    return F.try_multiply(F.floor(number / step), F.lit(step))


def total(counts: Column | str) -> Column:
    """Sum ``counts``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(counts), F.lit(0))
