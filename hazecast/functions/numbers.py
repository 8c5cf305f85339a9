"""Numeric parsing and clamping expressions. Missing values are always represented as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite decimal number, or return null. A plain cast would also accept "NaN", "inf" and "1d"."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to a range. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(part * 100.0, total)


def round_for_ranking(score: Column) -> Column:
    """Round `score` to nine decimal places so that floating-point noise does not affect rankings."""
    return F.round(score, 9)


def double_literal(value: float) -> str:
    """Format `value` as a SQL expression that round-trips to exactly the same double."""
    return f"double('{float(value)!r}')"
