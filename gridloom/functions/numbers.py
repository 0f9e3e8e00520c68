"""Numeric expressions. Within the library, missing values are always represented as null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def is_finite(value: Column) -> Column:
    """Return true if finite, false for NaN and infinities, and null for null. Supports predicate pushdown."""
    # Spark orders NaN above infinity, so the upper bound excludes it too.
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse text as a finite double, or null if invalid. A plain cast would also accept ``12d`` and ``NaN``."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100, total)


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of the non-null errors."""
    return F.sqrt(F.avg(error * error))


def double_sql(number: float | None) -> str:
    """Format a number as an SQL double literal without losing precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def double_array(numbers: Iterable[float]) -> Column:
    """Build a literal array of doubles with one JVM call rather than one per element."""
    return F.expr(f"array({', '.join(map(double_sql, numbers))})")
