"""Numeric parsing, unit conversion and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, try_divide, when

from rackledger.functions.text import ColumnOrName, as_column, is_blank, is_full_match

MB_PER_GB = 1024

# These patterns are stricter than Spark's casts, which also accept tabs, 'NaN' and suffixes such as '1d'.
_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a string as a 32-bit integer, ignoring surrounding spaces. Returns 0 if blank and null if invalid."""
    return when(
        is_full_match(text, _INTEGER_PATTERN), as_column(text).try_cast("int")
    ).when(is_blank(text), 0)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, ignoring surrounding spaces. Returns 0 if blank and null if invalid."""
    parsed = finite_or_null(as_column(text).try_cast("double"))
    return when(is_full_match(text, _DECIMAL_PATTERN), parsed).when(is_blank(text), 0.0)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def whole_gb(megabytes: ColumnOrName) -> Column:
    """Convert integer megabytes to gigabytes, truncating toward zero."""
    return call_function("div", as_column(megabytes), lit(MB_PER_GB))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def total_gb(megabytes: ColumnOrName) -> Column:
    """Aggregate function: sum megabytes and convert to unrounded gigabytes; 0 if there are no non-null values."""
    return total(as_column(megabytes).cast("double")) / MB_PER_GB


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return when(as_column(denominator) > 0, try_divide(numerator, denominator))


def integer_slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate function: return the least-squares slope, or null if `x` has fewer than two distinct values.

    Both inputs must be non-null integers. The sums are exact, so a series without a trend returns exactly 0,
    whereas `regr_slope` can introduce floating-point error.
    """
    y = as_column(y).cast("decimal(20, 0)")
    x = as_column(x).cast("decimal(10, 0)")
    n = count("*")
    numerator = n * F.sum(x * y) - F.sum(x) * F.sum(y)
    denominator = n * F.sum(x * x) - F.sum(x) * F.sum(x)
    return safe_divide(numerator.cast("double"), denominator.cast("double"))
