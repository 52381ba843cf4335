"""String normalization and comparison.

The source systems ignore case and trailing spaces, so the same name can arrive in several variants. `fold`
normalizes a string by lowercasing it and trimming trailing spaces; joins, grouping and sorting use that form.
Leading spaces, tabs and accents remain significant, and an empty string is distinct from null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    raise_error,
    rtrim,
    trim,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def fold(text: ColumnOrName, fold_case: bool = True) -> Column:
    """Normalize a string for comparison: trim trailing spaces and, unless `fold_case=False`, lowercase it."""
    trimmed = rtrim(text)
    return lower(trimmed) if fold_case else trimmed


def fold_columns(*col_names: str) -> list[Column]:
    """Normalize the given columns with `fold`, preserving their names."""
    return [fold(name).alias(name) for name in col_names]


def name_key(text: ColumnOrName) -> Column:
    """Normalize a machine name to match the published inventory: lowercase, without leading or trailing spaces."""
    return lower(trim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether a string is empty or contains only spaces; null for null input."""
    return trim(text) == ""


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire string, including any trailing newline, matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def differing_fields(
    left: ColumnOrName, right: ColumnOrName, field_names: Sequence[str]
) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    left, right = as_column(left), as_column(right)
    return concat_ws(
        ",", *[when(~left[name].eqNullSafe(right[name]), name) for name in field_names]
    )


def raise_if_invalid(is_invalid: Column, col_name: str, value: Column) -> Column:
    """Return `value`, or fail the job with an error quoting the row's `col_name` value if `is_invalid` is true."""
    message = concat(lit(f"cannot parse {col_name}: '"), col(col_name), lit("'"))
    return when(is_invalid, raise_error(message)).otherwise(value)
