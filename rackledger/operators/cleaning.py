"""Cleaning transformations that update or add columns without dropping rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, localtimestamp, trim, upper
from pyspark.sql.types import FractionalType

from rackledger.functions.identifiers import lacks_domain, strip_domain
from rackledger.functions.numbers import (
    MB_PER_GB,
    parse_decimal,
    parse_integer,
    whole_gb,
)
from rackledger.functions.text import raise_if_invalid
from rackledger.functions.times import timestamp_literal

_PARSERS = {"int": parse_integer, "double": parse_decimal}


def shorten_host_names(
    df: DataFrame, columns: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Truncate host names at the first dot and uppercase them. A name with no dot is kept, or raises if `strict`."""
    shortened = {}
    for name in columns:
        short_name = upper(strip_domain(name))
        shortened[name] = (
            raise_if_invalid(lacks_domain(name), name, short_name)
            if strict
            else short_name
        )
    return df.withColumns(shortened)


def column_mb_to_gb(df: DataFrame, name: str) -> Column:
    """Convert a column from MB to GB. Integer types are truncated toward zero; fractional types keep the fraction."""
    is_fractional = isinstance(df.schema[name].dataType, FractionalType)
    return (
        col(name) / MB_PER_GB
        if is_fractional
        else whole_gb(col(name).try_cast("bigint"))
    )


def convert_mb_to_gb(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each `<size>_mb` column with `<size>_gb`, converted by `column_mb_to_gb`."""
    converted = {name: column_mb_to_gb(df, name) for name in columns}
    return df.withColumns(converted).withColumnsRenamed(
        {name: f"{name.removesuffix('_mb')}_gb" for name in columns}
    )


def coerce_measures(
    df: DataFrame, column_types: Mapping[str, str], *, strict: bool = False
) -> DataFrame:
    """Parse string columns as `int` or `double`. Blanks become 0; invalid values become null, or raise if `strict`."""
    parsed = {}
    for name, data_type in column_types.items():
        number = _PARSERS[data_type](name)
        parsed[name] = (
            raise_if_invalid(isnotnull(name) & number.isNull(), name, number)
            if strict
            else number
        )
    return df.withColumns(parsed)


def trim_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from names. Tabs and other whitespace are preserved."""
    return df.withColumns({name: trim(name) for name in columns})


def add_import_date(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Prepend a constant `import_date` column, defaulting to the current timestamp."""
    return df.select(
        (timestamp_literal(as_of) if as_of else localtimestamp()).alias("import_date"),
        "*",
    )
