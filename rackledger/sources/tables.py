"""Read source tables and validate them against their declared schemas.

A *location* is a Parquet path, or `catalog:` followed by a table name. A *source* specifies the locations of all
tables in one of three ways:

- a directory containing `<table>.parquet` for each table;
- `catalog:<database>`, a database containing the tables under their own names;
- a mapping from table name to a location or a DataFrame, for tables stored in different places.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rackledger.session import side_by_side
from rackledger.sources.schemas import ALL_SCHEMAS

Source = str | Mapping[str, str | DataFrame]

_CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def parse_catalog_name(location: str) -> str | None:
    """Return the name in a `catalog:` location, or None if the location is a path."""
    return (
        location.removeprefix(_CATALOG_PREFIX)
        if location.startswith(_CATALOG_PREFIX)
        else None
    )


def resolve_table_location(source: Source, table: str) -> str | DataFrame:
    """Return the location or DataFrame for `table` in `source`."""
    if isinstance(source, Mapping):
        return source[table]
    return (
        f"{source}.{table}"
        if parse_catalog_name(source)
        else f"{source.rstrip('/')}/{table}.parquet"
    )


def get_sql_identifier(source: Source, table: str) -> str:
    """Return a session-independent SQL identifier for a source table."""
    location = resolve_table_location(source, table)
    if not isinstance(location, str):
        raise ValueError(
            f"{table} must be stored in a folder or the catalog, since a DataFrame ends with its session"
        )
    return (
        parse_catalog_name(location) or "parquet.`" + location.replace("`", "``") + "`"
    )


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Validate `df` against `schema` and select the declared columns in order, dropping any extra columns."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df if df.columns == schema.names else df.select(*schema.names)


def scan_source(
    spark: SparkSession,
    location: str | DataFrame,
    schema: StructType,
    table: str,
    *,
    keep_extra: bool = False,
) -> DataFrame:
    """Read a table from a path or the catalog, failing fast if it does not match `schema`.

    The stored schema is validated rather than overridden, because Spark reads missing Parquet columns as nulls.
    """
    if isinstance(location, str):
        catalog_name = parse_catalog_name(location)
        df = spark.table(catalog_name) if catalog_name else spark.read.parquet(location)
    else:
        df = location
    conformed_df = conform_to_schema(df, schema, table)
    return df if keep_extra else conformed_df


def read_table(
    spark: SparkSession, source: Source, table: str, *, keep_extra: bool = False
) -> DataFrame:
    """Read one of the source tables."""
    return scan_source(
        spark,
        resolve_table_location(source, table),
        ALL_SCHEMAS[table],
        table,
        keep_extra=keep_extra,
    )


def read_tables(
    spark: SparkSession, source: Source, *tables: str, keep_extra: bool = False
) -> list[DataFrame]:
    """Read several source tables, listing their files concurrently, and return them in the requested order."""
    return side_by_side(
        spark,
        lambda table: read_table(spark, source, table, keep_extra=keep_extra),
        tables,
    )
