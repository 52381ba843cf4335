"""Data quality checks to run on the source tables before the reports."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from rackledger.functions.identifiers import datastore_of, lacks_domain, project_id
from rackledger.functions.numbers import parse_decimal, parse_integer
from rackledger.operators.relational import is_text, union_by_name, zero_fill
from rackledger.session import side_by_side
from rackledger.sources.schemas import SCHEMAS
from rackledger.sources.sinks import replace_snapshot
from rackledger.sources.storage import new_scratch_path
from rackledger.sources.tables import Source, read_table, read_tables


class UnparsableInput(ValueError):
    """Raised in strict mode when the input contains a value that the reports cannot parse."""


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: row and null counts, plus blank count, padded count and maximum length for strings.

    Rows are exploded into cells, which are partially aggregated before the shuffle. One aggregate per column and
    metric would make a wide table's plan too large for code generation, and several times slower.
    """
    text, trimmed = col("text"), trim("text")
    cells = union_by_name(
        *[
            _cells(df).withColumn("table_name", lit(table))
            for table, df in tables.items()
        ]
    )
    metrics = cells.groupBy("table_name", "position").agg(
        count("*").alias("row_count"),
        count_if(text.isNull()).alias("null_count"),
        count_if(trimmed == "").alias("blank_count"),
        count_if((trimmed != "") & (trimmed != text)).alias("padded_count"),
        F.max(length(text)).alias("max_length"),
    )
    column_metadata = [
        {
            "table_name": table,
            "position": position,
            "column_name": name,
            "is_text": is_text(df, name),
        }
        for table, df in tables.items()
        for position, name in enumerate(df.columns)
    ]
    columns_df = metrics.sparkSession.createDataFrame(
        pa.Table.from_pylist(column_metadata)
    )
    count_cols = ("row_count", "null_count", "blank_count", "padded_count")
    profiles = zero_fill(
        columns_df.join(metrics, ["table_name", "position"], "left"), count_cols
    )
    text_metrics = [
        when(col("is_text"), col(name)).alias(name)
        for name in (*count_cols[2:], "max_length")
    ]
    return profiles.select("table_name", "column_name", *count_cols[:2], *text_metrics)


def _cells(rows: DataFrame) -> DataFrame:
    """Explode rows into (`position`, `text`) cells. Non-strings only need a null check, so they become '' or null."""
    cell_exprs = [
        f"`{name}`" if is_text(rows, name) else f"nvl2(`{name}`, '', NULL)"
        for name in rows.columns
    ]
    return rows.selectExpr(
        f"posexplode(array({', '.join(cell_exprs)})) AS (position, text)"
    )


def source_scan_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every source table against its declared schema and profile its columns."""
    return profile_tables(
        dict(zip(SCHEMAS, read_tables(spark, source, *SCHEMAS), strict=True))
    )


def parse_failures() -> dict[str, dict[str, Column]]:
    """Return the parse failure condition for each column that the reports parse, keyed by table and column."""
    return {
        "vm_info": {
            "host_name": lacks_domain("host_name"),
            "visdk_server": lacks_domain("visdk_server"),
            "vm_path": datastore_of("vm_path").isNull(),
        },
        "host_info": {"num_cpu": parse_integer("num_cpu").isNull()},
        "project_vms": {
            "vm_cpus": parse_integer("vm_cpus").isNull(),
            "vm_memory_gb": parse_decimal("vm_memory_gb").isNull(),
            "project_ref": project_id("project_ref").isNull(),
        },
    }


def split_unparsable(
    rows: DataFrame, failure_conditions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid). Invalid rows list their unparsable columns and values in `offences`."""
    checks = [
        when(
            isnotnull(name) & fails,
            struct(lit(name).alias("column_name"), col(name).alias("bad_value")),
        )
        for name, fails in failure_conditions.items()
    ]
    is_invalid = coalesce(*checks).isNotNull()
    return rows.filter(~is_invalid), rows.filter(is_invalid).withColumn(
        "offences", array_compact(array(*checks))
    )


def strict_input_quarantine(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine rows whose host names, paths, numbers or project references cannot be parsed.

    Each table is split into `<target>/clean/<table>` and `<target>/quarantine/<table>`, and the quarantined values
    are returned with their counts. With `strict`, any such value fails the job before anything is written.
    """
    target = target or new_scratch_path(spark, "screened")
    splits = {
        table: split_unparsable(
            read_table(spark, source, table, keep_extra=True), failure_conditions
        )
        for table, failure_conditions in parse_failures().items()
    }
    if strict:
        for table, (_, invalid_df) in splits.items():
            if error := invalid_df.select(inline("offences")).first():
                raise UnparsableInput(
                    f"cannot parse {table}.{error.column_name}: {error.bad_value!r}"
                )

    def write_splits(table: str) -> DataFrame:
        valid_df, invalid_df = splits[table]
        replace_snapshot(valid_df, f"{target}/clean/{table}")
        quarantine_df = replace_snapshot(invalid_df, f"{target}/quarantine/{table}")
        return quarantine_df.select(lit(table).alias("table_name"), inline("offences"))

    errors_df = union_by_name(*side_by_side(spark, write_splits, splits))
    return errors_df.groupBy("table_name", "column_name", "bad_value").agg(
        count("*").alias("row_count")
    )
