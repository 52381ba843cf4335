"""Sinks that publish results as views, snapshots and date-partitioned tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from rackledger.sources.storage import StoragePath, empty_table
from rackledger.sources.tables import parse_catalog_name

_SNAPSHOT_COLUMN = "report_snapshot"
_SNAPSHOT_VALUE = "current"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a session-scoped temporary view, recomputed on each read, and return the view."""
    if parse_catalog_name(name):
        raise ValueError(
            "the catalog stores a view as SQL text, not as a DataFrame: use define_view"
        )
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def define_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Create or replace a persistent catalog view from `query`, and return the view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


def replace_snapshot(df: DataFrame, target: str) -> DataFrame:
    """Overwrite a table in full, keeping no history, and return the written data.

    For a path target, rows are written to the single partition `report_snapshot=current`. Spark stages the partition
    and commits it only when every task has finished, so a failed job leaves the previous snapshot readable. Other
    contents of the directory are unaffected.
    """
    spark = df.sparkSession
    if table_name := parse_catalog_name(target):
        df.write.mode("overwrite").saveAsTable(table_name)
        return spark.table(table_name)
    if StoragePath(spark, _get_snapshot_path(target)).exists():
        _overwrite_snapshot(df, target)
    else:
        df.write.parquet(_get_snapshot_path(target))
    return spark.read.schema(df.schema).parquet(_get_snapshot_path(target))


def _overwrite_snapshot(df: DataFrame, target: str) -> None:
    metrics = Observation()
    out_df = df.observe(metrics, count("*").alias("rows"))
    _overwrite_partitions(
        out_df.select("*", lit(_SNAPSHOT_VALUE).alias(_SNAPSHOT_COLUMN)),
        target,
        _SNAPSHOT_COLUMN,
    )
    if not metrics.get["rows"]:
        # Dynamic overwrite writes no partition for an empty result, which would leave the previous rows in place.
        df.limit(0).write.mode("overwrite").parquet(_get_snapshot_path(target))


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest snapshot that `replace_snapshot` wrote to `target`."""
    table_name = parse_catalog_name(target)
    return (
        spark.table(table_name)
        if table_name
        else spark.read.parquet(_get_snapshot_path(target))
    )


def replace_partitions(df: DataFrame, target: str, partition_col: str) -> None:
    """Overwrite the partitions of a Parquet table that are present in `df`, leaving the others unchanged."""
    _overwrite_partitions(df.hint("rebalance", partition_col), target, partition_col)


def read_partitions(
    spark: SparkSession, target: str, schema: StructType | str
) -> DataFrame:
    """Read all partitions that `replace_partitions` wrote to `target`, in the column order of `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not StoragePath(spark, target).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def _overwrite_partitions(df: DataFrame, target: str, partition_col: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(target)


def _get_snapshot_path(target: str) -> str:
    return f"{target}/{_SNAPSHOT_COLUMN}={_SNAPSHOT_VALUE}"
