"""Catalog deployment of the client mapping for SQL consumers that use their own Spark sessions."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from rackledger.estate.ownership import DEFAULT_HOSTING, SharedHosting
from rackledger.functions.numbers import total
from rackledger.functions.text import fold_columns
from rackledger.functions.times import timestamp_literal
from rackledger.operators.skew import get_shuffle_partitions, compute_num_partitions
from rackledger.plans.period import PREVIOUS_CLOSE
from rackledger.plans.reports import publish_client_mapping
from rackledger.session import side_by_side
from rackledger.sources.sinks import replace_snapshot
from rackledger.sources.storage import new_scratch_path
from rackledger.sources.tables import Source, read_table, read_tables

# Spark sizes tasks by shuffle bytes, but sorting and counting a reading takes about 10x its shuffle size in memory.
_READER_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def catalog_view_deployment(
    spark: SparkSession,
    source: Source,
    database: str | None = None,
    view: str = "sustainability_clients",
    loaded_before: datetime = PREVIOUS_CLOSE,
    hosting: SharedHosting = DEFAULT_HOSTING,
) -> DataFrame:
    """Deploy the mapping's source tables and a persistent view, and show that the view reflects an incremental load.

    Readings received before `loaded_before` are loaded first (stage `initial`). The rest are then appended, and the
    unchanged view is read by name from a new session (stage `appended`). Returns per-client totals for each stage.
    Tables in an existing `database` are replaced; if it is omitted, a new database is created in shared storage.
    """
    scratch_path, database = (
        new_scratch_path(spark, "catalog"),
        database or f"estate_{uuid.uuid4().hex}",
    )
    readings = read_table(spark, source, "sustainability", keep_extra=True)
    config_items, companies = read_tables(spark, source, "config_items", "companies")
    is_initial_load = col("received_at") < timestamp_literal(loaded_before)
    tables = {
        "sustainability": readings.filter(is_initial_load),
        "config_items": config_items,
        "companies": companies,
    }

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{folder}}",
        folder=f"{scratch_path}/tables",
    )
    side_by_side(
        spark,
        lambda name: replace_snapshot(tables[name], f"catalog:{database}.{name}"),
        tables,
    )
    publish_client_mapping(
        spark, f"catalog:{database}", hosting, f"catalog:{database}.{view}"
    )
    partitions = max(
        get_shuffle_partitions(spark), compute_num_partitions(spark, readings.count())
    )
    initial_totals = _client_totals(
        _read_in_new_session(spark, f"{database}.{view}", partitions), "initial"
    )
    initial_totals.write.parquet(f"{scratch_path}/stages")

    readings.filter(~is_initial_load).write.insertInto(f"{database}.sustainability")
    updated_totals = _client_totals(
        _read_in_new_session(spark, f"{database}.{view}", partitions), "appended"
    )
    updated_totals.write.mode("append").parquet(f"{scratch_path}/stages")
    return spark.read.schema(initial_totals.schema).parquet(f"{scratch_path}/stages")


def _read_in_new_session(spark: SparkSession, view: str, partitions: int) -> DataFrame:
    """Read `view` in a new session tuned for partition size and skewed meters, as views cannot set Spark configs."""
    reader_session = spark.newSession()
    for key, value in (
        _READER_SETTINGS | {"spark.sql.shuffle.partitions": partitions}
    ).items():
        reader_session.conf.set(key, value)
    return reader_session.table(view)


def _client_totals(mapped: DataFrame, stage: str) -> DataFrame:
    totals = mapped.groupBy(*fold_columns("client", "client_cluster")).agg(
        count("*").alias("view_rows"),
        count_distinct("reading_id").alias("readings"),
        total("energy_wh").alias("energy_wh"),
    )
    return totals.select(lit(stage).alias("stage"), "*")
