"""Project booking reports: resource totals, deduplication, energy usage and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from rackledger.estate.projects import get_active_bookings
from rackledger.estate.readings import sum_energy_by_resource
from rackledger.estate.vms import get_current_vms
from rackledger.functions.numbers import MB_PER_GB, total
from rackledger.functions.text import fold, fold_columns
from rackledger.operators.relational import deduplicate_with_counts, add_group_totals
from rackledger.operators.skew import skew_join
from rackledger.sources.tables import Source, read_table, read_tables


def project_partition_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Add the CPU and memory totals per project and site type to each active booking."""
    bookings = get_active_bookings(read_table(spark, source, "project_vms")).withColumn(
        "lios", fold("lios")
    )
    return add_group_totals(
        bookings,
        ["lios", "site_type"],
        {"total_cpu": "cpus", "total_memory_gb": "memory_gb"},
    )


def project_distinct_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate bookings and count the occurrences of each."""
    bookings = read_table(spark, source, "project_vms")
    return deduplicate_with_counts(bookings, bookings.columns)


def project_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Sum metered VM energy per project. A VM booked to several projects has its energy split equally among them."""
    project_vms, readings = read_tables(spark, source, "project_vms", "sustainability")
    bookings = (
        get_active_bookings(project_vms)
        .filter(isnotnull("vm_name"))
        .select(*fold_columns("vm_name", "lios"))
        .distinct()
    )
    vm_energy = (
        bookings.groupBy("vm_name")
        .count()
        .join(sum_energy_by_resource(readings, "vm_name"), "vm_name")
    )
    energy_shares = vm_energy.select(
        "vm_name", (col("energy_wh") / col("count")).alias("share")
    )
    return (
        skew_join(bookings, energy_shares, "vm_name")
        .groupBy("lios")
        .agg(
            count("*").alias("vm_count"),
            count("share").alias("metered_vms"),
            total("share").alias("energy_wh"),
        )
    )


def project_booking_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each project's booked VM sizes, which determine its capacity score, with the actual sizes.

    `extra_cpus` and `extra_memory_gb` sum actual minus booked size over the bookings where both values are
    non-null. `unknown_vms` counts the bookings whose VM is not in the inventory.
    """
    project_vms, vm_info = read_tables(spark, source, "project_vms", "vm_info")
    bookings = get_active_bookings(project_vms).select(
        *fold_columns("vm_name", "lios"), "cpus", "memory_gb"
    )
    current_vms = get_current_vms(
        vm_info, "record_id", "cpus", "vm_memory_mb"
    ).withColumnRenamed("cpus", "vm_cpus")
    extra_cpus = col("vm_cpus").cast("bigint") - col("cpus")
    extra_memory = col("vm_memory_mb") / MB_PER_GB - col("memory_gb")
    return (
        skew_join(bookings, current_vms, "vm_name")
        .groupBy("lios")
        .agg(
            count("*").alias("bookings"),
            count_if(isnull("record_id")).alias("unknown_vms"),
            count_if((extra_cpus != 0) | (extra_memory != 0)).alias("resized"),
            total(extra_cpus).alias("extra_cpus"),
            total(extra_memory).alias("extra_memory_gb"),
        )
    )
