"""Current VM inventory reports: group counts, resource totals, and reclamation and upgrade candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from rackledger.estate.vms import (
    POWERED_OFF,
    RETIRED,
    get_current_vms,
    is_detail_kind,
    get_latest_lifecycle_entries,
)
from rackledger.functions.identifiers import os_family, version_numbers
from rackledger.functions.numbers import total, total_gb
from rackledger.functions.text import fold, fold_columns
from rackledger.operators.ordered import apply_per_group, sum_before, sum_overall
from rackledger.operators.relational import get_latest_records
from rackledger.operators.skew import skew_join
from rackledger.sources.storage import materialize
from rackledger.sources.tables import Source, read_table, read_tables


def vm_groups(
    spark: SparkSession,
    source: Source,
    medium_from_mb: int = 4096,
    large_from_mb: int = 16384,
) -> DataFrame:
    """Count VMs by operating-system family, lifecycle stage and memory size."""
    vm_info, lifecycle = read_tables(spark, source, "vm_info", "server_lifecycle")
    latest_lifecycle = get_latest_lifecycle_entries(lifecycle, "hardware_status")
    memory_mb = col("vm_memory_mb")
    memory_band = (
        when(memory_mb < medium_from_mb, "small")
        .when(memory_mb < large_from_mb, "medium")
        .when(memory_mb.isNotNull(), "large")
    )
    return (
        get_current_vms(vm_info, "os", "vm_memory_mb")
        .join(latest_lifecycle, "vm_name", "left")
        .groupBy(
            os_family("os").alias("os_family"),
            col("hardware_status").alias("lifecycle_stage"),
            memory_band.alias("memory_band"),
        )
        .agg(count("*").alias("vm_count"))
    )


def vm_resource_usage(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = ("tag_customer", "tag_environment"),
) -> DataFrame:
    """Aggregate CPU, memory and disk totals for cost allocation, grouped by any columns of the VM export."""
    vm_info, vm_details = read_tables(spark, source, "vm_info", "vm_details")
    disk_totals = (
        vm_details.filter(is_detail_kind("disk"))
        .select("record_id", *fold_columns("vm_name"), "disk_capacity_mb")
        .distinct()
        .groupBy("vm_name")
        .agg(count("*").alias("disks"), total_gb("disk_capacity_mb").alias("disk_gb"))
    )
    columns = {*by, "cpus", "vm_memory_mb", "vm_provisioned_mb"} - {"vm_name"}
    return (
        get_current_vms(vm_info, *sorted(columns))
        .join(disk_totals, "vm_name", "left")
        .groupBy(*by)
        .agg(
            count("*").alias("vm_count"),
            total("cpus").alias("total_cpu"),
            total_gb("vm_memory_mb").alias("memory_gb"),
            total_gb("vm_provisioned_mb").alias("provisioned_gb"),
            total("disks").alias("disk_count"),
            total("disk_gb").alias("disk_gb"),
        )
    )


def folder_capacity_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up VM count, CPUs and memory for each inventory folder, including its subfolders."""
    vms = get_current_vms(
        read_table(spark, source, "vm_info"), "folder", "cpus", "vm_memory_mb"
    )
    folder_totals = vms.groupBy("folder").agg(
        count("*").alias("vms"),
        F.sum("cpus").alias("cpus"),
        F.sum("vm_memory_mb").alias("memory_mb"),
    )
    segments = array_remove(
        transform(split(coalesce("folder", lit("")), "/"), lambda part: fold(part)), ""
    )
    # Explode the pre-aggregated folder totals, rather than individual VMs, into one row per ancestor.
    ancestors = folder_totals.withColumn("segments", segments).select(
        "*", explode(sequence(lit(0), size("segments"))).alias("depth")
    )
    path = concat(lit("/"), array_join(F.slice("segments", 1, col("depth")), "/"))
    return ancestors.groupBy(path.alias("folder_path"), "depth").agg(
        F.sum("vms").alias("vm_count"),
        total(when(col("depth") == size("segments"), col("vms"))).alias("direct_vms"),
        total("cpus").alias("total_cpu"),
        total("memory_mb").alias("memory_mb"),
    )


def reclaimable_vms(spark: SparkSession, source: Source) -> DataFrame:
    """List retired or powered-off VMs that still hold resources, with their support group. Templates are excluded."""
    vm_info, lifecycle = read_tables(spark, source, "vm_info", "server_lifecycle")
    vm_columns = (
        "power_state",
        "cluster_name",
        "cpus",
        "vm_memory_mb",
        "vm_provisioned_mb",
    )
    vms = get_current_vms(vm_info, "template_flag", *vm_columns)
    latest_lifecycle = get_latest_lifecycle_entries(
        lifecycle, "hardware_status", "support_group", "checked_out_date"
    )
    is_retired = col("hardware_status") == RETIRED
    is_powered_off = col("power_state") == POWERED_OFF
    reason = when(is_retired, "retired").when(is_powered_off, "powered_off")
    return (
        vms.filter(isnotnull("vm_name") & ~col("template_flag").eqNullSafe("true"))
        .join(latest_lifecycle, "vm_name", "left")
        .filter(is_retired | is_powered_off)
        .select(
            "vm_name",
            reason.alias("reason"),
            *vm_columns,
            "support_group",
            "checked_out_date"
        )
    )


def tools_version_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Report per cluster how many versions the VMs' guest tools lag behind the latest version in use."""
    vm_info, vm_details = read_tables(spark, source, "vm_info", "vm_details")
    tools = get_latest_records(
        vm_details.filter(is_detail_kind("tools")),
        "vm_name",
        fold("vm_name"),
        ["tools_version"],
    )
    version_counts = materialize(
        get_current_vms(vm_info, "cluster_name")
        .join(tools, "vm_name", "left")
        .groupBy("cluster_name", version_numbers("tools_version").alias("version"))
        .agg(count("*").alias("vm_count"))
    )
    versions = (
        version_counts.select("version")
        .dropna()
        .distinct()
        .withColumn("estate", lit(True))
    )
    scans = {"older": sum_before(lit(1)), "in_use": sum_overall(lit(1))}
    ranked_versions = apply_per_group(
        versions, ["estate"], lambda df, groups: groups.scan(df, ["version"], scans)
    )
    return skew_join(version_counts, ranked_versions, "version").select(
        "cluster_name",
        array_join(col("version").cast("array<string>"), ".").alias("tools_version"),
        "vm_count",
        (col("in_use") - col("older") - 1).alias("versions_behind"),
    )
