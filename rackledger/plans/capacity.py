"""Reports on host and cluster capacity and the resources allocated to VMs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    grouping,
    isnotnull,
    lit,
    max_by,
    when,
)

from rackledger.estate.hosts import get_latest_hosts
from rackledger.estate.projects import DEFAULT_WEIGHTS, CapacityWeights
from rackledger.estate.vms import get_current_vms, is_powered_on, running_vms
from rackledger.functions.identifiers import host_key, model_suffix, vendor
from rackledger.functions.numbers import (
    integer_slope,
    zero_if_null,
    parse_integer,
    safe_divide,
    total,
    whole_gb,
)
from rackledger.functions.text import fold, fold_columns
from rackledger.functions.times import truncate_to_date
from rackledger.operators.relational import (
    rollup_with_total,
    add_share_of_total,
    zero_fill,
)
from rackledger.operators.skew import skew_join
from rackledger.plans.history import cluster_daily_capacity
from rackledger.sources.tables import Source, read_table, read_tables


def cluster_host_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count hosts and sum CPUs per cluster, reporting the CPU total with and without duplicate host rows."""
    host_info = read_table(spark, source, "host_info").withColumn(
        "cpus", parse_integer("num_cpu")
    )
    hosts = host_info.groupBy(*fold_columns("host_cluster", "host_name")).agg(
        count("*").alias("rows"),
        F.sum("cpus").alias("listed"),
        max_by("cpus", "record_id").alias("latest"),
    )
    return hosts.groupBy("host_cluster").agg(
        F.sum("rows").alias("host_rows"),
        count("host_name").alias("nb_hosts"),
        total("listed").alias("total_cpus"),
        total(when(isnotnull("host_name"), col("latest"))).alias("total_cpus_once"),
    )


def hardware_signature_census(spark: SparkSession, source: Source) -> DataFrame:
    """Count hosts, clusters and mixed-hardware clusters for each hardware signature."""
    hosts = get_latest_hosts(
        read_table(spark, source, "host_info"),
        "host_cluster",
        "manufacturer",
        "host_model",
        "cpu_num",
        "cpu_core",
    )
    signature_counts = hosts.groupBy(
        "host_cluster",
        fold(vendor("manufacturer")).alias("vendor"),
        fold(model_suffix("host_model")).alias("model_suffix"),
        "cpu_num",
        "cpu_core",
    ).agg(count("*").alias("hosts"))
    cluster_sizes = signature_counts.groupBy("host_cluster").agg(
        F.sum("hosts").alias("cluster_hosts")
    )
    signature_totals = (
        skew_join(signature_counts, cluster_sizes, "host_cluster")
        .groupBy("vendor", "model_suffix", "cpu_num", "cpu_core")
        .agg(
            F.sum("hosts").alias("host_count"),
            count("host_cluster").alias("cluster_count"),
            count_if(col("cluster_hosts") > col("hosts")).alias("mixed_clusters"),
        )
    )
    return add_share_of_total(signature_totals, "host_share", "host_count")


def host_overcommit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each host's CPU and memory overcommit ratios from the allocations of its running VMs."""
    host_info, vm_info = read_tables(spark, source, "host_info", "vm_info")
    hosts = get_latest_hosts(
        host_info, "host_cluster", "cpu_num", "cpu_core", "host_memory_mb"
    )
    demand = (
        running_vms(vm_info, "host_name", "cpus", "vm_memory_mb")
        .groupBy(host_key("host_name").alias("host_name"))
        .agg(
            count("*").alias("vm_count"),
            F.sum("cpus").alias("vm_cpus"),
            F.sum("vm_memory_mb").alias("vm_memory_mb"),
        )
    )
    measures = ("vm_count", "vm_cpus", "vm_memory_mb")
    return zero_fill(hosts.join(demand, "host_name", "left"), measures).select(
        "host_name",
        "host_cluster",
        *measures,
        safe_divide("vm_cpus", col("cpu_num").cast("bigint") * col("cpu_core")).alias(
            "cpu_ratio"
        ),
        safe_divide("vm_memory_mb", "host_memory_mb").alias("memory_ratio"),
    )


def cluster_failover_headroom(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each cluster has enough memory for its running VMs if its largest host fails."""
    host_info, vm_info = read_tables(spark, source, "host_info", "vm_info")
    vms_by_cluster = running_vms(vm_info, "cluster_name", "vm_memory_mb").groupBy(
        "cluster_name"
    )
    return _compute_failover_headroom(
        host_info, vms_by_cluster.agg(F.sum("vm_memory_mb").alias("demand_mb"))
    )


def _compute_failover_headroom(host_info: DataFrame, demand: DataFrame) -> DataFrame:
    """Compare each cluster's `demand_mb` with its total host memory, excluding the largest host."""
    capacity = (
        get_latest_hosts(host_info, "host_cluster", "host_memory_mb")
        .groupBy(col("host_cluster").alias("cluster_name"))
        .agg(
            count("*").alias("host_count"),
            F.sum("host_memory_mb").alias("host_memory_mb"),
            F.max(zero_if_null("host_memory_mb")).alias("reserve_mb"),
        )
    )
    clusters = capacity.join(demand, "cluster_name", "full")
    return (
        zero_fill(
            clusters.dropna(subset="cluster_name"),
            ("host_count", "host_memory_mb", "reserve_mb", "demand_mb"),
        )
        .withColumn(
            "headroom_mb", col("host_memory_mb") - col("reserve_mb") - col("demand_mb")
        )
        .withColumn("survives", (col("host_count") >= 2) & (col("headroom_mb") >= 0))
    )


def capacity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up allocated capacity by host, with cluster and data center subtotals and a grand total."""
    columns = (
        "data_center",
        "cluster_name",
        "host_name",
        "power_state",
        "cpus",
        "vm_memory_mb",
        "vm_provisioned_mb",
    )
    vms = get_current_vms(read_table(spark, source, "vm_info"), *columns).withColumn(
        "host_name", host_key("host_name")
    )
    rollup_level = (
        when(grouping("data_center") == 1, "estate")
        .when(grouping("cluster_name") == 1, "data_center")
        .when(grouping("host_name") == 1, "cluster")
        .otherwise("host")
    )
    totals = rollup_with_total(
        vms,
        ["data_center", "cluster_name", "host_name"],
        "vm_count",
        count_if(is_powered_on()).alias("running_vms"),
        total("cpus").alias("total_cpu"),
        total("vm_memory_mb").alias("memory_mb"),
        total("vm_provisioned_mb").alias("provisioned_mb"),
        rollup_level.alias("rollup_level"),
    )
    return totals.select("rollup_level", *totals.columns[:-1])


def cluster_capacity_coefficient(
    spark: SparkSession, source: Source, weights: CapacityWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute each cluster's weighted CPU and memory allocation and its share of the estate total."""
    vms = get_current_vms(
        read_table(spark, source, "vm_info"), "cluster_name", "cpus", "vm_memory_mb"
    )
    clusters = vms.groupBy("cluster_name").agg(
        count("*").alias("vm_count"),
        total("cpus").alias("total_cpu"),
        total(whole_gb("vm_memory_mb")).alias("total_memory_gb"),
    )
    weighted = clusters.withColumn(
        "weighted_capacity", weights.weigh("total_cpu", "total_memory_gb")
    )
    return add_share_of_total(weighted, "coefficient", "weighted_capacity")


def cluster_capacity_runway(
    spark: SparkSession,
    source: Source,
    last_day: date | None = None,
    trend_days: int = 56,
) -> DataFrame:
    """Estimate the days until each cluster exhausts its failover headroom, to help plan hardware orders.

    Headroom and growth come from the same daily time series of running VM memory. The series ends on `last_day`
    (default: the latest export date), when headroom is measured. Growth is the least-squares slope over the trailing
    `trend_days`, excluding days on which the cluster had no running VMs. `days_left` is 0 if the cluster already lacks
    failover capacity; otherwise it is null if the cluster is not growing.
    """
    host_info, vm_info = read_tables(spark, source, "host_info", "vm_info")
    last_day = (
        last_day
        or vm_info.agg(truncate_to_date(F.max("exported_at"))).first()[0]
        or date.today()
    )
    daily = cluster_daily_capacity(
        spark, {"vm_info": vm_info}, last_day - timedelta(days=trend_days - 1), last_day
    )
    day_offset = datediff("report_date", lit(last_day))
    trends = daily.groupBy("cluster_name").agg(
        F.sum(when(day_offset == 0, col("memory_mb"))).alias("demand_mb"),
        integer_slope("memory_mb", day_offset).alias("growth_mb_per_day"),
    )
    days_left = (
        when(col("survives"), safe_divide("headroom_mb", "growth_mb_per_day"))
        .otherwise(0.0)
        .alias("days_left")
    )
    return _compute_failover_headroom(host_info, trends).select(
        "cluster_name", "headroom_mb", "growth_mb_per_day", days_left
    )
