"""Reports on datastores, storage bays and host storage paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
)

from rackledger.estate.adapters import unpivot_adapters
from rackledger.estate.datastores import (
    get_latest_datastores,
    extract_storage_bay,
    get_vm_datastores,
)
from rackledger.estate.hosts import get_latest_hosts
from rackledger.estate.vms import running_vms
from rackledger.functions.identifiers import host_key
from rackledger.functions.numbers import MB_PER_GB, safe_divide, total, total_gb
from rackledger.functions.text import fold
from rackledger.operators.graph import connected_components
from rackledger.operators.relational import union_by_name, zero_fill
from rackledger.operators.skew import skew_join
from rackledger.sources.storage import materialize
from rackledger.sources.tables import Source, read_table, read_tables


def hba_unpivot(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each host's adapters to long format, with one name-value pair per row."""
    return unpivot_adapters(read_table(spark, source, "host_adapters"))


def hba_path_redundancy(
    spark: SparkSession, source: Source, required_paths: int = 2
) -> DataFrame:
    """Return hosts with fewer than `required_paths` storage adapters online, with their running VM counts."""
    host_info, host_adapters, vm_info = read_tables(
        spark, source, "host_info", "host_adapters", "vm_info"
    )
    join_key = host_key("host_name").alias("host_name")
    adapter_counts = (
        host_adapters.filter(fold("device") != "")
        .groupBy(join_key, fold("device"))
        .agg(bool_or(fold("adapter_status") == "online").alias("online"))
        .groupBy("host_name")
        .agg(count("*").alias("adapters"), count_if("online").alias("online_adapters"))
    )
    vm_counts = (
        running_vms(vm_info, "host_name")
        .groupBy(join_key)
        .agg(count("*").alias("running_vms"))
    )
    hosts = (
        get_latest_hosts(host_info, "host_cluster")
        .join(adapter_counts, "host_name", "left")
        .join(vm_counts, "host_name", "left")
    )
    host_counts = zero_fill(hosts, ("adapters", "online_adapters", "running_vms"))
    return host_counts.filter(col("online_adapters") < required_paths)


def datastore_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the storage provisioned for VMs with each datastore's capacity."""
    vm_info, datastores = read_tables(spark, source, "vm_info", "datastores")
    provisioned_totals = (
        get_vm_datastores(vm_info, "vm_provisioned_mb")
        .groupBy("datastore_name")
        .agg(
            count("*").alias("vm_count"),
            total_gb("vm_provisioned_mb").alias("provisioned_gb"),
        )
    )
    usage = get_latest_datastores(datastores, "capacity_mb").join(
        provisioned_totals, "datastore_name", "left"
    )
    capacity_gb = col("capacity_mb") / MB_PER_GB
    return zero_fill(usage, ("vm_count", "provisioned_gb")).select(
        "datastore_name",
        "vm_count",
        "provisioned_gb",
        capacity_gb.alias("capacity_gb"),
        safe_divide("provisioned_gb", capacity_gb).alias("provisioned_ratio"),
    )


def storage_bay_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate capacity, free space, and datastore, VM and cluster counts per storage bay."""
    datastores, vm_info = read_tables(spark, source, "datastores", "vm_info")
    volumes = get_latest_datastores(
        extract_storage_bay(datastores), "bay", "capacity_mb", "free_space_mb"
    )
    vm_counts = (
        get_vm_datastores(vm_info, "cluster_name")
        .groupBy("datastore_name", "cluster_name")
        .count()
    )
    vm_counts_with_bay = skew_join(
        vm_counts, volumes.select("datastore_name", "bay"), "datastore_name", "inner"
    )
    return (
        union_by_name(volumes, vm_counts_with_bay.drop("datastore_name"))
        .groupBy("bay")
        .agg(
            count("datastore_name").alias("datastore_count"),
            total("capacity_mb").alias("capacity_mb"),
            total("free_space_mb").alias("free_space_mb"),
            total("count").alias("vm_count"),
            count_distinct("cluster_name").alias("cluster_count"),
        )
    )


def storage_failure_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Group clusters connected by shared datastores into failure domains that storage maintenance can affect together.

    For each datastore, edges link its clusters only to the one with the lowest name. This avoids generating every
    cluster pair when a datastore serves thousands of clusters.
    """
    vms = get_vm_datastores(
        read_table(spark, source, "vm_info"), "cluster_name"
    ).filter(isnotnull("cluster_name"))
    usage = materialize(vms.groupBy("cluster_name", "datastore_name").count())
    known_usage = usage.filter(col("datastore_name") != "")
    hubs = known_usage.groupBy("datastore_name").agg(F.min("cluster_name").alias("dst"))
    edges = skew_join(known_usage, hubs, "datastore_name", "inner").select(
        col("cluster_name").alias("src"), "dst"
    )
    components = connected_components(
        materialize(edges.filter("src <> dst").distinct())
    )

    cluster_resources = union_by_name(
        usage.select(col("cluster_name").alias("node"), col("count").alias("vms")),
        hubs.select(col("dst").alias("node"), "datastore_name"),
    )
    clusters = materialize(
        cluster_resources.groupBy("node")
        .agg(F.sum("vms").alias("vms"), count("datastore_name").alias("datastores"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    domains = clusters.groupBy("component").agg(
        F.min("node").alias("domain_id"),
        count("*").alias("domain_clusters"),
        F.sum("datastores").alias("domain_datastores"),
        F.sum("vms").alias("domain_vms"),
    )
    members = clusters.select("component", col("node").alias("cluster_name"))
    return skew_join(members, domains, "component").drop("component")
