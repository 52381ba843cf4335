"""Reports on services, their servers and their dependencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    when,
)

from rackledger.estate.services import (
    build_dependency_edges,
    join_offerings,
    get_known_services,
    get_service_servers,
)
from rackledger.estate.vms import get_current_vms
from rackledger.functions.identifiers import BISITE_FLAG, criticality_level, host_key
from rackledger.functions.numbers import zero_if_null, total
from rackledger.functions.text import fold, fold_columns
from rackledger.operators import graph
from rackledger.operators.reach import count_reachable_nodes
from rackledger.operators.relational import get_latest_records, union_by_name, zero_fill
from rackledger.operators.skew import skew_join
from rackledger.sources.storage import materialize
from rackledger.sources.tables import Source, read_table, read_tables


def service_offering_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join each service record to its parent offering."""
    joined = join_offerings(
        *read_tables(spark, source, "service_records", "config_items")
    )
    service_cols = ("record_id", "service_id", "service_name", "parent_offering_id")
    return joined.select(
        *service_cols, "offering_id", "offering_name", "offering_company"
    )


def service_resilience(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each service by whether its VMs span multiple hosts and whether any runs on a two-site cluster."""
    records, vm_info, cluster_info = read_tables(
        spark, source, "service_records", "vm_info", "cluster_info"
    )
    clusters = get_latest_records(
        cluster_info, "cluster_name", fold("cluster_name"), ["high_availability"]
    )
    placements = skew_join(
        get_current_vms(vm_info, "host_name", "cluster_name"), clusters, "cluster_name"
    )
    is_bisite = col("high_availability").eqNullSafe(BISITE_FLAG)
    vms = placements.select(
        "vm_name", host_key("host_name").alias("host"), is_bisite.alias("bisite")
    )
    servers = (
        records.filter(isnotnull("service_id"))
        .groupBy(*fold_columns("service_id"), fold("server_name").alias("vm_name"))
        .agg(F.min(criticality_level("service_criticality")).alias("level"))
    )
    services = (
        skew_join(servers, vms, "vm_name")
        .groupBy("service_id")
        .agg(
            F.min("level").alias("own_level"),
            count("bisite").alias("vm_count"),
            count_distinct("host").alias("host_count"),
            count_if("bisite").alias("bisite_vms"),
        )
    )
    exposure = (
        when(col("host_count") == 0, "unknown")
        .when(col("host_count") == 1, "single_host")
        .when(col("bisite_vms") == 0, "no_bisite")
        .otherwise("spread")
    )
    return services.withColumn("exposure", exposure)


def application_footprint(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate VM CPUs and memory to applications, splitting a shared server equally among its applications."""
    records, vm_info = read_tables(spark, source, "service_records", "vm_info")
    hosted_apps = records.filter(isnotnull("server_name")).select(
        fold("server_name").alias("vm_name"), *fold_columns("app_name")
    )
    vm_app_pairs = hosted_apps.distinct()
    servers = (
        vm_app_pairs.groupBy("vm_name")
        .count()
        .join(get_current_vms(vm_info, "cpus", "vm_memory_mb"), "vm_name")
    )
    return (
        skew_join(vm_app_pairs, servers, "vm_name")
        .groupBy("app_name")
        .agg(
            count("*").alias("server_count"),
            count("count").alias("known_vms"),
            total(col("cpus") / col("count")).alias("cpus"),
            total(col("vm_memory_mb") / col("count")).alias("memory_mb"),
        )
    )


def service_dependency_closure(spark: SparkSession, source: Source) -> DataFrame:
    """List each service's direct and transitive dependencies, with the shortest path length to each."""
    closure = graph.shortest_hops(
        build_dependency_edges(read_table(spark, source, "service_records"))
    )
    return closure.withColumnsRenamed({"src": "service_id", "dst": "depends_on"})


def service_move_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group services by connected component of the dependency graph, so each group's migration is planned together."""
    records = read_table(spark, source, "service_records")
    components = graph.connected_components(
        materialize(build_dependency_edges(records))
    ).withColumnRenamed("node", "service_id")
    services = get_known_services(records).join(components, "service_id", "left")
    members = materialize(
        services.select(
            "service_id", coalesce("component", "service_id").alias("component")
        )
    )
    servers = skew_join(get_service_servers(records), members, "service_id").select(
        "component", "vm_name"
    )
    groups = (
        union_by_name(members, servers)
        .groupBy("component")
        .agg(
            F.min("service_id").alias("group_id"),
            count("service_id").alias("group_size"),
            count_distinct("vm_name").alias("group_servers"),
        )
    )
    return skew_join(members, groups, "component").drop("component")


def service_effective_criticality(spark: SparkSession, source: Source) -> DataFrame:
    """Propagate criticality to dependencies and flag services rated less critical than their dependents."""
    records = read_table(spark, source, "service_records")
    services = get_known_services(records)
    reversed_edges = graph.reverse_edges(build_dependency_edges(records))
    effective_levels = graph.min_reachable_values(
        reversed_edges, services.toDF("node", "effective_level")
    )
    levels = services.join(
        effective_levels.withColumnRenamed("node", "service_id"), "service_id"
    )
    return levels.withColumn("underrated", ~equal_null("own_level", "effective_level"))


def service_dependency_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find circular dependencies as strongly connected components with more than one service."""
    edges = materialize(
        build_dependency_edges(read_table(spark, source, "service_records"))
    )
    members = graph.strongly_connected_components(edges).withColumnRenamed(
        "node", "service_id"
    )
    components = members.groupBy("component").agg(
        F.min("service_id").alias("circle_id"), count("*").alias("circle_size")
    )
    return skew_join(
        members, components.filter(col("circle_size") > 1), "component", "inner"
    ).drop("component")


def service_startup_waves(spark: SparkSession, source: Source) -> DataFrame:
    """Assign startup waves in topological order, dependencies first. Services that depend on a cycle get null."""
    records = read_table(spark, source, "service_records")
    edges = build_dependency_edges(records)
    dependency_stats = (
        edges.groupBy(col("src").alias("node"))
        .count()
        .join(graph.longest_path_lengths(edges), "node")
    )
    services = get_known_services(records).join(
        dependency_stats.withColumnRenamed("node", "service_id"), "service_id", "left"
    )
    wave = when(isnull("count"), 0).otherwise(col("length")).cast("int")
    return services.select(
        "service_id", zero_if_null("count").alias("dependencies"), wave.alias("wave")
    )


def host_failure_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the services that each host's failure would affect, directly or through dependencies."""
    vm_info, records = read_tables(spark, source, "vm_info", "service_records")
    placements = get_current_vms(vm_info, "host_name").filter(isnotnull("host_name"))
    vms = placements.select("vm_name", host_key("host_name").alias("group"))
    hosted_services = skew_join(get_service_servers(records), vms, "vm_name", "inner")
    direct_services = materialize(
        hosted_services.select("group", col("service_id").alias("node")).distinct()
    )
    affected_counts = count_reachable_nodes(
        direct_services,
        materialize(graph.reverse_edges(build_dependency_edges(records))),
    )
    hosts = (
        vms.groupBy("group")
        .agg(count("*").alias("vm_count"))
        .join(
            direct_services.groupBy("group").agg(count("*").alias("direct_services")),
            "group",
            "left",
        )
        .join(affected_counts, "group", "left")
        .withColumnsRenamed({"group": "host_name", "reached": "affected_services"})
    )
    return zero_fill(hosts, ("direct_services", "affected_services"))
