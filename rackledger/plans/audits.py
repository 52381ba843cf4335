"""Data quality audits for dropped duplicates, ambiguous lookups, join fan-out and orphaned references."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from rackledger.estate.hosts import get_latest_hosts
from rackledger.estate.ownership import (
    DEFAULT_HOSTING,
    SharedHosting,
    effective_company,
    is_item_class,
)
from rackledger.estate.services import SERVICE_KEY, dedup_priority
from rackledger.estate.vms import (
    INSTALLED,
    RETIRED,
    get_current_vms,
    is_detail_kind,
    get_exports_with_object_id,
    preference,
    running_vms,
)
from rackledger.functions.identifiers import host_key, ipv4_addresses
from rackledger.functions.numbers import zero_if_null, total
from rackledger.functions.text import differing_fields, fold, fold_columns, name_key
from rackledger.operators.relational import (
    comparison_keys,
    keep_first_per_group,
    get_latest_records,
    lookup_join,
    union_by_name,
    anti_join,
)
from rackledger.operators.skew import skew_join
from rackledger.sources.tables import Source, read_table, read_tables

_SERVICE_DETAILS = (
    "service_id",
    "child_service_ref",
    "parent_service_ref",
    "app_id",
    "app_class_name",
    "app_subtype",
    "service_criticality",
    "parent_offering_id",
)
_DETAIL_KINDS = ("cpu", "disk", "network", "tools")


def service_duplicate_report(spark: SparkSession, source: Source) -> DataFrame:
    """List each service record dropped by deduplication, with the retained record and the fields that differ."""
    details = struct(*fold_columns(*_SERVICE_DETAILS)).alias("details")
    records = read_table(spark, source, "service_records").select(
        *fold_columns(*SERVICE_KEY), "record_id", "service_sys_id", details
    )
    deduplicated = keep_first_per_group(
        records, SERVICE_KEY, [dedup_priority()]
    ).select(
        *SERVICE_KEY,
        col("record_id").alias("kept_record_id"),
        col("details").alias("kept_details"),
    )
    duplicates = skew_join(records, deduplicated, SERVICE_KEY, nulls_match=True).filter(
        "record_id <> kept_record_id"
    )
    mismatched_fields = differing_fields("details", "kept_details", _SERVICE_DETAILS)
    return duplicates.select(
        "record_id", "kept_record_id", mismatched_fields.alias("differing")
    ).distinct()


def lookup_ambiguity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find enrichment lookup keys with conflicting rows, only one of which is published."""
    details, datastores, clusters, lifecycle = read_tables(
        spark, source, "vm_details", "datastores", "cluster_info", "server_lifecycle"
    )
    detail_kind = fold("detail_kind")
    records = union_by_name(
        _select_lookup_records(
            details.filter(detail_kind.isin(*_DETAIL_KINDS)), detail_kind, "vm_name"
        ),
        _select_lookup_records(datastores, lit("datastore"), "datastore_name"),
        _select_lookup_records(clusters, lit("cluster"), "cluster_name"),
        _select_lookup_records(lifecycle, lit("lifecycle"), "vm_name"),
    )
    variant_counts = (
        records.distinct().groupBy("lookup_name", "lookup_key", "content").count()
    )
    key_counts = variant_counts.groupBy("lookup_name", "lookup_key").agg(
        F.sum("count").alias("records"), count("*").alias("variants")
    )
    return key_counts.filter(col("variants") > 1)


def _select_lookup_records(rows: DataFrame, lookup_name: Column, key: str) -> DataFrame:
    payload_columns = [
        name for name in rows.columns if name not in ("record_id", "detail_kind", key)
    ]
    content = array(
        *[value.cast("string") for value in comparison_keys(rows, payload_columns)]
    )
    return rows.filter(isnotnull(key)).select(
        lookup_name.alias("lookup_name"),
        fold(key).alias("lookup_key"),
        "record_id",
        content.alias("content"),
    )


def mapping_fanout_audit(
    spark: SparkSession, source: Source, hosting: SharedHosting = DEFAULT_HOSTING
) -> DataFrame:
    """Report resources that fan out in the client mapping joins, and the resulting overcount in total energy.

    Matches are counted rather than expanded into rows, so the audit stays small even when the fan-out is large.
    """
    readings, config_items, companies = read_tables(
        spark, source, "sustainability", "config_items", "companies"
    )

    def count_matches(
        items: DataFrame, item_key: str, company_key: str, alias: str
    ) -> DataFrame:
        company_counts = companies.groupBy(fold(company_key).alias(company_key)).count()
        joined = lookup_join(items, company_counts, (item_key, company_key), ["count"])
        return joined.select(
            fold("item_name").alias("resource_name"),
            coalesce("count", lit(1)).alias(alias),
        )

    servers = effective_company(config_items.filter(is_item_class("server")), hosting)
    match_counts = union_by_name(
        count_matches(
            config_items.filter(is_item_class("hardware")),
            "company",
            "sys_id",
            "hardware",
        ),
        count_matches(servers, "effective_company", "company_name", "server"),
    )
    fanout = (
        match_counts.groupBy("resource_name")
        .agg(
            total("hardware").alias("hardware_matches"),
            total("server").alias("server_matches"),
        )
        .withColumn(
            "factor",
            greatest("hardware_matches", lit(1)) * greatest("server_matches", lit(1)),
        )
        .filter(col("factor") > 1)
    )
    reading_totals = readings.groupBy(*fold_columns("resource_name")).agg(
        count("*").alias("reading_rows"), total("energy_wh").alias("energy_wh")
    )
    excess_energy = col("energy_wh") * (col("factor") - 1)
    return (
        fanout.join(reading_totals, "resource_name")
        .withColumn("excess_energy_wh", excess_energy)
        .drop("energy_wh")
    )


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the join key values that silently fail to match in the reports, with a row count for each."""
    vms, details, hosts, adapters, clusters = read_tables(
        spark,
        source,
        "vm_info",
        "vm_details",
        "host_info",
        "host_adapters",
        "cluster_info",
    )
    services, items, companies, readings = read_tables(
        spark, source, "service_records", "config_items", "companies", "sustainability"
    )
    offerings = items.filter(is_item_class("offering"))
    resources = items.filter(is_item_class("hardware", "server"))
    return union_by_name(
        _find_orphan_references("vm_info.cluster_name", vms, clusters, "cluster_name"),
        _find_orphan_references(
            "host_info.host_cluster", hosts, clusters, "cluster_name"
        ),
        _find_orphan_references(
            "host_adapters.host_name", adapters, hosts, "host_name"
        ),
        _find_orphan_references("vm_details.vm_name", details, vms, "vm_name"),
        _find_orphan_references(
            "service_records.server_name", services, vms, "vm_name"
        ),
        _find_orphan_references("config_items.company", items, companies, "sys_id"),
        _find_orphan_references(
            "service_records.parent_offering_id", services, offerings, "sys_id"
        ),
        _find_orphan_references(
            "sustainability.resource_name", readings, resources, "item_name"
        ),
    )


def _find_orphan_references(
    foreign_key: str, rows: DataFrame, targets: DataFrame, target_column: str
) -> DataFrame:
    _, column = foreign_key.split(".")
    key_counts = (
        rows.filter(isnotnull(column))
        .groupBy(fold(column).alias("missing_value"))
        .count()
    )
    target_keys = targets.select(fold(target_column).alias("missing_value")).distinct()
    orphans = anti_join(key_counts, target_keys, "missing_value")
    return orphans.select(
        lit(foreign_key).alias("referrer"),
        "missing_value",
        col("count").alias("row_count"),
    )


def inventory_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the VM export with lifecycle records, project bookings and the server list by machine name."""
    vms, lifecycle, bookings, items = read_tables(
        spark, source, "vm_info", "server_lifecycle", "project_vms", "config_items"
    )

    def tag_source(
        rows: DataFrame, name_column: str, flag: str, *columns: str
    ) -> DataFrame:
        return rows.select(
            name_key(name_column).alias("machine_name"),
            lit(flag).alias("flag"),
            *columns,
        )

    tagged_records = union_by_name(
        tag_source(vms, "vm_name", "in_inventory"),
        tag_source(
            lifecycle, "vm_name", "in_lifecycle", "record_id", "hardware_status"
        ),
        tag_source(bookings, "vm_name", "in_projects"),
        tag_source(items.filter(is_item_class("server")), "item_name", "in_servers"),
    )
    source_flags = ("in_inventory", "in_lifecycle", "in_projects", "in_servers")
    machines = (
        tagged_records.filter(col("machine_name") != "")
        .groupBy("machine_name")
        .agg(
            *[bool_or(col("flag") == flag).alias(flag) for flag in source_flags],
            fold(max_by("hardware_status", "record_id")).alias("hardware_status"),
        )
    )
    in_inventory = col("in_inventory")
    status = col("hardware_status")
    finding = (
        when(in_inventory & ~col("in_lifecycle"), "unregistered")
        .when(in_inventory & (status == RETIRED), "retired_but_present")
        .when(~in_inventory & (status == INSTALLED), "installed_but_absent")
    )
    return machines.withColumn("finding", finding)


def vm_name_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find names shared by multiple VMs, and the capacity omitted when deduplicating by name."""
    columns = ("vm_name", "cluster_name", "power_state", "cpus", "vm_provisioned_mb")
    exports = get_exports_with_object_id(read_table(spark, source, "vm_info"), *columns)
    latest_exports = keep_first_per_group(
        exports, ["object_id"], [desc("exported_at"), desc("record_id")]
    )

    def sum_omitted(measure: str) -> Column:
        return total(measure) - zero_if_null(max_by(measure, preference()))

    name_stats = (
        latest_exports.filter(isnotnull("vm_name"))
        .groupBy(name_key("vm_name").alias("vm_name"))
        .agg(
            count("*").alias("machines"),
            count_distinct("cluster_name").alias("clusters"),
            max_by("object_id", preference()).alias("shown_object_id"),
            sum_omitted("cpus").alias("hidden_cpus"),
            sum_omitted("vm_provisioned_mb").alias("hidden_provisioned_mb"),
        )
    )
    return name_stats.filter(col("machines") > 1)


def vm_spec_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """List the VMs whose declared CPU, disk or NIC count does not match their detail records."""
    vm_info, vm_details = read_tables(spark, source, "vm_info", "vm_details")
    cores = (col("cores_per_socket").cast("bigint") * col("sockets")).alias("cores")
    records = vm_details.filter(~is_detail_kind("tools")).select(
        "record_id", *fold_columns("vm_name", "detail_kind"), cores
    )
    detail_counts = (
        records.distinct()
        .groupBy("vm_name")
        .agg(
            max_by("cores", when(is_detail_kind("cpu"), col("record_id"))).alias(
                "cores"
            ),
            count_if(is_detail_kind("disk")).alias("disks"),
            count_if(is_detail_kind("network")).alias("cards"),
        )
    )
    observed = {
        "cpus": col("cores"),
        "num_virtual_disks": zero_if_null("disks"),
        "nics": zero_if_null("cards"),
    }
    checks = [
        struct(
            lit(name).alias("check_name"),
            col(name).cast("bigint").alias("declared"),
            value.alias("observed"),
        )
        for name, value in observed.items()
    ]
    vms = get_current_vms(vm_info, *observed).filter(isnotnull("vm_name"))
    results = vms.join(detail_counts, "vm_name", "left").select(
        "vm_name", inline(array(*checks))
    )
    return results.filter(~equal_null("declared", "observed"))


def ip_address_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find IPv4 addresses assigned to more than one VM name."""
    nics = read_table(spark, source, "vm_details").filter(
        is_detail_kind("network") & isnotnull("vm_name")
    )
    vm_ips = nics.select(
        explode(ipv4_addresses("ipv4_address")).alias("ip_address"),
        *fold_columns("vm_name"),
    ).distinct()
    ip_stats = vm_ips.groupBy("ip_address").agg(
        count("*").alias("vm_count"),
        F.min("vm_name").alias("first_vm"),
        F.max("vm_name").alias("last_vm"),
    )
    return ip_stats.filter(col("vm_count") > 1)


def vm_placement_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the running VMs whose host is unknown or in another cluster, or whose cluster is registered as retired.

    These VMs cause inconsistencies between the host, cluster and project reports.
    """
    vm_info, host_info, cluster_info = read_tables(
        spark, source, "vm_info", "host_info", "cluster_info"
    )
    vms = running_vms(vm_info, "cluster_name", "host_name").withColumn(
        "host_name", host_key("host_name")
    )
    hosts = get_latest_hosts(host_info, "host_cluster").withColumn(
        "is_listed", lit(True)
    )
    clusters = get_latest_records(
        cluster_info, "cluster_name", fold("cluster_name"), ["install_status"]
    )
    finding = (
        when(isnull("is_listed"), "unknown_host")
        .when(~equal_null("cluster_name", "host_cluster"), "host_in_other_cluster")
        .when(col("install_status") == RETIRED, "retired_cluster")
    )
    placements = skew_join(
        skew_join(vms, hosts, "host_name"), clusters, "cluster_name"
    ).withColumn("finding", finding)
    return placements.dropna(subset="finding").select(
        "vm_name", "cluster_name", "host_name", "host_cluster", "finding"
    )
