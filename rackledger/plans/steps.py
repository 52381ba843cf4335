"""Standalone jobs for each step of the standard reports, used to trace the lineage of a published value."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rackledger.estate import (
    adapters,
    clusters,
    datastores,
    enrichment,
    hosts,
    ownership,
    projects,
    vms,
)
from rackledger.estate.ownership import DEFAULT_HOSTING, SharedHosting
from rackledger.estate.projects import DEFAULT_WEIGHTS, CapacityWeights
from rackledger.functions.numbers import safe_divide
from rackledger.functions.text import fold
from rackledger.functions.times import SECONDS_PER_HOUR, truncate_to_date
from rackledger.operators import cleaning, relational, reshape
from rackledger.plans.period import PERIOD_CLOSE
from rackledger.plans.reports import cluster_summary, service_dedup
from rackledger.sources import sinks
from rackledger.sources.storage import new_scratch_path
from rackledger.sources.tables import Source, read_table, read_tables


def scan_source(
    spark: SparkSession, source: Source, table: str = "host_info"
) -> DataFrame:
    """Read one source table with its declared schema."""
    return read_table(spark, source, table)


def publish_view(
    spark: SparkSession, source: Source, view: str = "cluster_summary"
) -> DataFrame:
    """Publish the cluster summary as a SQL view and read it back."""
    return sinks.publish_view(cluster_summary(spark, source), view)


def replace_snapshot(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the snapshot of deduplicated services and read it back."""
    return sinks.replace_snapshot(
        service_dedup(spark, source), target or new_scratch_path(spark, "services")
    )


def extract_vendor(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the vendor from each host record's manufacturer."""
    return hosts.extract_vendor(
        read_table(spark, source, "host_info").select("record_id", "manufacturer")
    )


def extract_model_suffix(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the suffix from each host record's model."""
    return hosts.extract_model_suffix(
        read_table(spark, source, "host_info").select("record_id", "host_model")
    )


def hardware_signature(spark: SparkSession, source: Source) -> DataFrame:
    """Build the hardware signature of each host record."""
    parsed_hosts = hosts.extract_model_suffix(
        hosts.extract_vendor(read_table(spark, source, "host_info"))
    )
    return hosts.hardware_signature(parsed_hosts).select(
        "record_id", "host_name", "hardware_signature"
    )


def host_totals(
    spark: SparkSession, source: Source, *, by_signature: bool = True
) -> DataFrame:
    """Sum CPUs and count hosts per cluster and hardware signature, including unregistered clusters."""
    return hosts.host_totals(
        read_table(spark, source, "host_info"), by_signature=by_signature
    )


def partition_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Add CPU and memory totals to each host record, summed over all records in its cluster."""
    records = cleaning.coerce_measures(
        read_table(spark, source, "host_info"), {"num_cpu": "int"}
    )
    host_sizes = records.select(
        "record_id",
        fold("host_cluster").alias("cluster_key"),
        "num_cpu",
        "host_memory_mb",
    )
    return relational.add_group_totals(
        host_sizes,
        ["cluster_key"],
        {"nb_cpu": "num_cpu", "memory_mb": "host_memory_mb"},
    )


def flag_os_family(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the OS families that each export row matches."""
    return clusters.flag_os_family(
        read_table(spark, source, "vm_info").select("record_id", "vm_name", "os")
    )


def vm_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct VM names and rows with a non-null OS for each cluster in the export."""
    return clusters.count_vms_per_cluster(read_table(spark, source, "vm_info")).select(
        "cluster_key", "nb_vm", "os_total"
    )


def vm_os_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct VM names per OS family for each cluster in the export."""
    return clusters.count_vms_per_cluster(read_table(spark, source, "vm_info")).select(
        "cluster_key", *clusters.OS_FLAGS
    )


def attach_aggregates(spark: SparkSession, source: Source) -> DataFrame:
    """Join host and VM counts to each registered cluster, leaving nulls where it has no hosts or no VMs."""
    cluster_info, host_info, vm_info = read_tables(
        spark, source, "cluster_info", "host_info", "vm_info"
    )
    cluster_totals = hosts.host_totals(host_info, by_signature=False)
    return clusters.join_cluster_aggregates(
        cluster_info, cluster_totals, clusters.count_vms_per_cluster(vm_info)
    )


def zero_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Return one summary row per `cluster_info` record, with no hardware breakdown and null counts filled with 0."""
    return relational.zero_fill(
        attach_aggregates(spark, source), clusters.CLUSTER_COUNTS
    )


def filter_any_present(spark: SparkSession, source: Source) -> DataFrame:
    """Return the adapter rows with at least one populated field besides the host name."""
    return adapters.filter_populated_adapters(
        read_table(spark, source, "host_adapters")
    ).drop("host_key")


def distinct_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate adapter rows and count their occurrences, each of which takes up a slot in the pivot."""
    populated_adapters = filter_any_present(spark, source)
    return relational.deduplicate_with_counts(
        populated_adapters, populated_adapters.columns
    )


def number_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each adapter row a slot number in its host's pivot row."""
    return adapters.assign_adapter_slots(read_table(spark, source, "host_adapters"))


def discover_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of slots that the adapter pivot needs."""
    return reshape.get_max_slot_count(
        adapters.filter_populated_adapters(read_table(spark, source, "host_adapters")),
        ["host_key"],
    )


def unpivot_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each slot into labelled cells, keeping the host name as spelled in the source row."""
    return reshape.unpivot_slots(
        number_slots(spark, source), ["host_key", "host_name"], adapters.ADAPTER_CELLS
    )


def pivot_max(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each host's adapter statuses into one column per slot."""
    slots = range(1, discover_slots(spark, source).first().slots + 1)
    return reshape.pivot_max(
        number_slots(spark, source),
        ["host_key"],
        "slot",
        {"status": "adapter_status"},
        slots,
    )


def keep_first(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest lifecycle record for each VM name, by `record_id`."""
    lifecycle = read_table(spark, source, "server_lifecycle")
    return relational.keep_first_per_group(
        lifecycle, [fold("vm_name")], [desc("record_id")]
    )


def effective_company(
    spark: SparkSession, source: Source, hosting: SharedHosting = DEFAULT_HOSTING
) -> DataFrame:
    """Resolve the company name used as each server's lookup key."""
    servers = read_table(spark, source, "config_items").filter(
        ownership.is_item_class("server")
    )
    resolved = ownership.effective_company(servers, hosting)
    return resolved.select("sys_id", "item_name", "overridden", "effective_company")


def hardware_company(spark: SparkSession, source: Source) -> DataFrame:
    """Join hardware items to companies on company ID."""
    matched = ownership.join_hardware_companies(
        *read_tables(spark, source, "config_items", "companies")
    )
    return matched.select(
        "sys_id",
        "item_name",
        "company_id",
        "company_name",
        "company_cluster",
        "company_code",
    )


def server_company(
    spark: SparkSession, source: Source, hosting: SharedHosting = DEFAULT_HOSTING
) -> DataFrame:
    """Join servers to companies on effective company name."""
    matched = ownership.join_server_companies(
        *read_tables(spark, source, "config_items", "companies"), hosting
    )
    return matched.select(
        "sys_id",
        "item_name",
        "company_id",
        "company_name",
        "company_cluster",
        "company_code",
    )


def match_resources(
    spark: SparkSession, source: Source, hosting: SharedHosting = DEFAULT_HOSTING
) -> DataFrame:
    """Join readings to hardware and server owners on resource name, returning one row per matching combination."""
    readings = read_table(spark, source, "sustainability").select(
        "reading_id", "resource_name"
    )
    hardware = hardware_company(spark, source)
    servers = server_company(spark, source, hosting)
    return ownership.match_resources(readings, hardware, servers).select(
        *readings.columns,
        col("hardware.company_name").alias("hardware_client"),
        col("hardware.company_cluster").alias("hardware_cluster"),
        col("server.company_name").alias("server_client"),
        col("server.company_cluster").alias("server_cluster"),
    )


def prefer_source(
    spark: SparkSession, source: Source, hosting: SharedHosting = DEFAULT_HOSTING
) -> DataFrame:
    """Add `client` to each reading match, preferring `server_client` and falling back to `hardware_client`."""
    candidates = match_resources(spark, source, hosting).select(
        "reading_id", "hardware_client", "server_client"
    )
    return relational.add_coalesced_column(
        candidates, "client", "server_client", "hardware_client"
    )


def append_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Append the reading date and mean power to every reading, preserving any extra source columns."""
    watts = safe_divide(
        col("energy_wh").cast("double") * SECONDS_PER_HOUR, "interval_s"
    )
    readings = read_table(spark, source, "sustainability", keep_extra=True)
    return relational.append_columns(
        readings, {"reading_date": truncate_to_date("measured_at"), "mean_watts": watts}
    )


def keep_preferred_vm(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate export rows by VM name, keeping the row that the inventory uses."""
    return vms.deduplicate_vms(read_table(spark, source, "vm_info")).drop("vm_key")


def stage_vm_base(spark: SparkSession, source: Source) -> DataFrame:
    """Return every export row cleaned for the inventory, before any lookup joins."""
    return enrichment.stage_vm_base(read_table(spark, source, "vm_info"))


def shorten_host_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the short names of each export row's host and management server."""
    name_cols = ["host_name", "visdk_server"]
    return cleaning.shorten_host_names(
        read_table(spark, source, "vm_info").select("record_id", *name_cols), name_cols
    )


def convert_mb_to_gb(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each export row's sizes to whole gigabytes."""
    size_cols = ["vm_unshared_mb", "vm_memory_mb", "vm_provisioned_mb"]
    return cleaning.convert_mb_to_gb(
        read_table(spark, source, "vm_info").select("record_id", *size_cols), size_cols
    )


def extract_datastore(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the datastore name from each export row's path."""
    return datastores.extract_datastore(
        read_table(spark, source, "vm_info").select("record_id", "vm_path")
    )


def extract_storage_bay(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the storage bay from each datastore record's address."""
    return datastores.extract_storage_bay(
        read_table(spark, source, "datastores").select("record_id", "address")
    )


def datastore_enrich(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each export row with the attributes of the datastore named in its path."""
    return datastores.enrich_with_datastores(
        extract_datastore(spark, source), read_table(spark, source, "datastores")
    )


def lookup_enrich(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each export row with cluster attributes from `cluster_info`."""
    vm_info, cluster_info = read_tables(spark, source, "vm_info", "cluster_info")
    return enrichment.enrich_with_clusters(
        vm_info.select("record_id", "cluster_name"), cluster_info
    )


def trim_names(spark: SparkSession, source: Source) -> DataFrame:
    """Trim each export row's VM name to its published form."""
    return cleaning.trim_names(
        read_table(spark, source, "vm_info").select("record_id", "vm_name"), ["vm_name"]
    )


def stamp_import(
    spark: SparkSession, source: Source, import_time: datetime = PERIOD_CLOSE
) -> DataFrame:
    """Prepend the import timestamp to each export row's record ID, VM name and export time."""
    exports = read_table(spark, source, "vm_info").select(
        "record_id", "vm_name", "exported_at"
    )
    return cleaning.add_import_date(exports, import_time)


def exclude_retired(
    spark: SparkSession, source: Source, *, keep_unknown: bool = False
) -> DataFrame:
    """Return the non-retired bookings that count towards project totals."""
    return projects.exclude_retired(
        read_table(spark, source, "project_vms"), keep_unknown=keep_unknown
    )


def extract_project_id(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the project ID from each booking's project reference."""
    return projects.extract_project_id(
        read_table(spark, source, "project_vms").select("vm_name", "project_ref")
    )


def classify_site(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each booking by site type."""
    return projects.classify_site(
        read_table(spark, source, "project_vms").select("vm_name", "high_availability")
    )


def coerce_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each booking's CPUs and memory to the numeric types used for aggregation."""
    types = {"vm_cpus": "int", "vm_memory_gb": "double"}
    return cleaning.coerce_measures(
        read_table(spark, source, "project_vms").select("vm_name", *types), types
    )


def capacity_score(
    spark: SparkSession, source: Source, weights: CapacityWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute the booked capacity score per site type, across all projects."""
    by_site_type = projects.get_active_bookings(
        read_table(spark, source, "project_vms")
    ).groupBy("site_type")
    totals = by_site_type.agg(
        F.sum("cpus").alias("total_cpu"), F.sum("memory_gb").alias("total_memory_gb")
    )
    return projects.capacity_score(totals, weights)
