"""Consolidated VM inventory: one cleaned row per VM name, enriched from the other sources."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rackledger.estate.datastores import enrich_with_datastores, extract_datastore
from rackledger.estate.vms import build_detail_aggregates, deduplicate_vms
from rackledger.functions.text import fold
from rackledger.operators.cleaning import (
    convert_mb_to_gb,
    shorten_host_names,
    add_import_date,
    trim_names,
)
from rackledger.operators.relational import keep_first_per_group, lookup_enrich

# Columns added by the lookups, in output order.
LOOKUP_COLUMNS = (
    "disk_capacity_gb",
    "cpu_cores_per_socket",
    "cpu_sockets",
    "datastore_address",
    "datastore_capacity_gb",
    "datastore_free_space_gb",
    "datastore_free_pct",
    "bay",
    "network_ip",
    "tools_version",
    "cluster_billing_function",
    "cluster_high_availability",
    "server_checked_out_date",
    "server_hardware_status",
    "server_created_date",
    "server_support_group",
)
# Inventory size columns. Each is integral or fractional, depending on its source column's type.
SIZE_COLUMNS = (
    "vm_unshared_gb",
    "vm_memory_gb",
    "vm_provisioned_gb",
    "disk_capacity_gb",
    "datastore_capacity_gb",
    "datastore_free_space_gb",
)
_INTERNAL_COLUMNS = ("record_id", "exported_at", "vm_key", "datastore_name")


def stage_vm_base(vm_info: DataFrame, *, strict: bool = False) -> DataFrame:
    """Stage VM export rows: shorten host names, convert sizes to gigabytes and extract the datastore name."""
    shortened = shorten_host_names(
        vm_info, ["host_name", "visdk_server"], strict=strict
    )
    converted = convert_mb_to_gb(
        shortened, ["vm_unshared_mb", "vm_memory_mb", "vm_provisioned_mb"]
    )
    return extract_datastore(converted, strict=strict).withColumnRenamed(
        "host_name", "vm_host"
    )


def enrich_with_clusters(
    vms: DataFrame, cluster_info: DataFrame, *, fold_case: bool = True
) -> DataFrame:
    """Add billing function and high availability from the latest `cluster_info` record for each VM's cluster."""
    columns = [
        col(name).alias(f"cluster_{name}")
        for name in ("billing_function", "high_availability")
    ]
    join_keys = ("cluster_name", "cluster_name")
    return lookup_enrich(
        vms, cluster_info, join_keys, columns, [desc("record_id")], fold_case=fold_case
    )


def enrich_vms(
    vm_info: DataFrame,
    vm_details: DataFrame,
    datastores: DataFrame,
    cluster_info: DataFrame,
    server_lifecycle: DataFrame,
    as_of: datetime | None = None,
    *,
    fold_case: bool = True,
    strict: bool = False,
    as_text: bool = False,
) -> DataFrame:
    """Build the enriched VM inventory, using `as_of` as the import date.

    Every input is reduced to one row per key before joining, so lookups never fan out, and the three inputs keyed
    by VM name reuse that partitioning for the join. Leading spaces are trimmed from names only at the end, which
    can produce duplicate names. `strict` raises if a row kept by deduplication has an unparsable host name or path;
    `as_text` casts the lookup columns to strings.
    """
    vms = stage_vm_base(deduplicate_vms(vm_info, fold_case=fold_case), strict=strict)
    vm_key = fold("vm_name", fold_case).alias("vm_key")
    details = vm_details.groupBy(vm_key).agg(*build_detail_aggregates(vm_details))
    latest_lifecycle = keep_first_per_group(
        server_lifecycle.select("*", vm_key), ["vm_key"], [desc("record_id")]
    )
    lifecycle_columns = (
        "checked_out_date",
        "hardware_status",
        "created_date",
        "support_group",
    )
    lifecycle = latest_lifecycle.select(
        "vm_key", *[col(name).alias(f"server_{name}") for name in lifecycle_columns]
    )

    enriched = vms.join(details, "vm_key", "left").join(lifecycle, "vm_key", "left")
    enriched = enrich_with_datastores(enriched, datastores, fold_case=fold_case)
    enriched = enrich_with_clusters(enriched, cluster_info, fold_case=fold_case)

    base_columns = [name for name in vms.columns if name not in _INTERNAL_COLUMNS]
    lookup_columns = (
        [col(name).cast("string") for name in LOOKUP_COLUMNS]
        if as_text
        else LOOKUP_COLUMNS
    )
    return add_import_date(
        trim_names(enriched.select(*base_columns, *lookup_columns), ["vm_name"]), as_of
    )
