"""Deduplicate VM export rows and query the VM detail and lifecycle tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

from rackledger.functions.text import fold, name_key
from rackledger.operators.cleaning import column_mb_to_gb
from rackledger.operators.relational import (
    comparison_keys,
    keep_first_per_group,
    get_latest_records,
)

POWERED_ON = "poweredon"
POWERED_OFF = "poweredoff"
RETIRED = "retired"
INSTALLED = "installed"


def is_powered_on() -> Column:
    """Return whether the VM in an export row is powered on."""
    return fold("power_state") == POWERED_ON


def is_detail_kind(kind: str) -> Column:
    """Return whether a `vm_details` row is of the given kind: `cpu`, `disk`, `network` or `tools`."""
    return fold("detail_kind") == kind


def preference(fold_case: bool = True) -> Column:
    """Return the sort key for deduplicating export rows by VM name; the row with the largest value is kept.

    Power states are compared as strings with nulls lowest, so a powered-on VM ranks above its powered-off standby
    and a suspended VM ranks above both. Ties are broken by the highest `record_id`.
    """
    return struct(fold("power_state", fold_case).alias("power_state"), "record_id")


def _vm_dedup_order(fold_case: bool = True) -> list[Column]:
    # Sorting by the fields is faster than sorting by the struct.
    sort_key = preference(fold_case)
    return [sort_key["power_state"].desc(), sort_key["record_id"].desc()]


def deduplicate_vms(vm_info: DataFrame, *, fold_case: bool = True) -> DataFrame:
    """Keep the highest-priority export row per VM name, unmodified, and add the normalized name as `vm_key`."""
    keyed = vm_info.withColumn("vm_key", fold("vm_name", fold_case))
    return keep_first_per_group(keyed, ["vm_key"], _vm_dedup_order(fold_case))


def get_current_vms(vm_info: DataFrame, *columns: str) -> DataFrame:
    """Return one row per VM with `vm_name` and the given columns, with strings normalized.

    Names that differ only in leading or trailing spaces are treated as the same VM to avoid double counting.
    All null names form a single group.
    """
    normalized = vm_info.withColumn("vm_name", name_key("vm_name"))
    return keep_first_per_group(normalized, ["vm_name"], _vm_dedup_order()).select(
        "vm_name", *comparison_keys(vm_info, columns)
    )


def running_vms(vm_info: DataFrame, *columns: str) -> DataFrame:
    """Return the VMs from `get_current_vms` that are powered on."""
    return (
        get_current_vms(vm_info, "power_state", *columns)
        .filter(is_powered_on())
        .drop("power_state")
    )


def get_exports_with_object_id(vm_info: DataFrame, *columns: str) -> DataFrame:
    """Return export rows with an `object_id`, which identifies a VM regardless of name. Strings are normalized."""
    exports = vm_info.filter(isnotnull("object_id"))
    return exports.select(
        *comparison_keys(vm_info, ["object_id", "exported_at", "record_id", *columns])
    )


def get_latest_lifecycle_entries(
    server_lifecycle: DataFrame, *columns: str
) -> DataFrame:
    """Return the latest lifecycle record for each `vm_name`, with strings normalized."""
    return get_latest_records(server_lifecycle, "vm_name", fold("vm_name"), columns)


def build_detail_aggregates(vm_details: DataFrame) -> list[Column]:
    """Build aggregate expressions for a VM's largest disk and its latest CPU, network and tools records."""

    def latest_value(kind: str, col_name: str) -> Column:
        return max_by(col_name, when(is_detail_kind(kind), col("record_id")))

    return [
        F.max(
            when(
                is_detail_kind("disk"), column_mb_to_gb(vm_details, "disk_capacity_mb")
            )
        ).alias("disk_capacity_gb"),
        latest_value("cpu", "cores_per_socket").alias("cpu_cores_per_socket"),
        latest_value("cpu", "sockets").alias("cpu_sockets"),
        latest_value("network", "ipv4_address").alias("network_ip"),
        latest_value("tools", "tools_version").alias("tools_version"),
    ]
