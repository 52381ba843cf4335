"""Datastore parsing and VM-to-datastore lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from rackledger.estate.vms import get_current_vms
from rackledger.functions.identifiers import datastore_of, storage_bay
from rackledger.functions.text import raise_if_invalid, fold
from rackledger.operators.cleaning import column_mb_to_gb
from rackledger.operators.relational import get_latest_records, lookup_enrich


def extract_datastore(vms: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add `datastore_name`, parsed from `vm_path`. An unparsable path yields null, or raises if `strict`."""
    name = datastore_of("vm_path")
    is_unparsable = isnotnull("vm_path") & name.isNull()
    return vms.withColumn(
        "datastore_name",
        raise_if_invalid(is_unparsable, "vm_path", name) if strict else name,
    )


def extract_storage_bay(datastores: DataFrame) -> DataFrame:
    """Add `bay`, parsed from each datastore's address."""
    return datastores.withColumn("bay", storage_bay("address"))


def enrich_with_datastores(
    vms: DataFrame, datastores: DataFrame, *, fold_case: bool = True
) -> DataFrame:
    """Add address, capacity, free space and bay from the latest record for each VM's `datastore_name`."""
    columns = [
        col("address").alias("datastore_address"),
        column_mb_to_gb(datastores, "capacity_mb").alias("datastore_capacity_gb"),
        column_mb_to_gb(datastores, "free_space_mb").alias("datastore_free_space_gb"),
        col("free_pct").alias("datastore_free_pct"),
        "bay",
    ]
    join_keys = ("datastore_name", "datastore_name")
    return lookup_enrich(
        vms,
        extract_storage_bay(datastores),
        join_keys,
        columns,
        [desc("record_id")],
        fold_case=fold_case,
    )


def get_latest_datastores(datastores: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each `datastore_name`, with strings normalized."""
    return get_latest_records(
        datastores, "datastore_name", fold("datastore_name"), columns
    )


def get_vm_datastores(vm_info: DataFrame, *columns: str) -> DataFrame:
    """Return one row per VM with its normalized `datastore_name` and the given columns."""
    vms = get_current_vms(vm_info, "vm_path", *columns)
    return vms.select(fold(datastore_of("vm_path")).alias("datastore_name"), *columns)
