"""The six standard estate reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rackledger.estate.adapters import pack_slots, pivot_adapters
from rackledger.estate.client_view import build_client_view_sql
from rackledger.estate.clusters import summarize_clusters
from rackledger.estate.enrichment import enrich_vms
from rackledger.estate.ownership import DEFAULT_HOSTING, SharedHosting, map_clients
from rackledger.estate.projects import (
    DEFAULT_WEIGHTS,
    CapacityWeights,
    capacity_score,
    aggregate_project_totals,
)
from rackledger.estate.services import deduplicate_services
from rackledger.plans.period import PERIOD_CLOSE
from rackledger.sources.sinks import define_view, publish_view, replace_snapshot
from rackledger.sources.storage import new_scratch_path
from rackledger.sources.tables import (
    Source,
    parse_catalog_name,
    read_table,
    read_tables,
    get_sql_identifier,
)

INVENTORY_TABLES = (
    "vm_info",
    "vm_details",
    "datastores",
    "cluster_info",
    "server_lifecycle",
)


def vm_enrichment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    import_time: datetime | None = None,
    *,
    fold_case: bool = True,
    strict: bool = False,
    as_text: bool = False,
) -> DataFrame:
    """Rebuild the consolidated VM inventory, overwrite the snapshot at `target`, and return the new snapshot.

    `import_time` is added to every row and defaults to the current time.
    """
    tables = read_tables(spark, source, *INVENTORY_TABLES)
    inventory = enrich_vms(
        *tables, import_time, fold_case=fold_case, strict=strict, as_text=as_text
    )
    return replace_snapshot(
        inventory, target or new_scratch_path(spark, "vm-inventory")
    )


def closing_vm_inventory(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the VM inventory with the reporting period's close as the import time, so runs are reproducible."""
    return vm_enrichment(spark, source, target, PERIOD_CLOSE)


def cluster_summary(
    spark: SparkSession, source: Source, *, fold_case: bool = True, strict: bool = False
) -> DataFrame:
    """Count CPUs, hosts, VMs and operating systems per registered cluster and hardware signature."""
    tables = read_tables(spark, source, "cluster_info", "host_info", "vm_info")
    return summarize_clusters(*tables, fold_case=fold_case, strict=strict)


def hba_pivot(
    spark: SparkSession,
    source: Source,
    slots: int | None = None,
    *,
    fold_case: bool = True,
) -> DataFrame:
    """Pivot each host's storage adapters into numbered device, World Wide Name (WWN) and status columns."""
    return pivot_adapters(
        read_table(spark, source, "host_adapters"), slots, fold_case=fold_case
    )


def packed_hba_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the adapter pivot with its slot columns packed into one array, for consumers that need a fixed schema."""
    return pack_slots(hba_pivot(spark, source))


def service_dedup(
    spark: SparkSession, source: Source, *, fold_case: bool = True
) -> DataFrame:
    """Deduplicate service records to one per server, application and service name."""
    return deduplicate_services(
        read_table(spark, source, "service_records"), fold_case=fold_case
    ).drop("record_id")


def publish_client_mapping(
    spark: SparkSession,
    source: Source,
    hosting: SharedHosting,
    view: str = "sustainability_clients",
    *,
    fold_case: bool = True,
) -> DataFrame:
    """Publish a view that adds a client and client cluster to every reading, preserving all source columns.

    A `view` of the form `catalog:<name>` is stored in the catalog and persists across sessions.
    """
    readings = read_table(spark, source, "sustainability", keep_extra=True)
    config_items, companies = read_tables(spark, source, "config_items", "companies")
    if view_name := parse_catalog_name(view):
        tables = [
            get_sql_identifier(source, table)
            for table in ("sustainability", "config_items", "companies")
        ]
        return define_view(
            spark,
            build_client_view_sql(*tables, hosting, fold_case=fold_case),
            view_name,
        )
    return publish_view(
        map_clients(readings, config_items, companies, hosting, fold_case=fold_case),
        view,
    )


def sustainability_mapping(
    spark: SparkSession, source: Source, view: str = "sustainability_clients"
) -> DataFrame:
    """Publish the client mapping for the default provider, as a permanent view if `view` is `catalog:<name>`."""
    return publish_client_mapping(spark, source, DEFAULT_HOSTING, view)


def project_resource_summary(
    spark: SparkSession,
    source: Source,
    weights: CapacityWeights = DEFAULT_WEIGHTS,
    *,
    fold_case: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Aggregate CPUs, memory and a weighted capacity score per project and site type, excluding retired clusters."""
    totals = aggregate_project_totals(
        read_table(spark, source, "project_vms"), fold_case=fold_case, strict=strict
    )
    return capacity_score(totals, weights)
