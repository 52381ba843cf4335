"""Streaming jobs for VM exports, VM details and service records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
)

from rackledger.estate.services import SERVICE_KEY, dedup_priority
from rackledger.estate.vms import (
    build_detail_aggregates,
    get_exports_with_object_id,
    preference,
)
from rackledger.functions.text import fold_columns
from rackledger.operators.ordered import OrderedGroups, max_before, apply_per_group
from rackledger.operators.relational import union_by_name
from rackledger.sources.keyed_table import KeyedTable
from rackledger.sources.storage import materialize
from rackledger.sources.tables import Source
from rackledger.streaming.job import Pace, StreamJob

_SERVICES_SCHEMA = """server_name string, app_name string, service_name string, record_id bigint, service_id string,
    service_criticality string, parent_offering_id string, service_sys_id string"""
_VMS_SCHEMA = """vm_name string, record_id bigint, power_state string, cpu_sockets int, disk_capacity_gb bigint,
    network_ip string, tools_version string"""
_TRANSITIONS_SCHEMA = "record_id bigint, object_id string, changed_at timestamp_ntz, from_state string, to_state string"


class CleanServices(StreamJob):
    """Maintain the deduplicated service table, replacing a record when a higher-priority one arrives.

    The streaming state holds one record per server, application and service name.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self._services = KeyedTable(
            spark, f"{target}/services", _SERVICES_SCHEMA, SERVICE_KEY
        )

    def changes(self, source: Source, trigger: Pace) -> DataFrame:
        record = struct(
            "record_id",
            "service_id",
            "service_criticality",
            "parent_offering_id",
            "service_sys_id",
        )
        service_groups = self.arrivals(source, "service_records", trigger).groupBy(
            *fold_columns(*SERVICE_KEY)
        )
        return service_groups.agg(
            min_by(record, dedup_priority()).alias("kept")
        ).select(*SERVICE_KEY, "kept.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._services.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._services.read()


class EnrichedVms(StreamJob):
    """Maintain the enriched VM table from separate export and detail streams, whose rows may arrive in either order.

    A stream-stream join would keep every row of both sides in state. Instead, the streams are unioned and aggregated
    by VM name, so the state holds one row per name and retains details indefinitely until the VM's export arrives.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self._vms = KeyedTable(spark, f"{target}/vms", _VMS_SCHEMA, ["vm_name"])

    def changes(self, source: Source, trigger: Pace) -> DataFrame:
        exports = self.arrivals(source, "vm_info", trigger).select(
            "vm_name",
            struct("record_id", "power_state").alias("export"),
            preference().alias("preference"),
        )
        details = self.arrivals(source, "vm_details", trigger).filter(
            isnotnull("vm_name")
        )
        vm_groups = union_by_name(exports, details).groupBy(*fold_columns("vm_name"))
        enriched_df = vm_groups.agg(
            max_by("export", "preference").alias("export"),
            *build_detail_aggregates(details),
        )
        return enriched_df.filter(isnotnull("export")).select("*", "export.*")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._vms.upsert(batch_df)

    def read(self) -> DataFrame:
        return self._vms.read()


class PowerTransitions(StreamJob):
    """Track VM power state transitions (on, off, suspended), correcting the history when exports arrive late.

    Every export is stored with its previous state, because a late export can create or invalidate a transition at any
    of them. Each batch recomputes previous states only for the VMs it contains and upserts only new or changed rows.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self._steps = KeyedTable(
            spark,
            f"{target}/steps",
            _TRANSITIONS_SCHEMA,
            ["record_id"],
            lookup=["object_id"],
        )

    def changes(self, source: Source, trigger: Pace) -> DataFrame:
        exports = get_exports_with_object_id(
            self.arrivals(source, "vm_info", trigger), "power_state"
        ).dropna()
        return exports.withColumnsRenamed(
            {"exported_at": "changed_at", "power_state": "to_state"}
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self._steps.read_matching(batch_df).withColumn(
            "is_stored", lit(True)
        )
        history = apply_per_group(
            materialize(union_by_name(stored_df, batch_df)),
            ["object_id"],
            _with_previous_state,
        )
        self._steps.upsert(
            history.filter(
                isnull("is_stored") | ~equal_null("from_state", "stored_from")
            )
        )

    def read(self) -> DataFrame:
        return self._steps.read().filter("from_state <> to_state")


def _with_previous_state(steps: DataFrame, machines: OrderedGroups) -> DataFrame:
    """Deduplicate records and recompute `from_state`, keeping the stored value in `stored_from`."""
    records = steps.groupBy("record_id", "object_id", "changed_at", "to_state").agg(
        F.max("is_stored").alias("is_stored"), F.max("from_state").alias("stored_from")
    )
    order_by = ["changed_at", "record_id"]
    lagged_df = machines.scan(
        records, order_by, {"before": max_before(struct(*order_by, "to_state"))}
    )
    return lagged_df.withColumn("from_state", col("before.to_state"))
