"""A snapshot table with one row per VM, updated incrementally from export batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from rackledger.estate.vms import preference
from rackledger.functions.text import name_key
from rackledger.functions.times import truncate_to_date
from rackledger.operators.relational import comparison_keys
from rackledger.sources.keyed_table import KeyedTable
from rackledger.sources.ledger import WriteAheadLog
from rackledger.sources.schemas import SCHEMAS
from rackledger.sources.tables import conform_to_schema

_STATE_COLUMNS = ("record_id", "power_state", "cluster_name", "cpus", "vm_memory_mb")
_VM_SCHEMA = "vm_name string, record_id bigint, power_state string, cluster_name string, cpus int, vm_memory_mb bigint"
_SNAPSHOT_SCHEMA = (
    f"{_VM_SCHEMA}, first_seen timestamp_ntz, last_seen timestamp_ntz, records bigint"
)
_JOURNAL_SCHEMA = f"{_VM_SCHEMA}, exported_at timestamp_ntz, export_date date"


class VmSnapshot:
    """A table of the highest-priority export row, first and last seen timestamps and record count per VM name.

    Batches may overlap, be replayed or arrive out of order: a write-ahead log ensures that each record is
    processed exactly once.
    """

    source_table = "vm_info"

    def __init__(self, spark: SparkSession, target: str):
        self._table = KeyedTable(spark, f"{target}/vms", _SNAPSHOT_SCHEMA, ["vm_name"])
        self._journal = WriteAheadLog(
            spark, f"{target}/journal", _JOURNAL_SCHEMA, "record_id", "export_date"
        )

    def read(self) -> DataFrame:
        """Return the snapshot as of the last completed merge."""
        return self._table.read()

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch by VM name. VMs that are not in the batch are not rewritten."""
        batch = conform_to_schema(batch, SCHEMAS[self.source_table], self.source_table)
        records = batch.select(
            name_key("vm_name").alias("vm_name"),
            *comparison_keys(batch, _STATE_COLUMNS),
            "exported_at",
        )
        new_records = self._journal.admit(
            records.withColumn("export_date", truncate_to_date("exported_at")),
            self._table.version(),
        )
        timestamp_cols = [
            col("exported_at").alias("first_seen"),
            col("exported_at").alias("last_seen"),
        ]
        updates = new_records.select(
            "vm_name", *_STATE_COLUMNS, *timestamp_cols, lit(1).alias("records")
        )
        merged = (
            updates.unionByName(self._table.read_matching(new_records))
            .groupBy("vm_name")
            .agg(
                max_by(struct(*_STATE_COLUMNS), preference()).alias("state"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("records").alias("records"),
            )
        )
        self._table.upsert(merged.select("*", "state.*"))
