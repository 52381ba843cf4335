"""Daily energy totals per resource, updated incrementally from batches of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, when

from rackledger.estate.readings import is_valid_reading
from rackledger.functions.text import fold
from rackledger.functions.times import truncate_to_date
from rackledger.sources.ledger import AppendOnlyTable
from rackledger.sources.schemas import SCHEMAS
from rackledger.sources.sinks import read_partitions, replace_partitions
from rackledger.sources.tables import conform_to_schema

_READINGS = "reading_id bigint, resource_name string, received_at timestamp_ntz, energy_wh bigint, reading_date date"
_DAILY = "resource_name string, reading_date date, readings bigint, energy_wh bigint, last_received_at timestamp_ntz"


class DailyEnergy:
    """A date-partitioned Parquet table at `<target>/daily` that counts each valid reading once, including late data.

    A merge adds the batch's new readings to an append-only table and recomputes the affected partitions from it.
    Both steps are idempotent, so an interrupted merge can be retried with the same batch.
    """

    source_table = "sustainability"

    def __init__(self, spark: SparkSession, target: str):
        self._spark = spark
        self._daily = f"{target}/daily"
        self._readings = AppendOnlyTable(
            spark, f"{target}/readings", _READINGS, "reading_id", "reading_date"
        )
        quarantine_schema = (
            f"{SCHEMAS[self.source_table].toDDL()}, reason string, received_date date"
        )
        self._quarantine = AppendOnlyTable(
            spark,
            f"{target}/quarantine",
            quarantine_schema,
            "reading_id",
            "received_date",
        )

    def read(self) -> DataFrame:
        """Return the reading count, total energy and latest arrival time per normalized resource name and date."""
        return read_partitions(self._spark, self._daily, _DAILY)

    def quarantined(self) -> DataFrame:
        """Return the quarantined readings, deduplicated, with their rejection `reason`."""
        return self._quarantine.read()

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of readings, recomputing only the affected date partitions, including historical ones."""
        batch = conform_to_schema(batch, SCHEMAS[self.source_table], self.source_table)
        reason = when(isnull("measured_at"), "no_time").when(
            isnull("energy_wh"), "no_energy"
        )
        quarantine_cols = {
            "reason": reason.otherwise("negative_energy"),
            "received_date": truncate_to_date("received_at"),
        }
        self._quarantine.append_new(
            batch.filter(~is_valid_reading()).withColumns(quarantine_cols)
        )

        group_keys = {
            "resource_name": fold("resource_name"),
            "reading_date": truncate_to_date("measured_at"),
        }
        affected_dates = self._readings.append_new(
            batch.filter(is_valid_reading()).withColumns(group_keys)
        )
        daily_totals = (
            self._readings.read(affected_dates)
            .groupBy(*group_keys)
            .agg(
                count("*").alias("readings"),
                F.sum("energy_wh").alias("energy_wh"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        replace_partitions(daily_totals, self._daily, "reading_date")
