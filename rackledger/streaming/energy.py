"""Streaming jobs for energy readings.

There are too many readings to keep in streaming state indefinitely, and a watermark would drop late data. Instead,
each job deduplicates against a stored table, scanning only the date partitions that a batch touches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rackledger.estate.ownership import DEFAULT_HOSTING, SharedHosting
from rackledger.estate.readings import is_valid_reading
from rackledger.functions.text import fold_columns
from rackledger.functions.times import truncate_to_date, seconds_interval, time_bucket
from rackledger.operators.relational import lookup_join
from rackledger.plans.energy import resource_ownership
from rackledger.sources.keyed_table import KeyedTable
from rackledger.sources.ledger import WriteAheadLog, AppendOnlyTable
from rackledger.sources.storage import store_table
from rackledger.sources.tables import Source
from rackledger.streaming.job import Pace, StreamJob

_ATTRIBUTED_READINGS_SCHEMA = """reading_id bigint, resource_name string, measured_at timestamp_ntz, energy_wh bigint, co2_g double,
    client string, client_cluster string, received_date date"""
_CLIENT_READINGS_SCHEMA = "reading_id bigint, client string, energy_wh bigint, is_late boolean, reading_date date, received_date date"
_CLIENT_DAILY_ENERGY_SCHEMA = "client string, reading_date date, readings bigint, energy_wh bigint, late_readings bigint"
_BUSY_READINGS_SCHEMA = "reading_id bigint, resource_name string, measured_at timestamp_ntz, cpu_pct double, received_date date"
_BUSY_PERIODS_SCHEMA = "resource_name string, first_at timestamp_ntz, last_at timestamp_ntz, readings bigint, peak_cpu_pct double"


class _ReadingAttributionJob(StreamJob):
    """Base class for jobs that attribute readings to owners using an ownership snapshot taken at startup."""

    def __init__(self, spark: SparkSession, target: str, hosting: SharedHosting):
        super().__init__(spark, target)
        self._hosting = hosting
        self._owners: DataFrame | None = None

    def changes(self, source: Source, trigger: Pace) -> DataFrame:
        self._owners = store_table(
            resource_ownership(self.spark, source, self._hosting), "owners"
        )
        return self.arrivals(source, "sustainability", trigger)

    def _with_owners(self, batch_df: DataFrame) -> DataFrame:
        return lookup_join(
            batch_df,
            self._owners,
            ("resource_name", "resource_name"),
            ["client", "client_cluster"],
        )


class AttributedReadings(_ReadingAttributionJob):
    """Append each reading exactly once, with its client and client cluster, to a table partitioned by received date."""

    def __init__(
        self, spark: SparkSession, target: str, hosting: SharedHosting = DEFAULT_HOSTING
    ):
        super().__init__(spark, target, hosting)
        self._readings = AppendOnlyTable(
            spark,
            f"{target}/readings",
            _ATTRIBUTED_READINGS_SCHEMA,
            "reading_id",
            "received_date",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = batch_df.withColumn("received_date", truncate_to_date("received_at"))
        self._readings.append_new(readings, self._with_owners)

    def read(self) -> DataFrame:
        return self._readings.read().drop("received_date")


class ClientDailyEnergy(_ReadingAttributionJob):
    """Maintain daily energy usage per client by adding each batch's new readings to the stored totals."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        hosting: SharedHosting = DEFAULT_HOSTING,
        late_after_hours: int = 48,
    ):
        super().__init__(spark, target, hosting)
        self._late_after = timedelta(hours=late_after_hours)
        self._totals = KeyedTable(
            spark,
            f"{target}/daily",
            _CLIENT_DAILY_ENERGY_SCHEMA,
            ["client", "reading_date"],
        )
        self._journal = WriteAheadLog(
            spark,
            f"{target}/journal",
            _CLIENT_READINGS_SCHEMA,
            "reading_id",
            "received_date",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        time_columns = {
            "is_late": col("received_at") > col("measured_at") + self._late_after,
            "reading_date": truncate_to_date("measured_at"),
            "received_date": truncate_to_date("received_at"),
        }
        readings = batch_df.filter(is_valid_reading()).withColumns(time_columns)
        increments = self._journal.admit(
            readings, self._totals.version(), self._with_owners
        ).selectExpr(
            "client",
            "reading_date",
            "1 AS readings",
            "energy_wh",
            "int(is_late) AS late_readings",
        )
        agg_exprs = [
            F.sum(name).alias(name)
            for name in ("readings", "energy_wh", "late_readings")
        ]
        daily_groups = increments.unionByName(
            self._totals.read_matching(increments)
        ).groupBy("client", "reading_date")
        self._totals.upsert(daily_groups.agg(*agg_exprs))

    def read(self) -> DataFrame:
        return self._totals.read()


class BusyPeriods(StreamJob):
    """Sessionize high-CPU readings into periods per resource, including open ones. A late reading may merge two."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        min_cpu_pct: float = 80.0,
        max_gap_hours: float = 25.0,
    ):
        super().__init__(spark, target)
        self._busy_from_pct = min_cpu_pct
        self._max_gap_s = int(timedelta(hours=max_gap_hours).total_seconds())
        self._periods = KeyedTable(
            spark, f"{target}/periods", _BUSY_PERIODS_SCHEMA, ["resource_name"]
        )
        self._journal = WriteAheadLog(
            spark,
            f"{target}/journal",
            _BUSY_READINGS_SCHEMA,
            "reading_id",
            "received_date",
        )

    def changes(self, source: Source, trigger: Pace) -> DataFrame:
        readings = self.arrivals(source, "sustainability", trigger).dropna(
            subset=["resource_name", "measured_at"]
        )
        busy_df = readings.filter(col("cpu_pct").between(self._busy_from_pct, 100))
        received_date = truncate_to_date("received_at").alias("received_date")
        return busy_df.select(
            "reading_id",
            *fold_columns("resource_name"),
            "measured_at",
            "cpu_pct",
            received_date,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_periods = self._journal.admit(batch_df, self._periods.version()).select(
            "resource_name",
            col("measured_at").alias("first_at"),
            col("measured_at").alias("last_at"),
            lit(1).alias("readings"),
            col("cpu_pct").alias("peak_cpu_pct"),
        )
        periods = new_periods.unionByName(self._periods.read_matching(new_periods))
        self._periods.upsert(merge_periods(periods, self._max_gap_s))

    def read(self) -> DataFrame:
        return self._periods.read()


def merge_periods(periods: DataFrame, max_gap_s: int) -> DataFrame:
    """Merge each resource's periods that overlap or are at most `max_gap_s` seconds apart.

    Periods that start in the same `max_gap_s` time bucket always merge, so they are pre-aggregated. This limits the
    window to one row per bucket, regardless of how often a resource reports.
    """
    if max_gap_s < 1:
        raise ValueError("the gap must be at least one second")
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("readings").alias("readings"),
        F.max("peak_cpu_pct").alias("peak_cpu_pct"),
    ]
    bucketed_df = periods.groupBy(
        "resource_name", time_bucket("first_at", max_gap_s)
    ).agg(*agg_exprs)
    window = Window.partitionBy("resource_name").orderBy("first_at")
    cutoff = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + seconds_interval(max_gap_s)
    flagged_df = bucketed_df.withColumn("breaks", col("first_at") > cutoff)
    sessionized_df = flagged_df.withColumn("period", count_if("breaks").over(window))
    return (
        sessionized_df.groupBy("resource_name", "period").agg(*agg_exprs).drop("period")
    )
