"""Shared support for streaming jobs: file sources, triggers and checkpointing."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rackledger.sources.schemas import SCHEMAS
from rackledger.sources.storage import StoragePath
from rackledger.sources.tables import Source, resolve_table_location, read_table


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an interval such as `5 minutes`, a job processes all available files and stops."""

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to `files_per_batch` files per trigger, if set."""
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


AVAILABLE_NOW = Pace()


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch of `changes` to a table under `target`.

    Spark replays the uncommitted batch after a restart, so `apply` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target

    @abstractmethod
    def changes(self, source: Source, trigger: Pace) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the target table."""

    def start(self, source: Source, trigger: Pace = AVAILABLE_NOW) -> StreamingQuery:
        """Start the query, resuming from the last checkpoint. Streamed tables in `source` must be directories."""
        writer = (
            self.changes(source, trigger)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=trigger.interval)
            if trigger.interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.target}/progress").start()

    def catch_up(self, source: Source, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(source, Pace(files_per_batch=files_per_batch)).awaitTermination()

    def arrivals(self, source: Source, table: str, trigger: Pace) -> DataFrame:
        """Read a source table as a Parquet stream with its declared schema, validating any existing data at startup."""
        path = resolve_table_location(source, table)
        if any(
            not name.startswith(("_", "."))
            for name in StoragePath(self.spark, path).names()
        ):
            read_table(self.spark, source, table)
        return trigger.reader(self.spark).schema(SCHEMAS[table]).parquet(path)
