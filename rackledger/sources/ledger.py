"""An append-only Parquet table that deduplicates redelivered records."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rackledger.operators.relational import anti_join
from rackledger.sources.storage import StoragePath, empty_table

Completion = Callable[[DataFrame], DataFrame]

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class AppendOnlyTable:
    """A single-writer, append-only table, partitioned by a date that all duplicates of a record share.

    Duplicates always fall in the same partition, so a batch is deduplicated against only the partitions it affects,
    never the full history. Appends are idempotent: a retry, even after a partial write, adds only missing records.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, date_col: str
    ):
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._key, self._day = key, date_col

    def read(self, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the partitions for the given ISO dates, or all partitions by default."""
        partitions = {
            name for name in self._folder.names() if name.startswith(f"{self._day}=")
        }
        if dates is not None:
            partitions &= {f"{self._day}={date}" for date in dates}
        if not partitions:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(
            *[(self._folder / name).path for name in sorted(partitions)]
        ).select(*self._schema.names)

    def append_new(
        self, batch_df: DataFrame, enrich: Completion = lambda df: df
    ) -> list[str]:
        """Append records not already in the table, and return all partition dates in the batch.

        `enrich` adds the table's remaining columns and is applied only to new records.
        """
        dates = self._days_of(batch_df)
        self._append(batch_df, dates, enrich)
        return dates

    def _days_of(self, batch_df: DataFrame) -> list[str]:
        dates_df = (
            batch_df.select(self._day).distinct().select(col(self._day).cast("string"))
        )
        return [date or _NULL_PARTITION for (date,) in dates_df.collect()]

    def _append(
        self, batch_df: DataFrame, dates: Sequence[str], enrich: Completion
    ) -> None:
        if dates:
            new_df = anti_join(
                batch_df.dropDuplicates([self._key]), self.read(dates), self._key
            )
            enriched_df = (
                enrich(new_df).select(*self._schema.names).hint("rebalance", self._day)
            )
            enriched_df.write.mode("append").partitionBy(self._day).parquet(
                self._folder.path
            )


class WriteAheadLog(AppendOnlyTable):
    """A write-ahead log for a `KeyedTable` of counts or sums, which must process each record exactly once.

    Records are tagged with the table's version on arrival. A failed merge leaves that version unchanged, so its
    records are replayed in the next merge, regardless of which batch that merge processes.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, date_col: str
    ):
        super().__init__(spark, path, f"{schema}, after_version bigint", key, date_col)
        self._own_notes: dict[StoragePath, int] = {}

    def admit(
        self, batch_df: DataFrame, version: int, enrich: Completion = lambda df: df
    ) -> DataFrame:
        """Append the batch's new records, and return all records not yet merged into the table at `version`."""
        dates = self._days_of(batch_df)
        pending_dates = self._note(dates, version)
        version_col = lit(version).cast("bigint")
        self._append(
            batch_df,
            dates,
            lambda df: enrich(df).withColumn("after_version", version_col),
        )
        return (
            self.read(pending_dates)
            .filter(col("after_version") == version)
            .drop("after_version")
        )

    def _note(self, dates: Sequence[str], version: int) -> list[str]:
        """Record `dates` in a manifest before appending, and return the dates from all attempts at this version."""
        for manifest in [
            path
            for path, manifest_version in self._own_notes.items()
            if manifest_version < version
        ]:
            manifest.delete()
            del self._own_notes[manifest]
        manifest_dir = self._folder / "_open_dates"
        manifest = manifest_dir / f"{version}-{uuid.uuid4().hex}"
        manifest.write_text("\n".join(dates))
        self._own_notes[manifest] = version
        attempt_manifests = [
            manifest_dir / name
            for name in manifest_dir.names()
            if name.startswith(f"{version}-")
        ]
        return [date for path in attempt_manifests for date in path.read_text().split()]
