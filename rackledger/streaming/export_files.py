"""Load CSV inventory exports into the typed VM table."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    size,
    when,
)

from rackledger.functions.times import truncate_to_date
from rackledger.sources.ledger import AppendOnlyTable
from rackledger.sources.schemas import SCHEMAS, TEXT
from rackledger.sources.sinks import read_partitions, replace_partitions
from rackledger.sources.tables import Source, resolve_table_location
from rackledger.streaming.job import Pace, StreamJob

# CSV dialect of the exports: a header row, comma delimiters, and double quotes escaped by doubling. Whitespace is
# preserved, an unquoted empty field is null, and a quoted empty field is an empty string.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_SCHEMA = SCHEMAS["vm_info"]
_REQUIRED_COLUMNS = ("record_id", "exported_at")
_RAW_SCHEMA = ", ".join(f"{name} string" for name in _EXPORT_SCHEMA.names)
_REJECTED_SCHEMA = f"source_file string, problems array<string>, malformed_line string, {_RAW_SCHEMA}, load bigint"
_LOAD_AUDIT_SCHEMA = (
    "source_file string, record_id bigint, accepted boolean, lines bigint, load bigint"
)


class ExportFileLoad(StreamJob):
    """Ingest CSV files from the `vm_info` directory, quarantining rows that fail schema validation.

    Each file is read once and records are deduplicated across files. The load fails if a file's header does not
    list the declared columns in order.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        schema = f"{_EXPORT_SCHEMA.toDDL()}, export_date date"
        self._records = AppendOnlyTable(
            spark, f"{target}/vm_info", schema, "record_id", "export_date"
        )

    def changes(self, source: Source, trigger: Pace) -> DataFrame:
        reader = (
            trigger.reader(self.spark)
            .schema(f"{_RAW_SCHEMA}, malformed_line string")
            .options(**CSV_OPTIONS)
        )
        raw_df = reader.csv(
            resolve_table_location(source, "vm_info"),
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord="malformed_line",
            # Spark reads empty strings as null by default; a null sentinel found in no file keeps them distinct.
            nullValue=uuid.uuid4().hex,
        )
        return raw_df.withColumn("source_file", col("_metadata.file_path"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        casts = {
            field.name: col(field.name).try_cast(field.dataType)
            for field in _EXPORT_SCHEMA
            if field.dataType != TEXT
        }
        is_valid = size("problems") == 0
        checked_df = batch_df.withColumns(
            {"problems": _get_validation_errors(casts), "load": lit(batch_id)}
        ).persist()
        try:
            valid_df = checked_df.filter(is_valid).withColumns(casts)
            self._records.append_new(
                valid_df.withColumn("export_date", truncate_to_date("exported_at"))
            )
            replace_partitions(
                checked_df.filter(~is_valid), f"{self.target}/quarantine", "load"
            )
            flagged_df = checked_df.withColumns(
                {"record_id": casts["record_id"], "accepted": is_valid}
            )
            audit_df = flagged_df.groupBy(
                "source_file", "record_id", "accepted", "load"
            ).agg(count("*").alias("lines"))
            replace_partitions(audit_df, f"{self.target}/receipts", "load")
        finally:
            checked_df.unpersist()

    def read(self) -> DataFrame:
        """Return the deduplicated valid records with the `vm_info` schema."""
        return self._records.read().drop("export_date")

    def quarantined(self) -> DataFrame:
        """Return the rejected rows as raw strings, with their `source_file` and `problems`."""
        return read_partitions(
            self.spark, f"{self.target}/quarantine", _REJECTED_SCHEMA
        )

    def outcomes(self) -> DataFrame:
        """Return the `accepted` flag, number of `copies` and stored columns for each `record_id` seen in any file."""
        audit_groups = read_partitions(
            self.spark, f"{self.target}/receipts", _LOAD_AUDIT_SCHEMA
        ).groupBy("record_id")
        summary_df = audit_groups.agg(
            bool_or("accepted").alias("accepted"), F.sum("lines").alias("copies")
        )
        return summary_df.join(self.read(), "record_id", "left")


def _get_validation_errors(casts: Mapping[str, Column]) -> Column:
    """What is wrong with a line: its number of fields, and the columns whose text does not fit their type."""
    errors = [when(isnotnull("malformed_line"), "number of fields")]
    for name, value in casts.items():
        errors.append(
            when(
                (
                    value.isNull()
                    if name in _REQUIRED_COLUMNS
                    else value.isNull() & isnotnull(name)
                ),
                name,
            )
        )
    return array_compact(array(*errors))
