"""Refresh all six standard reports in a single resumable run."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rackledger.estate.enrichment import enrich_vms
from rackledger.estate.ownership import DEFAULT_HOSTING, SharedHosting
from rackledger.estate.projects import DEFAULT_WEIGHTS, CapacityWeights
from rackledger.operators.relational import union_by_name
from rackledger.plans import reports
from rackledger.plans.period import PERIOD_CLOSE
from rackledger.session import side_by_side
from rackledger.sources.schemas import SCHEMAS
from rackledger.sources.sinks import read_snapshot, replace_snapshot
from rackledger.sources.storage import StoragePath, new_scratch_path
from rackledger.sources.tables import Source, resolve_table_location, read_tables


@dataclass(frozen=True)
class Refresh:
    """Settings for a refresh run. The same config and source resume the run; any change rebuilds every report."""

    run_id: str
    hosting: SharedHosting = DEFAULT_HOSTING
    weights: CapacityWeights = DEFAULT_WEIGHTS
    import_time: datetime | None = None


class IncompleteReportError(RuntimeError):
    """Raised when reading a report that has not been completely written."""


def _build_inventory(spark: SparkSession, source: Source, run: Refresh) -> DataFrame:
    return enrich_vms(
        *read_tables(spark, source, *reports.INVENTORY_TABLES), run.import_time
    )


REPORTS: dict[str, Callable[[SparkSession, Source, Refresh], DataFrame]] = {
    "vm_enrichment": _build_inventory,
    "cluster_summary": lambda spark, source, _: reports.cluster_summary(spark, source),
    "hba_pivot": lambda spark, source, _: reports.hba_pivot(spark, source),
    "service_dedup": lambda spark, source, _: reports.service_dedup(spark, source),
    "sustainability_mapping": lambda spark, source, run: reports.publish_client_mapping(
        spark, source, run.hosting
    ),
    "project_resource_summary": lambda spark, source, run: reports.project_resource_summary(
        spark, source, run.weights
    ),
}
_STARTED, _COMPLETE = "started", "complete"


def refresh_reports(
    spark: SparkSession,
    source: Source,
    target: str,
    run: Refresh,
    names: Sequence[str] = tuple(REPORTS),
) -> list[str]:
    """Write each report to its own directory under `target` and return the names of the reports written.

    All source schemas are validated before any write. A report is marked as started before its directory is
    modified and as complete afterwards, so a restart skips this run's completed reports and rebuilds the rest.
    Reports run concurrently; if one fails, the others finish before the error is raised.
    """
    tables = dict(
        zip(SCHEMAS, read_tables(spark, source, *SCHEMAS, keep_extra=True), strict=True)
    )
    run_key = f"{run} from {_get_source_identifiers(source)}"
    pending = [
        name
        for name in names
        if _progress(spark, target, name) != f"{run_key} {_COMPLETE}"
    ]

    def write_report(name: str) -> None:
        report_df = REPORTS[name](spark, tables, run)
        _get_marker_path(spark, target, name).write_text(f"{run_key} {_STARTED}")
        replace_snapshot(report_df, f"{target}/{name}")
        _get_marker_path(spark, target, name).write_text(f"{run_key} {_COMPLETE}")

    side_by_side(spark, write_report, pending)
    return pending


def read_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a stored report, raising `IncompleteReportError` unless it is marked as complete."""
    if not _progress(spark, target, name).endswith(_COMPLETE):
        raise IncompleteReportError(f"{name} is not complete in {target}")
    return read_snapshot(spark, f"{target}/{name}")


def get_report_sizes(spark: SparkSession, target: str) -> DataFrame:
    """Return the row and column counts of each stored report."""
    sizes = []
    for name in REPORTS:
        report_df = read_report(spark, target, name)
        column_count = lit(len(report_df.columns)).alias("column_count")
        sizes.append(
            report_df.agg(
                lit(name).alias("report"), count("*").alias("row_count"), column_count
            )
        )
    return union_by_name(*sizes)


def refresh_with_restart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Simulate recovery: run half of the period-close refresh, resume it, and return the report sizes."""
    target = target or new_scratch_path(spark, "reports")
    run = Refresh(run_id=PERIOD_CLOSE.date().isoformat(), import_time=PERIOD_CLOSE)
    refresh_reports(spark, source, target, run, list(REPORTS)[: len(REPORTS) // 2])
    refresh_reports(spark, source, target, run)
    return get_report_sizes(spark, target)


def _get_source_identifiers(source: Source) -> list[str]:
    """Identify each table by its location or, for a DataFrame, by a hash of its input files (or its plan if none)."""

    def compute_fingerprint(df: DataFrame) -> str:
        return sha256(
            repr(sorted(df.inputFiles()) or df.semanticHash()).encode()
        ).hexdigest()

    locations = [resolve_table_location(source, table) for table in SCHEMAS]
    return [
        location if isinstance(location, str) else compute_fingerprint(location)
        for location in locations
    ]


def _get_marker_path(spark: SparkSession, target: str, name: str) -> StoragePath:
    return StoragePath(spark, target) / "_progress" / name


def _progress(spark: SparkSession, target: str, name: str) -> str:
    marker = _get_marker_path(spark, target, name)
    return marker.read_text() if marker.exists() else ""
