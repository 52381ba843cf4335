"""Project VM bookings and allocated capacity per project."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rackledger.functions.identifiers import BISITE, MONOSITE, project_id, site_type
from rackledger.functions.text import raise_if_invalid, fold
from rackledger.operators.cleaning import coerce_measures

# The `install_status` of a decommissioned cluster.
RETIRED_STATUS = "Retired"


@dataclass(frozen=True)
class CapacityWeights:
    """Capacity score weights per CPU and per gigabyte of memory, and a multiplier for each site type."""

    cpu: float = 1.0
    memory: float = 0.25
    monosite: float = 1.0
    bisite: float = 2.0

    def weigh(self, cpu_column: str, memory_gb_column: str) -> Column:
        """Return the weighted sum of the CPU and memory columns."""
        return col(cpu_column) * float(self.cpu) + col(memory_gb_column) * float(
            self.memory
        )


DEFAULT_WEIGHTS = CapacityWeights()


def exclude_retired(
    project_vms: DataFrame, *, keep_unknown: bool = False, fold_case: bool = True
) -> DataFrame:
    """Drop bookings on retired clusters and, unless `keep_unknown`, on clusters with a null status."""
    status = fold("install_status", fold_case)
    retired = fold(lit(RETIRED_STATUS), fold_case)
    return project_vms.filter(
        ~status.eqNullSafe(retired) if keep_unknown else status != retired
    )


def extract_project_id(project_vms: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add `lios`, the project id parsed from `project_ref`. An unparsable value yields null, or raises if `strict`."""
    lios = project_id("project_ref")
    return project_vms.withColumn(
        "lios", raise_if_invalid(lios.isNull(), "project_ref", lios) if strict else lios
    )


def classify_site(df: DataFrame) -> DataFrame:
    """Add `site_type`, derived from `high_availability`."""
    return df.withColumn("site_type", site_type("high_availability"))


def get_active_bookings(
    project_vms: DataFrame, *, fold_case: bool = True, strict: bool = False
) -> DataFrame:
    """Return bookings on active clusters, with project id, site type, and numeric CPU and memory columns."""
    bookings = classify_site(
        extract_project_id(
            exclude_retired(project_vms, fold_case=fold_case), strict=strict
        )
    )
    coerced = coerce_measures(
        bookings, {"vm_cpus": "int", "vm_memory_gb": "double"}, strict=strict
    )
    return coerced.select(
        "vm_name",
        "lios",
        "site_type",
        col("vm_cpus").alias("cpus"),
        col("vm_memory_gb").alias("memory_gb"),
    )


def aggregate_project_totals(
    project_vms: DataFrame, *, fold_case: bool = True, strict: bool = False
) -> DataFrame:
    """Sum CPUs and memory per project and site type, reporting the lexicographically smallest project id variant."""
    sums = [F.sum(name).alias(name) for name in ("cpus", "memory_gb")]
    # min() on a string column forces a sort aggregate, so hash-aggregate by the unnormalized project id first.
    subtotals = (
        get_active_bookings(project_vms, fold_case=fold_case, strict=strict)
        .groupBy("lios", "site_type")
        .agg(*sums)
    )
    totals = subtotals.groupBy(fold("lios", fold_case), "site_type").agg(
        F.min("lios").alias("lios"), *sums
    )
    return totals.selectExpr(
        "lios", "site_type", "cpus AS total_cpu", "memory_gb AS total_memory_gb"
    )


def capacity_score(totals: DataFrame, weights: CapacityWeights) -> DataFrame:
    """Add `capacity_score`: the weighted totals times the site type's multiplier (1 for an unknown type)."""
    site = col("site_type")
    factor = (
        when(site == MONOSITE, weights.monosite)
        .when(site == BISITE, weights.bisite)
        .otherwise(1.0)
    )
    return totals.withColumn(
        "capacity_score", weights.weigh("total_cpu", "total_memory_gb") * factor
    )
