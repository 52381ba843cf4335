"""Sensitivity of the standard reports to size data types and case matching, which the sources leave unspecified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from rackledger.estate.clusters import OS_FLAGS, count_vms_per_cluster
from rackledger.estate.enrichment import SIZE_COLUMNS, enrich_vms
from rackledger.estate.projects import get_active_bookings
from rackledger.functions.numbers import total
from rackledger.functions.text import fold, fold_columns
from rackledger.operators.relational import union_by_name
from rackledger.plans.reports import INVENTORY_TABLES
from rackledger.sources.tables import Source, read_tables


def size_truncation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the effect of truncating inventory sizes to whole gigabytes, per cluster and size column.

    The inventory is built once, with sizes cast to double. Doubles are exact below 2^53 MB, so truncating them
    gives the published value. `zeroed_vms` counts the VMs whose nonzero size is published as 0.
    """
    tables = [
        table.withColumns(
            {
                name: col(name).cast("double")
                for name in table.columns
                if name.endswith("_mb")
            }
        )
        for table in read_tables(spark, source, *INVENTORY_TABLES)
    ]

    def build_size_metrics(size_col: str) -> Column:
        whole_gb = col(size_col).cast("bigint")
        return struct(
            lit(size_col).alias("size_column"),
            count(size_col).alias("sized_vms"),
            count_if(whole_gb != col(size_col)).alias("truncated_vms"),
            count_if((whole_gb != col(size_col)) & (whole_gb == 0)).alias("zeroed_vms"),
            total(whole_gb).alias("whole_gb"),
            total(size_col).alias("fractional_gb"),
        )

    by_cluster = enrich_vms(*tables).groupBy(*fold_columns("cluster_name"))
    return by_cluster.agg(
        array(*map(build_size_metrics, SIZE_COLUMNS)).alias("sizes")
    ).select("cluster_name", inline("sizes"))


def case_sensitivity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List the cluster and project metrics that change when VM names, OS names and statuses are case-sensitive.

    The grouping key (`subject`, a cluster or project) is case-insensitive in both runs, so the metrics are comparable.
    """
    vm_info, project_vms = read_tables(spark, source, "vm_info", "project_vms")
    exports = vm_info.withColumn("cluster_name", fold("cluster_name"))
    case_modes = {"folded_value": True, "cased_value": False}
    metric_dfs = []
    for value_col, fold_case in case_modes.items():
        clusters = count_vms_per_cluster(
            exports, fold_case=fold_case
        ).withColumnRenamed("cluster_key", "subject")
        by_project = get_active_bookings(project_vms, fold_case=fold_case).groupBy(
            fold("lios").alias("subject")
        )
        projects = by_project.agg(
            count("*").alias("bookings"), total("cpus").alias("total_cpu")
        )
        metric_dfs.append(
            clusters.unpivot("subject", ["nb_vm", *OS_FLAGS], "figure", value_col)
        )
        metric_dfs.append(
            projects.unpivot("subject", ["bookings", "total_cpu"], "figure", value_col)
        )
    comparison = (
        union_by_name(*metric_dfs)
        .groupBy("figure", "subject")
        .agg(*[total(value_col).alias(value_col) for value_col in case_modes])
    )
    return comparison.filter("folded_value <> cased_value")
