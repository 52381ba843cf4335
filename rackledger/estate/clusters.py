"""Host, VM and operating-system counts per compute cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull

from rackledger.estate.hosts import SIGNATURE_PARTS, host_totals
from rackledger.functions.identifiers import is_linux, is_windows
from rackledger.functions.text import fold
from rackledger.operators.relational import zero_fill
from rackledger.operators.skew import skew_join

OS_FLAGS = ("os_windows", "os_linux", "os_others")
CLUSTER_COUNTS = ("nb_cpu", "nb_hosts", "nb_vm", "os_total", *OS_FLAGS)


def flag_os_family(vms: DataFrame, *, fold_case: bool = True) -> DataFrame:
    """Add the three `OS_FLAGS`. An `os` matching both families sets both flags; a null `os` makes all flags null."""
    windows = is_windows("os", fold_case)
    linux = is_linux("os", fold_case)
    return vms.withColumns(
        {"os_windows": windows, "os_linux": linux, "os_others": ~(windows | linux)}
    )


def count_vms_per_cluster(vm_info: DataFrame, *, fold_case: bool = True) -> DataFrame:
    """Count rows with a non-null `os` and distinct VM names (overall and per OS flag) for each `cluster_key`.

    Pre-aggregating by cluster and VM name distributes a large cluster across all tasks and avoids the 4x row
    expansion that four distinct counts in a single aggregation would cause.
    """
    keys = [
        fold("cluster_name", fold_case).alias("cluster_key"),
        fold("vm_name", fold_case).alias("vm_key"),
    ]
    per_vm = (
        flag_os_family(vm_info, fold_case=fold_case)
        .groupBy(*keys)
        .agg(
            count("os").alias("os_total"),
            *[bool_or(flag).alias(flag) for flag in OS_FLAGS],
        )
    )
    return per_vm.groupBy("cluster_key").agg(
        count("vm_key").alias("nb_vm"),
        F.sum("os_total").alias("os_total"),
        *[count_if(col(flag) & isnotnull("vm_key")).alias(flag) for flag in OS_FLAGS],
    )


def join_cluster_aggregates(
    cluster_info: DataFrame, *aggregates: DataFrame, fold_case: bool = True
) -> DataFrame:
    """Join tables that are already aggregated by `cluster_key` onto the registered cluster names."""
    clusters = cluster_info.select(
        "cluster_name", fold("cluster_name", fold_case).alias("cluster_key")
    )
    for aggregate in aggregates:
        clusters = skew_join(clusters, aggregate, "cluster_key")
    return clusters.drop("cluster_key")


def summarize_clusters(
    cluster_info: DataFrame,
    host_info: DataFrame,
    vm_info: DataFrame,
    *,
    fold_case: bool = True,
    strict: bool = False
) -> DataFrame:
    """Return one summary row per registered cluster and hardware signature.

    A cluster with mixed hardware repeats its VM counts on every row, so they must not be summed. Empty clusters
    are kept with zero counts; hosts and VMs in unregistered clusters are excluded.
    """
    vm_counts = count_vms_per_cluster(vm_info, fold_case=fold_case)
    host_counts = host_totals(host_info, fold_case=fold_case, strict=strict)
    clusters = zero_fill(
        join_cluster_aggregates(
            cluster_info, vm_counts, host_counts, fold_case=fold_case
        ),
        CLUSTER_COUNTS,
    )
    return clusters.select(
        "cluster_name", *CLUSTER_COUNTS, *SIGNATURE_PARTS, "hardware_signature"
    )
