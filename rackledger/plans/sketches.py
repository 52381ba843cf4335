"""Approximate aggregates from mergeable, bounded-size sketches, for dashboards that do not need exact values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
    xxhash64,
)

from rackledger.estate.clusters import OS_FLAGS, flag_os_family
from rackledger.estate.readings import (
    deduplicate_readings,
    has_valid_cpu_load,
    join_readings_to_hosts,
)
from rackledger.functions.numbers import total
from rackledger.functions.text import ColumnOrName, fold, fold_columns
from rackledger.functions.times import truncate_to_date
from rackledger.operators.relational import rollup_with_total, union_by_name
from rackledger.sources.sinks import read_partitions, replace_partitions
from rackledger.sources.storage import new_scratch_path
from rackledger.sources.tables import Source, read_table, read_tables

# HyperLogLog with 2**14 registers: at most 16 KB and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Number of counters in the frequent-items sketch; keeps the count error below 0.1% of the rows.
_TRACKED_NAMES = 4000
_DOMINANT_SHARE = 0.0075
JOIN_COLUMNS = {
    "sustainability": ("resource_name",),
    "vm_info": ("vm_name", "cluster_name"),
    "service_records": ("app_name", "child_service_ref"),
    "config_items": ("company",),
}


def approx_vm_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct VM names, overall and per OS family, for each cluster and the estate."""
    vms = flag_os_family(read_table(spark, source, "vm_info")).withColumn(
        "nb_vm", lit(True)
    )
    flag_cols = ("nb_vm", *OS_FLAGS)
    clusters = vms.groupBy(*fold_columns("cluster_name")).agg(
        count("os").alias("os_total"),
        *[
            _build_name_sketch(when(col(flag), col("vm_name"))).alias(flag)
            for flag in flag_cols
        ],
    )
    estate = clusters.agg(
        total("os_total").alias("os_total"),
        *[hll_union_agg(flag).alias(flag) for flag in flag_cols],
    )
    sketches = union_by_name(
        clusters.withColumn("is_total", lit(False)),
        estate.withColumn("is_total", lit(True)),
    )
    estimates = [hll_sketch_estimate(flag).alias(flag) for flag in flag_cols]
    return sketches.select("is_total", "cluster_name", "os_total", *estimates)


def approx_cluster_cpu_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p95 and p99 host CPU load for each cluster and the estate."""
    sustainability, host_info = read_tables(
        spark, source, "sustainability", "host_info"
    )
    cpu_readings = deduplicate_readings(
        sustainability.filter(has_valid_cpu_load()), "resource_name", "cpu_pct"
    )
    percents = (50, 95, 99)
    estimates = percentile_approx(
        "cpu_pct", [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    is_total = (grouping("host_cluster") == 1).alias("is_total")
    host_readings = join_readings_to_hosts(cpu_readings, host_info, "host_cluster")
    cluster_stats = rollup_with_total(
        host_readings, ["host_cluster"], "readings", is_total, estimates.alias("at")
    )
    percentiles = [
        col("at")[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
    return cluster_stats.select("is_total", "host_cluster", "readings", *percentiles)


def approx_active_resources(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative counts of distinct metered resources.

    One sketch per date is stored at `target`, overwriting only the date partitions for which the source has readings.
    The result is computed from the stored sketches alone, so it also covers dates whose readings have been archived.
    """
    readings = read_table(spark, source, "sustainability").dropna(
        subset=["resource_name", "measured_at"]
    )
    daily_sketches = readings.groupBy(
        truncate_to_date("measured_at").alias("reading_date")
    ).agg(
        count("*").alias("reading_rows"),
        _build_name_sketch("resource_name").alias("resources"),
    )
    target = target or new_scratch_path(spark, "coverage")
    replace_partitions(daily_sketches, target, "reading_date")
    return coverage_from_sketches(read_partitions(spark, target, daily_sketches.schema))


def coverage_from_sketches(days: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly and cumulative estimates. The unpartitioned window has one row per date."""
    by_date = Window.orderBy(unix_date("reading_date"))
    merged_sketch = hll_union_agg("resources")
    return days.select(
        "reading_date",
        "reading_rows",
        hll_sketch_estimate("resources").alias("resources_day"),
        hll_sketch_estimate(merged_sketch.over(by_date.rangeBetween(-6, 0))).alias(
            "resources_week"
        ),
        hll_sketch_estimate(merged_sketch.over(by_date)).alias("resources_to_date"),
    )


def approx_dominant_names(spark: SparkSession, source: Source) -> DataFrame:
    """Detect skewed join keys, such as placeholder and catch-all names.

    Values that make up at least 1% of a column are always returned, and those under 0.5% never are. Each table is
    scanned once and only one summary per task is shuffled.
    """
    top_k = int(1 / _DOMINANT_SHARE) * 2
    summaries = []
    for table, column_names in JOIN_COLUMNS.items():
        column_stats = [
            struct(
                lit(f"{table}.{name}").alias("source_column"),
                count(name).alias("total_rows"),
                call_function(
                    "approx_top_k", fold(name), lit(top_k), lit(_TRACKED_NAMES)
                ).alias("frequent"),
            )
            for name in column_names
        ]
        summaries.append(
            read_table(spark, source, table).agg(array(*column_stats).alias("columns"))
        )
    column_names = (
        union_by_name(*summaries)
        .select(inline("columns"))
        .select("*", inline("frequent"))
    )
    return column_names.filter(
        isnotnull("item") & (col("count") >= col("total_rows") * _DOMINANT_SHARE)
    ).select(
        "source_column",
        col("item").alias("name_value"),
        col("count").alias("estimated_rows"),
        "total_rows",
    )


def _build_name_sketch(name: ColumnOrName) -> Column:
    # Hash the name first: the sketch ignores empty strings, which are valid names here.
    return hll_sketch_agg(when(isnotnull(name), xxhash64(fold(name))), _REGISTER_BITS)
