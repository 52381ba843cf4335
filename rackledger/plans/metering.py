"""Metering reports: energy profiles, reading gaps, outliers, underutilized VMs and host model efficiency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_multiply,
    when,
)

from rackledger.estate.readings import (
    deduplicate_readings,
    has_valid_cpu_load,
    can_compute_power,
    is_valid_reading,
    get_valid_readings,
    join_readings_to_hosts,
)
from rackledger.estate.vms import running_vms
from rackledger.functions.text import fold, fold_columns
from rackledger.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    truncate_to_hour,
    micros_between,
    seconds_interval,
    time_bucket,
    whole_seconds_between,
)
from rackledger.operators.ordered import OrderedGroups, apply_per_group
from rackledger.operators.skew import skew_join
from rackledger.sources.storage import store_table
from rackledger.sources.tables import Source, read_table, read_tables


def hourly_energy_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute estate-wide hourly energy consumption from readings with intervals of up to one day.

    Each reading's energy is prorated over its interval. Readings that span the same hours are pre-aggregated into
    first-hour energy, last-hour energy and an hourly rate in between, so only those aggregates are exploded.
    """
    sustainability = read_table(spark, source, "sustainability").filter(
        col("interval_s").between(1, SECONDS_PER_DAY)
    )
    readings = get_valid_readings(sustainability, "measured_at", "interval_s")
    first_hour = truncate_to_hour("measured_at")
    # Offsets are integer microseconds from the start of the reading's first hour.
    with_offsets = readings.withColumns(
        {"first_hour": first_hour, "start": micros_between(first_hour, "measured_at")}
    )
    hour_us = SECONDS_PER_HOUR * MICROS_PER_SECOND
    duration_us = col("interval_s").cast("bigint") * MICROS_PER_SECOND
    start_us = col("start")
    end_us = col("start") + duration_us
    further_hours = ceil(end_us / hour_us) - 1
    wh_per_us = col("energy_wh") / duration_us
    span_totals = with_offsets.groupBy(
        "first_hour", further_hours.alias("further_hours")
    ).agg(
        count("*").alias("readings"),
        F.sum(wh_per_us * least(duration_us, hour_us - start_us)).alias("in_first"),
        F.sum(wh_per_us * hour_us).alias("in_between"),
        F.sum(wh_per_us * (end_us - further_hours * hour_us)).alias("in_last"),
    )
    hourly_rows = span_totals.select(
        "*", explode(sequence(lit(0), "further_hours")).alias("hour")
    )
    prorated_wh = (
        when(col("hour") == 0, col("in_first"))
        .when(col("hour") == col("further_hours"), col("in_last"))
        .otherwise(col("in_between"))
    )
    hour_start = col("first_hour") + seconds_interval(col("hour") * SECONDS_PER_HOUR)
    return hourly_rows.groupBy(hour_start.alias("hour_start")).agg(
        F.sum("readings").alias("readings"), F.sum(prorated_wh).alias("energy_wh")
    )


def reading_gaps(
    spark: SparkSession, source: Source, longer_than_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than `longer_than_s` seconds between each resource's readings.

    Readings that start less than `longer_than_s` apart cannot have a reportable gap between them, so they are
    pre-aggregated into time buckets. This limits the window to one row per bucket, however often a resource reports.
    """
    if longer_than_s < 1:
        raise ValueError("longer_than_s must be at least 1")
    readings = read_table(spark, source, "sustainability").dropna(
        subset=["resource_name", "measured_at"]
    )
    coverage = (
        readings.filter(col("interval_s") > 0)
        .groupBy(
            *fold_columns("resource_name"), time_bucket("measured_at", longer_than_s)
        )
        .agg(
            F.min("measured_at").alias("gap_end"),
            F.max(col("measured_at") + seconds_interval(col("interval_s"))).alias(
                "covered_until"
            ),
        )
    )
    prior_window = (
        Window.partitionBy("resource_name")
        .orderBy("gap_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = coverage.select(
        "resource_name",
        F.max("covered_until").over(prior_window).alias("gap_start"),
        "gap_end",
    )
    long_gaps = gaps.filter(
        col("gap_end") > col("gap_start") + seconds_interval(longer_than_s)
    )
    return long_gaps.withColumn("gap_s", whole_seconds_between("gap_start", "gap_end"))


def underutilized_vms(
    spark: SparkSession, source: Source, min_readings: int = 14, below_pct: float = 10.0
) -> DataFrame:
    """Find running VMs with p95 CPU load below `below_pct`, as candidates for downsizing or decommissioning."""
    return _compute_vm_load_stats(spark, source, min_readings).filter(
        col("p95_cpu_pct") < below_pct
    )


def vm_rightsizing(
    spark: SparkSession,
    source: Source,
    min_readings: int = 14,
    target_pct: float = 70.0,
) -> DataFrame:
    """Recommend resizing running VMs to the fewest CPUs that keep p95 load at or below `target_pct`."""
    vms = _compute_vm_load_stats(spark, source, min_readings).filter(col("cpus") > 0)
    suggested_cpus = greatest(
        ceil(col("cpus") * col("p95_cpu_pct") / target_pct), lit(1)
    )
    suggestions = vms.select(
        "vm_name",
        "cluster_name",
        "cpus",
        "p95_cpu_pct",
        suggested_cpus.alias("suggested_cpus"),
    )
    return suggestions.filter("suggested_cpus <> cpus")


def _compute_vm_load_stats(
    spark: SparkSession, source: Source, min_readings: int
) -> DataFrame:
    """Compute mean and exact p95 CPU load for running VMs with at least `min_readings` load readings."""
    vm_info, sustainability = read_tables(spark, source, "vm_info", "sustainability")
    vms = store_table(
        running_vms(vm_info, "cluster_name", "cpus", "vm_memory_mb"), "vms"
    )
    readings = sustainability.filter(has_valid_cpu_load()).select(
        "reading_id", fold("resource_name").alias("vm_name"), "cpu_pct"
    )
    vm_readings = store_table(
        skew_join(readings, vms.select("vm_name"), "vm_name", "left_semi"), "loads"
    )

    def summarize_load(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        with_p95 = groups.with_percentile(df, "p95", "cpu_pct", 95)
        return with_p95.groupBy("vm_name").agg(
            count("*").alias("readings"),
            avg("cpu_pct").alias("mean_cpu_pct"),
            F.max("p95").alias("p95_cpu_pct"),
        )

    load_stats = apply_per_group(
        vm_readings, ["vm_name"], summarize_load, distinct=True
    )
    return vms.join(load_stats.filter(col("readings") >= min_readings), "vm_name")


def energy_outliers(
    spark: SparkSession, source: Source, min_readings: int = 14, deviations: int = 10
) -> DataFrame:
    """Find energy outliers among readings with the same resource and interval length.

    An outlier differs from the median by more than `deviations` times the median absolute deviation (MAD), with
    the MAD clamped to at least 1 Wh. Both medians are exact.
    """
    valid_rows = read_table(spark, source, "sustainability").filter(
        is_valid_reading() & isnotnull("resource_name")
    )
    readings = valid_rows.select(
        "reading_id",
        *fold_columns("resource_name"),
        "measured_at",
        "energy_wh",
        "interval_s"
    )

    def find_outliers(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        with_median = groups.with_percentile(
            df, "median_wh", "energy_wh", 50, min_readings
        )
        with_distance = with_median.withColumn(
            "distance", F.abs(col("energy_wh") - col("median_wh"))
        )
        with_mad = groups.with_percentile(with_distance, "deviation_wh", "distance", 50)
        threshold = try_multiply(greatest("deviation_wh", lit(1)), lit(deviations))
        return with_mad.filter(col("distance") > threshold).drop(
            "distance", "interval_s"
        )

    return apply_per_group(
        readings, ["resource_name", "interval_s"], find_outliers, distinct=True
    )


def host_power_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit idle power and power per percentage point of CPU load for each host model, using ordinary least squares."""
    sustainability, host_info = read_tables(
        spark, source, "sustainability", "host_info"
    )
    watts = col("energy_wh").cast("double") * SECONDS_PER_HOUR / col("interval_s")
    power_readings = sustainability.filter(
        can_compute_power() & has_valid_cpu_load()
    ).withColumn("watts", watts)
    samples = deduplicate_readings(power_readings, "resource_name", "cpu_pct", "watts")
    host_readings = join_readings_to_hosts(samples, host_info, "host_model")
    has_cpu_variance = F.min("cpu_pct") < F.max("cpu_pct")
    return host_readings.groupBy("host_model").agg(
        count_distinct("host_name").alias("host_count"),
        count("*").alias("readings"),
        when(has_cpu_variance, regr_intercept("watts", "cpu_pct")).alias("idle_watts"),
        when(has_cpu_variance, regr_slope("watts", "cpu_pct")).alias("watts_per_pct"),
    )
