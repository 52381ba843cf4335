"""Validation and deduplication of energy readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from rackledger.estate.hosts import get_latest_hosts
from rackledger.operators.relational import comparison_keys
from rackledger.operators.skew import skew_join


def is_valid_reading() -> Column:
    """Check whether a reading has a timestamp and non-negative energy. Never evaluates to null."""
    return isnotnull("measured_at") & isnotnull("energy_wh") & (col("energy_wh") >= 0)


def has_valid_cpu_load() -> Column:
    """Check whether a reading's CPU load is between 0 and 100; meters report faults as out-of-range values."""
    return col("cpu_pct").between(0, 100)


def can_compute_power() -> Column:
    """Check whether mean power can be computed from a reading's energy and interval."""
    return (col("interval_s") > 0) & (col("energy_wh") >= 0)


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate readings, returning `reading_id` and the given columns with strings normalized.

    Duplicates match in every column, so a hash aggregate removes them both before and after the shuffle. Including
    `reading_id` in the shuffle key avoids skew, however many readings a single resource has.
    """
    return readings.select("reading_id", *comparison_keys(readings, columns)).distinct()


def get_valid_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return valid, deduplicated readings with `reading_id`, `energy_wh` and the given columns."""
    return deduplicate_readings(
        readings.filter(is_valid_reading()), "energy_wh", *columns
    )


def sum_energy_by_resource(
    readings: DataFrame, key_alias: str = "resource_name"
) -> DataFrame:
    """Sum `energy_wh` per non-null resource name, with the normalized name aliased as `key_alias`."""
    valid_readings = get_valid_readings(
        readings.filter(isnotnull("resource_name")), "resource_name"
    )
    return valid_readings.groupBy(col("resource_name").alias(key_alias)).agg(
        F.sum("energy_wh").alias("energy_wh")
    )


def join_readings_to_hosts(
    readings: DataFrame, host_info: DataFrame, *columns: str
) -> DataFrame:
    """Inner join the output of `deduplicate_readings` to hosts, keyed by `host_name`, adding the given host columns."""
    renamed = readings.withColumnRenamed("resource_name", "host_name")
    return skew_join(
        renamed, get_latest_hosts(host_info, *columns), "host_name", "inner"
    )
