"""Customer chargeback based on VM resource allocation over time."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    months_between,
    sequence,
    transform,
    try_divide,
    when,
)

from rackledger.estate.vms import is_powered_on, get_exports_with_object_id
from rackledger.functions.numbers import MB_PER_GB, total
from rackledger.functions.text import fold
from rackledger.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    timestamp_literal,
    truncate_to_month,
)
from rackledger.operators.ordered import OrderedGroups, min_after, apply_per_group
from rackledger.operators.relational import get_latest_records, add_group_totals
from rackledger.operators.skew import skew_join
from rackledger.plans.period import FIRST_DAY, LAST_DAY
from rackledger.sources.storage import materialize
from rackledger.sources.tables import Source, read_tables

_CHARGED = ("tag_customer", "billing_function", "month_start")


@dataclass(frozen=True)
class HourlyRates:
    """Hourly rates per CPU, per GB of memory and per GB of storage, in an arbitrary cost unit."""

    cpu: float = 1.0
    memory: float = 0.25
    storage: float = 0.01


DEFAULT_RATES = HourlyRates()


def customer_chargeback_monthly(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    rates: HourlyRates = DEFAULT_RATES,
) -> DataFrame:
    """Allocate each month's cost to customers and billing functions based on their VMs' resource hours.

    An export record is valid until the VM's next one. CPU and memory are billed only while the VM is running; storage
    is always billed. Null and negative sizes count as zero. `cost_share` is null when the month's total cost is zero.
    """
    vm_info, cluster_info = read_tables(spark, source, "vm_info", "cluster_info")
    billing_lookup = get_latest_records(
        cluster_info, "cluster_name", fold("cluster_name"), ["billing_function"]
    )
    vm_hours = skew_join(
        _compute_monthly_hours(vm_info, first_day, last_day),
        billing_lookup,
        "cluster_name",
    )

    def compute_resource_hours(size_column: str) -> Column:
        return col("hours") * greatest(size_column, lit(0))

    usage = {
        "cpu_hours": when(is_powered_on(), compute_resource_hours("cpus")),
        "memory_gb_hours": when(
            is_powered_on(), compute_resource_hours("vm_memory_mb") / MB_PER_GB
        ),
        "storage_gb_hours": compute_resource_hours("vm_provisioned_mb") / MB_PER_GB,
    }
    usage_sums = [total(amount).alias(name) for name, amount in usage.items()]
    totals = materialize(
        vm_hours.groupBy(*_CHARGED).agg(
            count_distinct("object_id").alias("machines"), *usage_sums
        )
    )
    cost = sum(
        col(name) * rate
        for name, rate in zip(
            usage, (rates.cpu, rates.memory, rates.storage), strict=True
        )
    )
    with_month_cost = add_group_totals(totals, ["month_start"], {"month_cost": cost})
    return with_month_cost.select(
        *totals.columns, try_divide(cost, "month_cost").alias("cost_share")
    )


def _compute_monthly_hours(
    vm_info: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Split each export record's validity interval within the period into one row of `hours` per `month_start`."""
    period_start = timestamp_literal(first_day)
    period_end = timestamp_literal(last_day + timedelta(days=1))
    columns = (
        "tag_customer",
        "cluster_name",
        "power_state",
        "cpus",
        "vm_memory_mb",
        "vm_provisioned_mb",
    )
    exports = get_exports_with_object_id(
        vm_info.filter(col("exported_at") < period_end), *columns
    )

    def add_end_time(records: DataFrame, vm_groups: OrderedGroups) -> DataFrame:
        return vm_groups.scan(
            records, ["exported_at", "record_id"], {"until": min_after("exported_at")}
        )

    bounds = {
        "since": greatest("exported_at", period_start),
        "until": coalesce("until", period_end),
    }
    intervals = (
        apply_per_group(exports, ["object_id"], add_end_time, distinct=True)
        .withColumns(bounds)
        .filter("since < until")
    )
    max_offset = months_between(
        truncate_to_month("until"), truncate_to_month("since")
    ).cast("int")
    months = transform(
        sequence(lit(0), max_offset),
        lambda offset: add_months(truncate_to_month("since"), offset),
    )
    overlap_start = greatest("since", col("month_start").cast("timestamp_ntz"))
    overlap_end = least("until", add_months("month_start", 1).cast("timestamp_ntz"))
    hours = micros_between(overlap_start, overlap_end) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    return (
        intervals.withColumn("month_start", explode(months))
        .withColumn("hours", hours)
        .filter("hours > 0")
    )
