"""Reconstruct the estate's change history, which full-refresh snapshots do not retain."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    months_between,
    posexplode,
    sequence,
    struct,
    when,
)

from rackledger.estate.vms import is_powered_on, get_exports_with_object_id, preference
from rackledger.functions.numbers import total
from rackledger.functions.text import differing_fields, fold_columns, name_key
from rackledger.functions.times import (
    truncate_to_date,
    timestamp_literal,
    truncate_to_month,
)
from rackledger.operators.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    apply_per_group,
    sum_before,
)
from rackledger.operators.relational import comparison_keys, keep_first_per_group
from rackledger.plans.period import FIRST_DAY, LAST_DAY, PERIOD_CLOSE, PREVIOUS_CLOSE
from rackledger.sources.sinks import replace_snapshot
from rackledger.sources.storage import new_scratch_path
from rackledger.sources.tables import Source, read_table

_VERSIONED = ("power_state", "cluster_name", "host_name", "cpus", "vm_memory_mb")
_COMPARED = (*_VERSIONED, "vm_provisioned_mb", "os")


def vm_snapshot_diff(
    spark: SparkSession,
    source: Source,
    earlier: datetime = PREVIOUS_CLOSE,
    later: datetime = PERIOD_CLOSE,
) -> DataFrame:
    """Report the VMs added or changed between the snapshots at `earlier` and `later`.

    Both snapshots are computed in a single aggregation over the export.
    """
    if later < earlier:
        raise ValueError("the later snapshot must not precede the earlier one")
    exports = read_table(spark, source, "vm_info").filter(
        col("exported_at") < timestamp_literal(later)
    )
    state = struct("record_id", *comparison_keys(exports, _COMPARED))
    snapshots = exports.groupBy(name_key("vm_name").alias("vm_name")).agg(
        max_by(
            state, when(col("exported_at") < timestamp_literal(earlier), preference())
        ).alias("old"),
        max_by(state, preference()).alias("new"),
    )
    is_added = isnull("old")
    changed_fields = differing_fields("old", "new", _COMPARED)
    return snapshots.filter(is_added | (changed_fields != "")).select(
        "vm_name",
        when(is_added, "added").otherwise("changed").alias("change_kind"),
        when(~is_added, changed_fields).alias("differing"),
        col("old.record_id").alias("old_record_id"),
        col("new.record_id").alias("new_record_id"),
    )


def vm_change_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 history of each machine's placement, size and power state."""
    exports = get_exports_with_object_id(
        read_table(spark, source, "vm_info"), *_VERSIONED
    )
    history = apply_per_group(exports, ["object_id"], _build_version_history)
    return replace_snapshot(history, target or new_scratch_path(spark, "vm-history"))


def _build_version_history(exports: DataFrame, machines: OrderedGroups) -> DataFrame:
    states = keep_first_per_group(
        exports, ["object_id", "exported_at"], [desc("record_id")]
    ).select(
        "object_id",
        col("exported_at").alias("valid_from"),
        struct(*_VERSIONED).alias("state"),
    )
    with_previous_state = machines.scan(
        states, ["valid_from"], {"before": max_before(struct("valid_from", "state"))}
    )
    changes = with_previous_state.filter(~equal_null("state", "before.state")).drop(
        "before"
    )
    scans = {
        "earlier_versions": sum_before(lit(1)),
        "valid_to": min_after("valid_from"),
    }
    versions = machines.scan(changes, ["valid_from"], scans)
    version_no = (col("earlier_versions") + 1).cast("int")
    return versions.select(
        "object_id", version_no.alias("version_no"), "valid_from", "valid_to", "state.*"
    )


def cluster_daily_capacity(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Reconstruct each cluster's daily totals of running VMs, CPUs and memory from the exports.

    Each machine state emits a positive delta on its start date and a negative delta when the next state starts.
    Daily totals are running sums of these deltas, which avoids expanding to one row per machine per day. In both
    windows, a partition holds at most one row per reported day.
    """
    columns = ("power_state", "cluster_name", "cpus", "vm_memory_mb")
    exports = get_exports_with_object_id(read_table(spark, source, "vm_info"), *columns)
    day = greatest(truncate_to_date("exported_at"), lit(first_day))
    dated_exports = exports.filter(day <= last_day).withColumn("day", day)
    states = keep_first_per_group(
        dated_exports, ["object_id", "day"], [desc("exported_at"), desc("record_id")]
    )
    intervals = states.withColumn(
        "until", lead("day").over(Window.partitionBy("object_id").orderBy("day"))
    )
    events = intervals.filter(is_powered_on()).select(
        "cluster_name",
        "cpus",
        "vm_memory_mb",
        posexplode(array("day", "until")).alias("is_end", "day"),
    )
    sign = when(col("is_end") == 1, -1).otherwise(1).cast("bigint")
    measures = {
        "running_vms": lit(1),
        "total_cpu": col("cpus"),
        "memory_mb": col("vm_memory_mb"),
    }
    deltas = (
        events.filter(isnotnull("day"))
        .groupBy("cluster_name", "day")
        .agg(*[total(sign * measure).alias(name) for name, measure in measures.items()])
    )
    cluster_window = Window.partitionBy("cluster_name").orderBy("day")
    last_unchanged_day = coalesce(
        date_sub(lead("day").over(cluster_window), 1), lit(last_day)
    )
    running_totals = deltas.select(
        sequence("day", last_unchanged_day).alias("days"),
        "cluster_name",
        *[F.sum(name).over(cluster_window).alias(name) for name in measures],
    )
    return running_totals.filter("running_vms > 0").select(
        explode("days").alias("report_date"), "cluster_name", *measures
    )


def lifecycle_monthly_fleet(spark: SparkSession, source: Source) -> DataFrame:
    """Count machines created, checked out and in service per support group and month, filling in missing months."""
    machines = read_table(spark, source, "server_lifecycle").filter(
        coalesce("checked_out_date", "created_date") >= col("created_date")
    )
    months = array(
        truncate_to_month("created_date"), truncate_to_month("checked_out_date")
    )
    events = machines.select(
        *fold_columns("support_group"), posexplode(months).alias("is_exit", "month")
    )
    monthly_counts = (
        events.filter(isnotnull("month"))
        .groupBy("support_group", "month")
        .agg(
            count_if(col("is_exit") == 0).alias("created"),
            count_if(col("is_exit") == 1).alias("checked_out"),
        )
    )
    group_window = Window.partitionBy("support_group").orderBy("month")
    last_unchanged_month = coalesce(
        add_months(lead("month").over(group_window), -1), "month"
    )
    running_totals = monthly_counts.withColumns(
        {
            "in_service": F.sum(col("created") - col("checked_out")).over(group_window),
            "quiet_months": months_between(last_unchanged_month, "month").cast("int"),
        }
    )
    gap_filled = running_totals.select(
        "*", explode(sequence(lit(0), "quiet_months")).alias("offset")
    )

    def zero_if_gap_month(name: str) -> Column:
        return when(col("offset") == 0, col(name)).otherwise(0).alias(name)

    month_start = add_months("month", "offset").alias("month_start")
    event_counts = [zero_if_gap_month("created"), zero_if_gap_month("checked_out")]
    return gap_filled.select("support_group", month_start, *event_counts, "in_service")
