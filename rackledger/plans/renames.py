"""VM rename reports: stale name references and data quality checks on the name history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from rackledger.estate.ownership import is_item_class
from rackledger.estate.vms import get_exports_with_object_id
from rackledger.functions.text import fold_columns, name_key
from rackledger.operators.ordered import OrderedGroups, min_after, apply_per_group
from rackledger.operators.relational import union_by_name, anti_join
from rackledger.operators.skew import skew_join
from rackledger.sources.storage import store_table
from rackledger.sources.tables import Source, read_table, read_tables

_NAME_COLUMNS = {
    "server_lifecycle": "vm_name",
    "config_items": "item_name",
    "project_vms": "vm_name",
    "service_records": "server_name",
    "sustainability": "resource_name",
}
_ORDER = ("valid_from", "record_id")


def stale_name_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count references to stale VM names per source column, along with each VM's current name.

    The referencing rows drop out of the reports at the VM's next export. A VM's current name comes from its latest
    history record, falling back to its latest export. A name is stale if no VM currently uses it, and it resolves to
    the last VM that did.
    """
    history = _read_name_history(spark, source).filter(isnotnull("object_id"))
    vm_info = read_table(spark, source, "vm_info")
    exports = get_exports_with_object_id(vm_info, "vm_name").withColumn(
        "vm_name", name_key("vm_name")
    )
    sort_key = struct(isnull("exported_at"), "exported_at", *_ORDER)
    vms = (
        union_by_name(history, exports)
        .groupBy("object_id")
        .agg(max_by("vm_name", sort_key).alias("current_name"))
    )
    vms = store_table(vms, "machines")
    by_name = history.filter(col("vm_name") != "").groupBy(
        col("vm_name").alias("stale_name")
    )
    current_names = vms.select(col("current_name").alias("stale_name")).distinct()
    stale = anti_join(
        by_name.agg(max_by("object_id", struct(*_ORDER)).alias("object_id")),
        current_names,
        "stale_name",
    )

    references = []
    for (table, column), df in zip(
        _NAME_COLUMNS.items(), read_tables(spark, source, *_NAME_COLUMNS), strict=True
    ):
        ref_df = (
            df.filter(is_item_class("hardware", "server"))
            if table == "config_items"
            else df
        )
        references.append(
            ref_df.select(
                lit(f"{table}.{column}").alias("referrer"),
                name_key(column).alias("stale_name"),
            )
        )
    reference_counts = (
        union_by_name(*references)
        .groupBy("referrer", "stale_name")
        .agg(count("*").alias("row_count"))
    )
    stale_references = reference_counts.join(
        skew_join(stale, vms, "object_id"), "stale_name"
    )
    return stale_references.select(
        "referrer", "stale_name", "object_id", "current_name", "row_count"
    )


def name_history_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List records that break the continuity of a VM's name history, each with its first failed check.

    A record should have an `object_id` and a `valid_from`, and its `valid_to` should equal the VM's next `valid_from`.
    The last record should be open-ended.
    """

    def add_next_valid_from(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.scan(df, _ORDER, {"next_from": min_after("valid_from")})

    start = col("valid_from")
    end = col("valid_to")
    next_start = col("next_from")
    violations = {
        "no_machine": isnull("object_id"),
        "no_start": start.isNull(),
        "ends_before_start": end < start,
        "never_closed": end.isNull() & next_start.isNotNull(),
        "no_successor": end.isNotNull() & next_start.isNull(),
        "overlap": end > next_start,
        "gap": end < next_start,
    }
    finding = coalesce(
        *[when(condition, label) for label, condition in violations.items()]
    ).alias("finding")
    records = apply_per_group(
        _read_name_history(spark, source),
        ["object_id"],
        add_next_valid_from,
        distinct=True,
    )
    return records.select("record_id", "object_id", "vm_name", finding).dropna(
        subset="finding"
    )


def _read_name_history(spark: SparkSession, source: Source) -> DataFrame:
    history = read_table(spark, source, "vm_name_history")
    return history.select(
        *fold_columns("object_id"),
        name_key("vm_name").alias("vm_name"),
        *_ORDER,
        "valid_to",
    )
