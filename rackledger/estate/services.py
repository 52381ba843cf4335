"""Deduplicate service records and extract service dependencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    isnotnull,
    posexplode,
    struct,
    when,
    xxhash64,
)

from rackledger.estate.ownership import is_item_class
from rackledger.functions.identifiers import criticality_level
from rackledger.functions.text import fold
from rackledger.operators.relational import keep_first_per_group, lookup_join

SERVICE_KEY = ("server_name", "app_name", "service_name")


def dedup_priority(fold_case: bool = True) -> Column:
    """Return the sort key for deduplicating records by `SERVICE_KEY`; the record with the smallest value is kept.

    Records are ordered by `service_sys_id` as a string (ascending, nulls first), then by `record_id` descending.
    """
    return struct(
        fold("service_sys_id", fold_case).alias("sys_id"),
        bitwise_not("record_id").alias("age"),
    )


def deduplicate_services(
    service_records: DataFrame, *, fold_case: bool = True
) -> DataFrame:
    """Keep one unmodified record per server, application and service name. Null is treated as its own key value."""
    keys = [fold(name, fold_case) for name in SERVICE_KEY]
    # Server names share long prefixes, so sorting by a hash first avoids most string comparisons.
    return keep_first_per_group(
        service_records, [xxhash64(*keys), *keys], [dedup_priority(fold_case)]
    )


def join_offerings(
    service_records: DataFrame, config_items: DataFrame, *, fold_case: bool = True
) -> DataFrame:
    """Add the ID, name and company of each record's parent offering, or nulls if there is no match."""
    columns = [
        col("sys_id").alias("offering_id"),
        col("item_name").alias("offering_name"),
        col("company").alias("offering_company"),
    ]
    offerings = config_items.filter(is_item_class("offering"))
    return lookup_join(
        service_records,
        offerings,
        ("parent_offering_id", "sys_id"),
        columns,
        fold_case=fold_case,
    )


def get_service_servers(service_records: DataFrame) -> DataFrame:
    """Return the distinct, normalized (`service_id`, `vm_name`) pairs that map services to their servers."""
    pairs = service_records.select(
        fold("service_id").alias("service_id"), fold("server_name").alias("vm_name")
    )
    return pairs.dropna().distinct()


def get_known_services(service_records: DataFrame) -> DataFrame:
    """Return every defined or referenced `service_id`, normalized, with its most critical level as `own_level`."""
    service_ids = array(
        fold("service_id"), fold("child_service_ref"), fold("parent_service_ref")
    )
    exploded = service_records.select(
        "service_criticality", posexplode(service_ids).alias("position", "service_id")
    )
    level = when(col("position") == 0, criticality_level("service_criticality"))
    return (
        exploded.filter(isnotnull("service_id"))
        .groupBy("service_id")
        .agg(F.min(level).alias("own_level"))
    )


def build_dependency_edges(service_records: DataFrame) -> DataFrame:
    """Return distinct, normalized edges from a service (`src`) to its dependency (`dst`), excluding self-loops."""

    def build_edge(src_col: str, dst_col: str) -> Column:
        return struct(fold(src_col).alias("src"), fold(dst_col).alias("dst"))

    edges = array(
        build_edge("parent_service_ref", "service_id"),
        build_edge("service_id", "child_service_ref"),
    )
    return (
        service_records.select(inline(edges))
        .filter(col("src") != col("dst"))
        .distinct()
    )
