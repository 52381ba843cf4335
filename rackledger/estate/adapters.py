"""Assign each host's storage adapters to numbered slots, in long or wide format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from rackledger.functions.text import fold
from rackledger.operators.relational import filter_any_present
from rackledger.operators.reshape import (
    get_max_slot_count,
    number_slots,
    spread_slots,
    unpivot_slots,
)

# Maps each slot attribute's output label to its source column.
ADAPTER_CELLS = {
    "vhba_device": "device",
    "vhba_worldwide_name": "worldwide_name",
    "vhba_status": "adapter_status",
}


def filter_populated_adapters(
    host_adapters: DataFrame, *, fold_case: bool = True
) -> DataFrame:
    """Keep rows with at least one non-null adapter attribute and add the normalized host name as `host_key`."""
    populated = filter_any_present(host_adapters, list(ADAPTER_CELLS.values()))
    return populated.withColumn("host_key", fold("host_name", fold_case))


def assign_adapter_slots(
    host_adapters: DataFrame, *, fold_case: bool = True
) -> DataFrame:
    """Assign a `slot` to each host's adapters in lexicographic device order: `vmhba10` sorts before `vmhba2`."""
    adapters = filter_populated_adapters(host_adapters, fold_case=fold_case).withColumn(
        "_device", fold("device", fold_case)
    )
    return number_slots(
        adapters, ["host_key"], ["_device", *ADAPTER_CELLS.values()]
    ).drop("_device")


def unpivot_adapters(host_adapters: DataFrame) -> DataFrame:
    """Unpivot to three rows per adapter, keyed by normalized host name. The schema is independent of adapter count."""
    numbered = assign_adapter_slots(host_adapters).withColumn(
        "host_name", col("host_key")
    )
    return unpivot_slots(numbered, ["host_name"], ADAPTER_CELLS)


def pivot_adapters(
    host_adapters: DataFrame, slots: int | None = None, *, fold_case: bool = True
) -> DataFrame:
    """Pivot to one row per host: the lexicographically smallest `host_name` variant, then three columns per slot.

    The slot count defaults to the maximum number of adapters per host. Pass `slots` to fix it; a host that exceeds
    it raises `ValueError` instead of losing adapters. Each host's adapters are collected in a single aggregation,
    and the collected array is bounded by the width of the output row.
    """
    adapters = filter_populated_adapters(host_adapters, fold_case=fold_case)
    required_slots = get_max_slot_count(adapters, ["host_key"]).first().slots
    if slots is not None and slots < required_slots:
        raise ValueError(
            f"a host has {required_slots} adapters, more than the {slots} slots asked for"
        )
    adapter_struct = struct(fold("device", fold_case), *ADAPTER_CELLS.values())
    hosts = adapters.groupBy("host_key").agg(
        F.min("host_name").alias("host_name"),
        sort_array(collect_list(adapter_struct)).alias("adapters"),
    )
    return spread_slots(
        hosts.drop("host_key"),
        "adapters",
        ADAPTER_CELLS,
        range(1, (slots or required_slots) + 1),
    )


def pack_slots(wide_df: DataFrame) -> DataFrame:
    """Pack the wide table into a fixed schema: `host_name`, the `slots` count and a `cells` array in column order."""
    slot_columns = wide_df.columns[1:]
    return wide_df.select(
        "host_name",
        lit(len(slot_columns) // len(ADAPTER_CELLS)).alias("slots"),
        expr(f"array({', '.join(slot_columns)})").cast("array<string>").alias("cells"),
    )
