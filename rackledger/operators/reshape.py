"""Assign slot numbers within groups, and unpivot slots into labelled rows or pivot them into numbered columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from rackledger.functions.numbers import zero_if_null
from rackledger.operators.ordered import OrderedGroups, apply_per_group, sum_before

_MAX_DUPLICATES_PER_RUN = 10_000


def number_slots(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `slot`, a 1-based row number within each group in ascending `order`, nulls first.

    Ties are broken by the remaining columns, and duplicate rows get consecutive slots.
    """
    order = [*order, *[name for name in df.columns if name not in (*keys, *order)]]

    def assign_slots(subset_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        runs = groups.scan(
            _split_duplicates_into_runs(subset_df),
            [*order, "_run"],
            {"_taken": sum_before("_copies")},
        )
        first_slot = col("_taken") + 1
        last_slot = col("_taken") + col("_copies")
        return runs.select(
            *df.columns,
            explode(sequence(first_slot.cast("int"), last_slot.cast("int"))).alias(
                "slot"
            ),
        )

    return apply_per_group(df, keys, assign_slots)


def _split_duplicates_into_runs(df: DataFrame) -> DataFrame:
    """Collapse duplicate rows into numbered runs of bounded length, so they can be range-partitioned across tasks."""
    counted = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    runs = counted.withColumn(
        "_run",
        explode(sequence(lit(0), col("_copies") - 1, lit(_MAX_DUPLICATES_PER_RUN))),
    )
    return runs.withColumn(
        "_copies", least(col("_copies") - col("_run"), lit(_MAX_DUPLICATES_PER_RUN))
    )


def get_max_slot_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the largest group size as `slots`, or 0 for empty input. Counting avoids a sort."""
    return (
        df.groupBy(*keys)
        .count()
        .agg(zero_if_null(F.max("count")).cast("int").alias("slots"))
    )


def unpivot_slots(
    numbered_df: DataFrame, id_cols: Sequence[str], cols_by_label: Mapping[str, str]
) -> DataFrame:
    """Unpivot each numbered row into one row per value column, keeping null values.

    `cols_by_label` maps each label to its source column; `cell_name` is `<label>_<slot>`.
    """
    labelled = numbered_df.select(
        *id_cols,
        "slot",
        *[col(name).alias(label) for label, name in cols_by_label.items()],
    )
    unpivoted = labelled.unpivot(
        [*id_cols, "slot"], list(cols_by_label), "cell_name", "cell_value"
    )
    return unpivoted.withColumn("cell_name", concat_ws("_", "cell_name", "slot"))


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    cols_by_label: Mapping[str, str],
    pivot_values: Sequence[int],
) -> DataFrame:
    """Pivot to one row per group, with a `<label>_<value>` column for each label and each of `pivot_values`.

    Each cell holds the maximum value, or null if the group has none. Spark's built-in pivot would test every row
    against every string output column; this processes each row once.
    """
    pivot_key = when(col(pivot_col).isin(list(pivot_values)), col(pivot_col)).alias(
        pivot_col
    )
    max_values = struct(
        *[F.max(name).alias(name) for name in cols_by_label.values()]
    ).alias("_cells")
    entries = collect_list(when(isnotnull(pivot_col), struct(pivot_col, "_cells")))
    aggregated = (
        df.groupBy(*keys, pivot_key)
        .agg(max_values)
        .groupBy(*keys)
        .agg(map_from_entries(entries).alias("_slots"))
    )
    return spread_slots(aggregated, "_slots", cols_by_label, pivot_values)


def spread_slots(
    df: DataFrame,
    slots_col: str,
    fields_by_label: Mapping[str, str],
    slot_numbers: Sequence[int],
) -> DataFrame:
    """Flatten `slots_col`, an array or integer-keyed map of structs, into one column per slot number and label."""
    select_exprs = [
        f"try_element_at(`{slots_col}`, {slot:d}).`{field}` AS `{label}_{slot}`"
        for slot in slot_numbers
        for label, field in fields_by_label.items()
    ]
    return df.selectExpr(f"* EXCEPT (`{slots_col}`)", *select_exprs)
