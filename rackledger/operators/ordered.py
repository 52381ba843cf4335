"""Ordered operations within groups: running totals, lag/lead values, exact percentiles and as-of joins.

A window processes each group in a single task. `apply_per_group` does that only for non-skewed groups. It splits a
skewed group into consecutive slices, scans them in parallel, and combines the results using one summary per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from rackledger.functions.numbers import zero_if_null
from rackledger.functions.text import ColumnOrName
from rackledger.operators.relational import union_by_name
from rackledger.operators.skew import (
    repartition_by_row_count,
    fingerprint,
    get_skew_threshold,
    measure_group_skew,
    get_shuffle_partitions,
    compute_num_partitions,
)
from rackledger.sources.storage import materialize

Frame = Callable[[WindowSpec, Sequence[str]], WindowSpec]


def _preceding_frame(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_frame(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Spark recomputes a frame that ends at "unbounded following" for every row, so the order is reversed instead.
    return group.orderBy(*map(desc, order)).rowsBetween(Window.unboundedPreceding, -1)


def _full_frame(group: WindowSpec, _order: Sequence[str]) -> WindowSpec:
    return group


def _null_safe_add(left: Column, right: Column) -> Column:
    return zero_if_null(left) + zero_if_null(right)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` over a window frame within the row's group.

    `merge` combines the aggregate within the row's slice with the aggregate over the same frame of slice summaries.
    """

    value: ColumnOrName
    frame: Frame
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Sum `value` over the group's preceding rows, returning 0 for the first row."""
    return WindowAggregate(value, _preceding_frame, F.sum, _null_safe_add)


def sum_overall(value: ColumnOrName) -> WindowAggregate:
    """Sum `value` over all rows of the group."""
    return WindowAggregate(
        value,
        _full_frame,
        F.sum,
        lambda slice_sum, group_sum: coalesce(group_sum, slice_sum),
    )


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Take the maximum over preceding rows. Equivalent to `lag` for a struct that starts with the sort columns."""
    return WindowAggregate(value, _preceding_frame, F.max, greatest)


def min_after(value: ColumnOrName) -> WindowAggregate:
    """Take the minimum over following rows. Equivalent to `lead` for the sort column."""
    return WindowAggregate(value, _following_frame, F.min, least)


class OrderedGroups:
    """Ordered operations on groups that each fit in a single task. Chaining them requires no additional shuffle."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def scan(
        self,
        df: DataFrame,
        order: Sequence[str],
        aggregates: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        """Add one column per window aggregate, computed over each group in ascending `order`, nulls first.

        Rows that tie in `order` cannot be split across tasks, so merge them or add a tiebreaker first.
        """
        return df.withColumns(
            {
                name: _apply_window_aggregate(agg, self.keys, order, lit(None))
                for name, agg in aggregates.items()
            }
        )

    def with_total(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the group's sum of `value` to every row."""
        return df.withColumn(
            output_col, F.sum(value).over(Window.partitionBy(*self.keys))
        )

    def with_percentile(
        self,
        df: DataFrame,
        output_col: str,
        value_col: str,
        percent: int,
        min_rows: int = 1,
    ) -> DataFrame:
        """Add the group's nearest-rank percentile of `value_col` to every row, at rank ceil(size * `percent` / 100).

        The 50th percentile is the lower median. The result is null for groups with fewer than `min_rows` rows.
        """
        window = Window.partitionBy(*self.keys).orderBy(value_col)
        group_size = count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        reaches_rank = (
            row_number().over(window).cast("bigint") * 100 >= group_size * percent
        )
        candidates = df.withColumn(
            output_col, when(reaches_rank & (group_size >= min_rows), col(value_col))
        )
        return candidates.withColumn(
            output_col, F.min(output_col).over(Window.partitionBy(*self.keys))
        )


class _SkewedGroups(OrderedGroups):
    """Ordered operations on groups too large for a single task. There is at most one per shuffle partition."""

    def __init__(self, keys: Sequence[str], row_count: int):
        super().__init__(keys)
        self.count = row_count

    def scan(
        self,
        df: DataFrame,
        order: Sequence[str],
        aggregates: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        num_partitions = max(
            get_shuffle_partitions(df.sparkSession),
            compute_num_partitions(df.sparkSession, self.count),
        )
        # Range boundaries are sampled; materialize the slices so that both consumers and any retry see the same ones.
        range_partitioned = df.repartitionByRange(num_partitions, *self.keys, *order)
        sliced = materialize(
            range_partitioned.withColumn(
                "_slice", struct(*self.keys, spark_partition_id().alias("_number"))
            )
        )
        summaries = sliced.groupBy(*self.keys, "_slice").agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        window = Window.partitionBy(*self.keys)
        cross_slice_aggs = [
            agg.aggregate(name).over(agg.frame(window, ["_slice"])).alias(name)
            for name, agg in aggregates.items()
        ]
        # Safe to broadcast: one row per slice of a skewed group, fewer than twice the number of range partitions.
        cross_slice_df = broadcast(
            summaries.select("_slice", struct(*cross_slice_aggs).alias("_carried"))
        )
        result_cols = {
            name: _apply_window_aggregate(agg, ["_slice"], order, col("_carried")[name])
            for name, agg in aggregates.items()
        }
        repartitioned = repartition_by_row_count(sliced, self.count, "_slice")
        return (
            repartitioned.join(cross_slice_df, "_slice")
            .withColumns(result_cols)
            .drop("_slice", "_carried")
        )

    def with_total(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        keyed = df.withColumn("_group", struct(*self.keys))
        # Safe to broadcast: one row per skewed group.
        totals = broadcast(keyed.groupBy("_group").agg(F.sum(value).alias(output_col)))
        return keyed.join(totals, "_group").drop("_group")

    def with_percentile(
        self,
        df: DataFrame,
        output_col: str,
        value_col: str,
        percent: int,
        min_rows: int = 1,
    ) -> DataFrame:
        histogram = df.groupBy(*self.keys, value_col).agg(count("*").alias("_rows"))
        ranked = self.scan(
            histogram,
            [value_col],
            {"_below": sum_before("_rows"), "_size": sum_overall("_rows")},
        )
        reaches_rank = (col("_below") + col("_rows")) * 100 >= col("_size") * percent
        candidates = ranked.filter(reaches_rank & (col("_size") >= min_rows))
        group_key = struct(*self.keys).alias("_group")
        # Safe to broadcast: one row per skewed group.
        percentiles = broadcast(
            candidates.groupBy(group_key).agg(F.min(value_col).alias(output_col))
        )
        return (
            df.select("*", group_key).join(percentiles, "_group", "left").drop("_group")
        )


def _apply_window_aggregate(
    agg: WindowAggregate,
    keys: Sequence[str],
    order: Sequence[str],
    cross_slice_value: Column,
) -> Column:
    return agg.merge(
        agg.aggregate(agg.value).over(agg.frame(Window.partitionBy(*keys), order)),
        cross_slice_value,
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
    *,
    distinct: bool = False,
    largest: int | None = None,
) -> DataFrame:
    """Apply `transform` separately to the non-skewed and skewed groups, and union the results.

    `transform` receives the rows, deduplicated if `distinct`, and the matching `OrderedGroups` implementation.
    Non-skewed groups are shuffled once, so operations within groups need no further shuffle. Skewed groups are
    materialized once. Skew detection scans the keys an extra time, so `df` is read twice, or three times if a group
    is skewed, regardless of `transform`. It also counts the rows, so that larger inputs get more tasks rather than
    larger ones. Detection is skipped if `largest`, an upper bound on group size, is within the skew threshold.
    """
    may_be_skewed = largest is None or largest > get_skew_threshold(df.sparkSession)
    skewed_sizes, row_count = measure_group_skew(df, keys) if may_be_skewed else ({}, 0)
    is_skewed = fingerprint(keys).isin(list(skewed_sizes))
    skewed_row_count = sum(skewed_sizes.values())
    non_skewed_df = repartition_by_row_count(
        df.filter(~is_skewed), row_count - skewed_row_count, *keys
    )
    skewed_df = df.filter(is_skewed)
    if distinct:
        non_skewed_df = non_skewed_df.distinct()
        skewed_df = skewed_df.distinct()
    result = transform(non_skewed_df, OrderedGroups(keys))
    return (
        result.unionByName(
            transform(materialize(skewed_df), _SkewedGroups(keys, skewed_row_count))
        )
        if skewed_sizes
        else result
    )


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
) -> DataFrame:
    """Join each distinct event to the latest history row for its key at or before its time, as the struct `as_of`.

    Both inputs must have `keys`, `time_col` and the tiebreaker `sequence_col`; among history rows with equal times,
    the highest sequence is used. `as_of` is null when there is no match, and null keys or times never match. The
    inputs are unioned and scanned once in order, which avoids pairing events with every history row for their key.
    """
    payload_cols = [
        name for name in history.columns if name not in (*keys, time_col, sequence_col)
    ]
    history_entries = history.dropna(subset=[*keys, time_col]).select(
        *keys,
        time_col,
        sequence_col,
        struct(time_col, sequence_col, *payload_cols).alias("_entry"),
        lit(False).alias("_is_event"),
    )

    def attach_latest_history(timeline: DataFrame, groups: OrderedGroups) -> DataFrame:
        scanned = groups.scan(
            timeline,
            [time_col, "_is_event", sequence_col],
            {"as_of": max_before("_entry")},
        )
        return scanned.filter("_is_event").drop("_entry", "_is_event")

    return apply_per_group(
        union_by_name(events.withColumn("_is_event", lit(True)), history_entries),
        keys,
        attach_latest_history,
        distinct=True,
    )
