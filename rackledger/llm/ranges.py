"""Global ordering without a single-partition sort, using range partitioning on sampled boundaries."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    to_json,
    when,
)

from rackledger.llm.frames import (
    evaluate_once,
    collection_literal,
    sortable_columns,
    unique_column_name,
)
from rackledger.operators.skew import get_shuffle_partitions

# These only affect load balancing across tasks. Results do not depend on the range boundaries.
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 16


def range_partition_id(
    df: DataFrame,
    key: Column,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Column:
    """Return a range partition id that is non-decreasing in the struct `key`, with roughly equal rows per range.

    Boundaries are sampled once and embedded in the plan as literals, so retried tasks assign rows to the same ranges.
    The number of ranges scales with `spark.sql.shuffle.partitions`, not table size. If `key` needs columns that the
    row-wise transform `prepare` derives, this function derives them only for the sample.
    """
    sample_size = (
        _RANGES_PER_TASK * _SAMPLES_PER_RANGE * get_shuffle_partitions(df.sparkSession)
    )
    sample = prepare(df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0))
    quantiles = F.filter(
        sort_array(collect_list(key)), lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0
    )
    bounds_df = sample.agg(quantiles.alias("splitters"))
    bounds_json, num_bounds = bounds_df.select(
        to_json("splitters"), size("splitters")
    ).first()
    bounds = from_json(lit(bounds_json), bounds_df.schema["splitters"].dataType)
    strides = collection_literal(
        [1 << bit for bit in reversed(range(num_bounds.bit_length()))], "array<int>"
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(bounds, index + stride - 1) <= value, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return evaluate_once(key, binary_search)


def add_prefix_sum(
    df: DataFrame, key: Column, amount: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of `amount`, ordered by `key`, as `output_col`. Also return the grand total.

    The other columns break ties. Only one sum per range is collected to the driver. `df` is read more than once, so it
    must be deterministic.
    """
    range_col = unique_column_name(df, f"{output_col}_range")
    with_range = df.withColumn(range_col, range_partition_id(df, key))
    range_sums = dict(with_range.groupBy(range_col).agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (range_sums.get(i, 0) for i in range(max(range_sums, default=0) + 1)),
            initial=0,
        )
    )
    window = (
        Window.partitionBy(range_col)
        .orderBy(key, *sortable_columns(df))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        get(collection_literal(offsets, "array<bigint>"), range_col)
        + F.sum(amount).over(window)
        - amount
    )
    return with_range.withColumn(output_col, prefix_sum).drop(range_col), offsets[-1]
