"""Projections, filters, deduplication and lookups."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
)
from pyspark.sql.types import StringType

from rackledger.functions.numbers import zero_if_null
from rackledger.functions.text import ColumnOrName, fold
from rackledger.operators.skew import skew_join


def is_text(df: DataFrame, col_name: str) -> bool:
    """Return whether the column has string type."""
    return isinstance(df.schema[col_name].dataType, StringType)


def comparison_key(df: DataFrame, col_name: str, fold_case: bool = True) -> Column:
    """Normalize a string column for comparison with `fold`; return other columns unchanged."""
    return fold(col_name, fold_case) if is_text(df, col_name) else col(col_name)


def comparison_keys(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Normalize the columns for comparison, keeping their names."""
    return [comparison_key(df, name).alias(name) for name in columns]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_columns_absent(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ValueError if `df` already has any of the columns, ignoring case."""
    existing = {name.lower() for name in df.columns}
    if conflicts := [name for name in columns if name.lower() in existing]:
        raise ValueError(f"the input already has columns named {', '.join(conflicts)}")


def append_columns(df: DataFrame, derived_cols: Mapping[str, Column]) -> DataFrame:
    """Append the derived columns, raising ValueError if any would overwrite an existing column."""
    require_columns_absent(df, derived_cols)
    return df.withColumns(dict(derived_cols))


def filter_any_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of the columns is not null. Empty strings count as present."""
    return df.filter(reduce(or_, [isnotnull(name) for name in columns]))


def add_coalesced_column(
    df: DataFrame, output_col: str, primary_col: str, fallback_col: str
) -> DataFrame:
    """Add a column that takes its value from `primary_col`, or from `fallback_col` where that is null."""
    return append_columns(df, {output_col: coalesce(primary_col, fallback_col)})


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given measure columns, typically after an outer join."""
    return df.withColumns({name: zero_if_null(name) for name in columns})


def keep_top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`. Null is treated as a regular key.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `n` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def keep_first_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group by `order`. For a deterministic result, only identical rows should tie."""
    return keep_top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def get_latest_records(
    df: DataFrame, key_alias: str, key: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the normalized `columns` of the highest `record_id` for each non-null `key`, aliased as `key_alias`."""
    keyed = df.select(
        key.alias(key_alias), "record_id", *comparison_keys(df, columns)
    ).filter(isnotnull(key_alias))
    return keep_first_per_group(keyed, [key_alias], [desc("record_id")]).drop(
        "record_id"
    )


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], *, fold_case: bool = True
) -> DataFrame:
    """Deduplicate rows on the normalized columns, recording the number of occurrences in `copies`.

    Each column keeps the minimum original value among the duplicates.
    """
    keys = [
        comparison_key(df, name, fold_case).alias(f"_key{position}")
        for position, name in enumerate(columns)
    ]
    deduplicated = df.groupBy(*keys).agg(
        *[F.min(name).alias(name) for name in columns], count("*").alias("copies")
    )
    return deduplicated.select(*columns, "copies")


def add_group_totals(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add the group's sum of each measure to every row; `measures` maps output names to the columns to sum.

    The sums are aggregated and joined back, because a window would process each group in a single task.
    """
    totals = df.groupBy(*keys).agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    return skew_join(df, totals, keys, nulls_match=True)


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], count_col: str, *aggregates: Column
) -> DataFrame:
    """Roll up by `keys` with the row count in `count_col`, producing a grand total even for empty input.

    An all-null padding row guarantees the grand total, so the other aggregates must ignore nulls.
    """
    padded = union_by_name(
        df.withColumn("_real", lit(True)),
        df.sparkSession.range(1, numPartitions=1).drop("id"),
    )
    is_total = (grouping(keys[0]) == 1).alias("_is_total")
    rolled_up = padded.rollup(*keys).agg(
        count("_real").alias(count_col), *aggregates, is_total
    )
    return rolled_up.filter((col(count_col) > 0) | col("_is_total")).drop("_is_total")


def add_share_of_total(df: DataFrame, output_col: str, measure_col: str) -> DataFrame:
    """Add each row's share of the measure's sum over all rows; null when that sum is 0."""
    return df.withColumn(
        output_col, try_divide(measure_col, df.agg(F.sum(measure_col)).scalar())
    )


def anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `lookup_df`, for inputs already aggregated to one row per key.

    Spark would push a native anti-join below the aggregation, shuffling all raw rows of a skewed key into one task.
    """
    flagged_keys = lookup_df.select(key, lit(True).alias("_known"))
    return df.join(flagged_keys, key, "left").filter(isnull("_known")).drop("_known")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: tuple[ColumnOrName, ColumnOrName],
    columns: Sequence[ColumnOrName],
    *,
    fold_case: bool = True,
) -> DataFrame:
    """Left join `columns` from `lookup_df`, producing one row per match and nulls for unmatched rows.

    `on` holds the string join keys of `df` and `lookup_df`. Both are normalized with `fold`, and nulls never match.
    """
    left_key, lookup_key = (fold(key, fold_case) for key in on)
    keyed_lookup = lookup_df.select(lookup_key.alias("_match"), *columns)
    return skew_join(df.withColumn("_match", left_key), keyed_lookup, "_match").drop(
        "_match"
    )


def lookup_enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    on: tuple[ColumnOrName, ColumnOrName],
    columns: Sequence[ColumnOrName],
    match_order: Sequence[Column],
    *,
    fold_case: bool = True,
) -> DataFrame:
    """Like `lookup_join`, but preserve the row count by using only the first match in `match_order`."""
    deduplicated_lookup = keep_first_per_group(
        lookup_df, [fold(on[1], fold_case)], match_order
    )
    return lookup_join(df, deduplicated_lookup, on, columns, fold_case=fold_case)
