"""Fuzzy matching of names at an edit distance of one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from rackledger.operators.skew import repartition_by_row_count


def find_one_edit_pairs(names_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return all (name, reference name) pairs that differ by one inserted, deleted or substituted code point.

    Each input is a single column of distinct strings, and the result has those two columns. Both sides generate
    blocking keys from the prefix and suffix around each possible edit position. Both parts must match, so the join
    yields no false candidates regardless of how many names share a prefix, a suffix or a length.
    """
    (name_col,), (reference_col,) = names_df.columns, reference_df.columns
    # One blocking key per edit type: a substituted, missing or extra character in the name.
    name_keys = _explode_blocking_keys(
        names_df,
        name_col,
        _build_blocking_key(name_col, 1),
        _build_blocking_key(name_col, 0),
        xxhash64(concat(*_split_at_position(name_col, 1))),
    )
    at_end = col("_place") == length(reference_col)
    reference_keys = _explode_blocking_keys(
        reference_df,
        reference_col,
        when(at_end, xxhash64(reference_col)).otherwise(
            _build_blocking_key(reference_col, 1)
        ),
    )
    row_count = 3 * _count_edit_positions(names_df, name_col) + _count_edit_positions(
        reference_df, reference_col
    )
    name_keys, reference_keys = (
        repartition_by_row_count(df, row_count, "_surroundings")
        for df in (name_keys, reference_keys)
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast far more than expected.
    candidates = (
        name_keys.join(reference_keys.hint("merge"), "_surroundings")
        .select(name_col, reference_col)
        .distinct()
    )
    return candidates.filter(levenshtein(name_col, reference_col, 1) == 1)


def _count_edit_positions(df: DataFrame, name_col: str) -> int:
    return df.agg(F.sum(length(name_col) + 1)).first()[0] or 0


def _explode_blocking_keys(
    df: DataFrame, name_col: str, *blocking_keys: Column
) -> DataFrame:
    positions = df.select(
        name_col, explode(sequence(lit(0), length(name_col))).alias("_place")
    )
    return positions.select(
        name_col, explode(array(*blocking_keys)).alias("_surroundings")
    )


def _split_at_position(name_col: str, skip_chars: int) -> tuple[Column, Column]:
    return left(name_col, "_place"), substr(name_col, col("_place") + 1 + skip_chars)


def _build_blocking_key(name_col: str, skip_chars: int) -> Column:
    return xxhash64("_place", *_split_at_position(name_col, skip_chars))
